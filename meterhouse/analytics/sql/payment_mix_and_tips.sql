WITH payments AS (
    SELECT
        date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
        CASE payment_type
            WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
            WHEN 4 THEN 'Dispute' WHEN 6 THEN 'Voided Trip' ELSE if(payment_type IS NULL, '(none)', 'Unknown')
        END AS payment_description,
        isfinite(tip_amount) AND tip_amount >= 0 AS has_tip,
        *
    FROM valid_trips
)
SELECT
    pickup_month,
    payment_description,
    count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_month) AS trip_share,
    sum(total_amount) AS revenue,
    sum(tip_amount) FILTER (has_tip) / sum(fare_amount) FILTER (has_tip) AS tip_rate
FROM payments
GROUP BY pickup_month, payment_description
