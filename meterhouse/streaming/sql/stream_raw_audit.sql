WITH files AS (
    SELECT
        file_name,
        count(*) AS total_rows,
        count(*) - count(vendorid) AS null_vendors,
        count(*) - count(payment_type) AS null_payments,
        min(trip_distance) AS least_miles,
        max(total_amount) AS greatest_total
    FROM published_values
    GROUP BY file_name
)
SELECT
    * EXCLUDE (least_miles, greatest_total),
    coalesce(TRY_CAST(least_miles::VARCHAR AS DECIMAL(18, 2))::DOUBLE, least_miles) AS min_distance,
    coalesce(TRY_CAST(greatest_total::VARCHAR AS DECIMAL(18, 2))::DOUBLE, greatest_total) AS max_amount
FROM files
