WITH distinct_trips AS (SELECT * EXCLUDE (file_name), count(*) AS copies FROM published_values GROUP BY ALL),
entries AS (
    SELECT
        vendorid, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, pulocationid, dolocationid,
        total_amount, abs(total_amount) AS amount, copies,
        row_number() OVER (PARTITION BY vendorid, pickup, dropoff, pulocationid, dolocationid, total_amount) AS place
    FROM distinct_trips
    WHERE total_amount < 0 OR (
        trip_distance > 0 AND trip_distance <= 100
        AND fare_amount > 0 AND fare_amount <= 500
        AND total_amount > 0 AND total_amount <= 500
        AND passenger_count BETWEEN 1 AND 6
        AND (epoch_us(dropoff) - epoch_us(pickup)) / 60000000 BETWEEN 1 AND 180
    )
),
charges AS (
    SELECT pickup, amount, charge.copies, reversal.copies IS NOT NULL AS is_reversed
    FROM (FROM entries WHERE total_amount > 0) charge
    LEFT JOIN (FROM entries WHERE total_amount < 0) reversal
        USING (vendorid, pickup, dropoff, pulocationid, dolocationid, amount, place)
)
SELECT
    date_trunc('month', pickup)::DATE AS pickup_month,
    sum(copies)::BIGINT AS reported_trips,
    sum(copies - 1)::BIGINT AS copied_trips,
    count(*) FILTER (is_reversed) AS reversed_trips,
    count(*) FILTER (NOT is_reversed) AS net_trips,
    sum(amount * copies) AS reported_revenue,
    sum(amount * (copies - 1)) AS copied_revenue,
    sum(if(is_reversed, amount, 0)) AS reversed_revenue,
    sum(if(is_reversed, 0, amount)) AS net_revenue
FROM charges
GROUP BY pickup_month
