WITH judged AS (
    SELECT
        *,
        (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000 AS duration,
        trip_distance > 0 AND trip_distance <= 100
            AND fare_amount > 0 AND fare_amount <= 500
            AND total_amount > 0 AND total_amount <= 500
            AND passenger_count BETWEEN 1 AND 6
            AND duration BETWEEN 1 AND 180 AS is_valid
    FROM incoming_trips
    WHERE source_year BETWEEN 2015 AND 2017
)
SELECT
    source_year,
    source_month,
    count(*) AS raw_rows,
    count(*) FILTER (is_valid) AS fact_rows,
    count(*) FILTER (is_valid AND vendorid IS NULL) AS null_vendors,
    count(*) FILTER (is_valid AND TRY_CAST(payment_type::DOUBLE AS INTEGER) IS NULL) AS null_payments,
    sum(total_amount::DOUBLE) FILTER (is_valid) AS revenue,
    avg(duration) FILTER (is_valid) AS avg_duration_mins
FROM judged
GROUP BY source_year, source_month
