WITH verdicts AS (
    SELECT
        file_name,
        (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000 AS duration,
        CASE
            WHEN (trip_distance > 0 AND trip_distance <= 100) IS NOT TRUE THEN 'distance'
            WHEN (fare_amount > 0 AND fare_amount <= 500) IS NOT TRUE THEN 'fare'
            WHEN (total_amount > 0 AND total_amount <= 500) IS NOT TRUE THEN 'total'
            WHEN (passenger_count BETWEEN 1 AND 6) IS NOT TRUE THEN 'passengers'
            WHEN duration IS NULL THEN 'timestamps'
            WHEN duration NOT BETWEEN 1 AND 180 THEN 'duration'
            ELSE 'valid'
        END AS verdict
    FROM published_values
)
SELECT
    file_name,
    count(*) AS file_rows,
    count(*) FILTER (verdict = 'distance') AS bad_distance,
    count(*) FILTER (verdict = 'fare') AS bad_fare,
    count(*) FILTER (verdict = 'total') AS bad_total,
    count(*) FILTER (verdict = 'passengers') AS bad_passengers,
    count(*) FILTER (verdict = 'timestamps') AS bad_timestamps,
    count(*) FILTER (verdict = 'duration') AS bad_duration,
    count(*) FILTER (verdict = 'valid') AS valid_rows,
    valid_rows / file_rows AS valid_share
FROM verdicts
GROUP BY file_name
