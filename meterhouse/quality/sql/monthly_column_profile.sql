WITH cells AS (
    SELECT
        file_name,
        unnest([
            'congestion_surcharge', 'airport_fee', 'passenger_count', 'trip_distance',
            'fare_amount', 'tip_amount', 'tolls_amount', 'total_amount'
        ]) AS column_name,
        unnest([
            congestion_surcharge, airport_fee, passenger_count, trip_distance,
            fare_amount, tip_amount, tolls_amount, total_amount
        ]) AS reading
    FROM trip_files
)
SELECT
    file_name,
    column_name,
    count(*) AS total_rows,
    count(*) - count(value) AS missing_rows,
    count(DISTINCT value) AS distinct_values,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value,
    stddev_samp(value) AS stddev_value
FROM (SELECT *, if(isfinite(reading), reading, NULL) AS value FROM cells)
GROUP BY file_name, column_name
