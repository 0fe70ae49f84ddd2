SELECT
    (SELECT coalesce(max(trip_key), 0) FROM stored_fact) + row_number() OVER (
        ORDER BY source_year, source_month, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, total_amount
    ) AS trip_key,
    source_year, source_month, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, total_amount
FROM valid_raw_trips
