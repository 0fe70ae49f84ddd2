SELECT *, concat_ws(
    ',',
    if(isfinite(trip_distance) AND trip_distance > 0 AND trip_distance <= 100, NULL, 'distance'),
    if(isfinite(fare_amount) AND fare_amount > 0 AND fare_amount <= 500, NULL, 'fare'),
    if(isfinite(total_amount) AND total_amount > 0 AND total_amount <= 500, NULL, 'total'),
    if(isfinite(passenger_count) AND passenger_count BETWEEN 1 AND 6, NULL, 'passengers'),
    if(tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL, 'timestamps', NULL),
    if(
        (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000 NOT BETWEEN 1 AND 180,
        'duration',
        NULL
    )
) AS failed_rules
FROM raw_trips
WHERE failed_rules <> ''
