SELECT
    vendorid::INTEGER AS vendor_id,
    tpep_pickup_datetime AS pickup_ts,
    tpep_dropoff_datetime AS dropoff_ts,
    TRY_CAST(passenger_count::DOUBLE AS INTEGER) AS passengers_count,
    TRY_CAST(trip_distance::DOUBLE::VARCHAR AS DECIMAL(10, 2)) AS trip_distance,
    TRY_CAST(pulocationid::DOUBLE AS BIGINT) AS pickup_location,
    TRY_CAST(dolocationid::DOUBLE AS BIGINT) AS dropoff_location,
    TRY_CAST(ratecodeid::DOUBLE AS INTEGER) AS rate_code_id,
    TRY_CAST(payment_type::DOUBLE AS INTEGER) AS payment_type,
    TRY_CAST(fare_amount::DOUBLE::VARCHAR AS DECIMAL(10, 2)) AS fare_amount,
    TRY_CAST(tip_amount::DOUBLE::VARCHAR AS DECIMAL(10, 2)) AS tip_amount,
    TRY_CAST(tolls_amount::DOUBLE::VARCHAR AS DECIMAL(10, 2)) AS tolls_amount,
    TRY_CAST(total_amount::DOUBLE::VARCHAR AS DECIMAL(10, 2)) AS total_amount,
    (epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 60000000 AS trip_duration_minutes
FROM raw_trips
