SELECT * FROM raw_trips
UNION ALL
SELECT
    TRY_CAST(VendorID AS TINYINT),
    tpep_pickup_datetime,
    tpep_dropoff_datetime,
    passenger_count::FLOAT,
    if(isnan(trip_distance), NULL, trip_distance)::FLOAT,
    RatecodeID::FLOAT,
    PULocationID::FLOAT,
    DOLocationID::FLOAT,
    payment_type::FLOAT,
    if(isnan(fare_amount), NULL, fare_amount)::FLOAT,
    if(isnan(tip_amount), NULL, tip_amount)::FLOAT,
    if(isnan(tolls_amount), NULL, tolls_amount)::FLOAT,
    if(isnan(total_amount), NULL, total_amount)::FLOAT,
    2025,
    1
FROM latest_trips
