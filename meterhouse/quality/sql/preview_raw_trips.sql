SELECT *
FROM raw_trips
ORDER BY
    source_year, source_month, tpep_pickup_datetime, tpep_dropoff_datetime, vendorid, passenger_count,
    trip_distance, ratecodeid, pulocationid, dolocationid, payment_type,
    fare_amount, tip_amount, tolls_amount, total_amount
LIMIT 1000
