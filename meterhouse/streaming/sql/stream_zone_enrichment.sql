SELECT
    file_name, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, total_amount,
    pulocationid AS pickup_location,
    dolocationid AS dropoff_location,
    p._zone AS pickup_location_name,
    d._zone AS dropoff_location_name
FROM published_values
JOIN raw_zones p ON p.locationid = pulocationid
JOIN raw_zones d ON d.locationid = dolocationid
WHERE passenger_count IS NOT NULL
