SELECT
    trip_key, tpep_pickup_datetime, tpep_dropoff_datetime, nullif(zone_name, '') AS pickup_zone,
    trip_distance, total_amount, passenger_count, source_year, source_month
FROM stored_fact
LEFT JOIN stored_pickup_dim USING (pickup_key)
LEFT JOIN zone_directory USING (location_id)
