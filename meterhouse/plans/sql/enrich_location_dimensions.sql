WITH visits AS (
    SELECT 'pickup' AS dimension, d.pickup_key AS surrogate_key, location_id, trip_key, total_amount
    FROM stored_pickup_dim d LEFT JOIN stored_fact USING (pickup_key)
    UNION ALL
    SELECT 'dropoff', d.dropoff_key, location_id, trip_key, total_amount
    FROM stored_dropoff_dim d LEFT JOIN stored_fact USING (dropoff_key)
)
SELECT
    dimension, surrogate_key, location_id, borough, zone_name,
    count(trip_key) AS trips,
    coalesce(sum(total_amount) FILTER (NOT isnan(total_amount)), 0) AS revenue
FROM visits LEFT JOIN zone_directory USING (location_id)
GROUP BY ALL
