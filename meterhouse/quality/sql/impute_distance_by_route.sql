WITH trips AS (
    SELECT
        file_name,
        tpep_pickup_datetime,
        pulocationid AS pickup_location,
        dolocationid AS dropoff_location,
        if(trip_distance > 0 AND trip_distance <= 100, trip_distance, NULL) AS miles
    FROM published_values
),
by_route AS (
    SELECT pickup_location, dropoff_location, list_sort(list(miles))[count(miles) // 2 + 1] AS route_miles
    FROM trips
    GROUP BY pickup_location, dropoff_location
),
by_pickup AS (
    SELECT pickup_location, list_sort(list(miles))[count(miles) // 2 + 1] AS pickup_miles
    FROM trips
    GROUP BY pickup_location
),
overall AS (SELECT list_sort(list(miles))[count(miles) // 2 + 1] FROM trips)
SELECT
    file_name,
    tpep_pickup_datetime,
    pickup_location,
    dropoff_location,
    coalesce(route_miles, pickup_miles, (FROM overall)) AS filled_distance,
    CASE
        WHEN route_miles IS NOT NULL THEN 'route'
        WHEN pickup_miles IS NOT NULL THEN 'pickup'
        WHEN (FROM overall) IS NOT NULL THEN 'all'
    END AS filled_from
FROM trips
LEFT JOIN by_route USING (pickup_location, dropoff_location)
LEFT JOIN by_pickup USING (pickup_location)
WHERE miles IS NULL
