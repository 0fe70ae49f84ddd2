WITH flows AS (
    SELECT
        coalesce(p.borough, '(none)') AS pickup_borough,
        coalesce(d.borough, '(none)') AS dropoff_borough,
        count(*) AS trips,
        sum(total_amount) AS revenue,
        avg(trip_distance) AS avg_distance
    FROM valid_trips
    LEFT JOIN zone_directory p ON p.location_id = PULocationID
    LEFT JOIN zone_directory d ON d.location_id = DOLocationID
    GROUP BY ALL
)
SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_borough) AS origin_share FROM flows
