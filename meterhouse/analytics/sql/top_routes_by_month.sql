WITH routes AS (
    SELECT
        date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
        PULocationID AS pickup_location,
        DOLocationID AS dropoff_location,
        count(*) AS trips,
        sum(total_amount) AS revenue
    FROM valid_trips
    WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
    GROUP BY ALL
)
SELECT
    pickup_month,
    row_number() OVER (
        PARTITION BY pickup_month ORDER BY trips DESC, pickup_location, dropoff_location
    )::INTEGER AS route_rank,
    pickup_location,
    dropoff_location,
    p.zone_name AS pickup_zone,
    d.zone_name AS dropoff_zone,
    trips,
    revenue
FROM routes
LEFT JOIN zone_directory p ON p.location_id = pickup_location
LEFT JOIN zone_directory d ON d.location_id = dropoff_location
QUALIFY route_rank <= 10
