WITH pickups AS (
    SELECT
        PULocationID AS location_id,
        tpep_pickup_datetime AS pickup,
        total_amount,
        pickup > lag(pickup) OVER (PARTITION BY location_id ORDER BY pickup) + INTERVAL 30 MINUTE AS follows_gap
    FROM valid_trips
    WHERE PULocationID IS NOT NULL
)
SELECT
    location_id, min(pickup) AS first_pickup, max(pickup) AS last_pickup,
    count(*) AS trips, sum(total_amount) AS revenue
FROM (SELECT *, sum(if(follows_gap, 1, 0)) OVER (PARTITION BY location_id ORDER BY pickup) AS spell FROM pickups)
GROUP BY location_id, spell
