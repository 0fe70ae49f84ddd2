WITH instants AS (SELECT tpep_pickup_datetime AS instant, count(*) AS pickups FROM valid_trips GROUP BY ALL),
counted AS (
    SELECT instant, pickups, count(*) AS under_way
    FROM instants JOIN valid_trips ON tpep_pickup_datetime <= instant AND instant < tpep_dropoff_datetime
    GROUP BY ALL
)
SELECT
    instant::DATE AS pickup_date,
    sum(pickups)::BIGINT AS trips,
    max(under_way) AS peak_trips,
    first(instant ORDER BY under_way DESC, instant) AS peak_time
FROM counted
GROUP BY ALL
