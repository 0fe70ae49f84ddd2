WITH routes AS (
    SELECT
        PULocationID AS pickup_location,
        DOLocationID AS dropoff_location,
        count(*) AS trips,
        list_sort(list(duration)) AS durations
    FROM valid_trips
    WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (durations),
    durations[trips // 2 + 1] AS p50_mins,
    durations[9 * trips // 10 + 1] AS p90_mins,
    durations[99 * trips // 100 + 1] AS p99_mins
FROM routes
