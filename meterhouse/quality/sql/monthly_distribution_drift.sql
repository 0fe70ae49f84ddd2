WITH files AS (
    SELECT
        file_name,
        lag(file_name) OVER (ORDER BY file_name) AS previous_file,
        count(*) AS trips,
        lag(count(*)) OVER (ORDER BY file_name) AS previous_trips
    FROM valid_trips
    GROUP BY file_name
    QUALIFY previous_file IS NOT NULL
),
readings AS (
    SELECT
        file_name AS read_in,
        unnest(['trip_distance', 'fare_amount', 'duration']) AS measure,
        unnest([trip_distance, fare_amount, duration]) AS value
    FROM valid_trips
),
gaps AS (
    SELECT
        file_name, measure, previous_file, trips, previous_trips,
        sum((read_in = file_name)::INTEGER) OVER up_to_value / trips
            - sum((read_in = previous_file)::INTEGER) OVER up_to_value / previous_trips AS gap
    FROM files JOIN readings ON read_in IN (file_name, previous_file)
    WINDOW up_to_value AS (PARTITION BY file_name, measure ORDER BY value)
)
SELECT * EXCLUDE (gap), max(abs(gap)) AS drift FROM gaps GROUP BY ALL
