-- Files count in the order of their names. An hour closes once the clock is a day past its end.
WITH pickups AS (
    SELECT
        file_name,
        PULocationID AS location_id,
        date_trunc('hour', tpep_pickup_datetime) AS hour_start,
        total_amount,
        if(strftime(tpep_pickup_datetime, '%Y-%m') <= file_name[7:13], tpep_pickup_datetime, NULL) AS credible_time
    FROM valid_trips
    WHERE PULocationID IS NOT NULL
),
clocks AS (
    SELECT
        file_name,
        max(max(credible_time)) OVER (ORDER BY file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS on_arrival,
        max(max(credible_time)) OVER () AS in_the_end
    FROM pickups
    GROUP BY file_name
)
SELECT
    CASE
        WHEN hour_start + INTERVAL 25 HOURS <= on_arrival THEN 'late'
        WHEN hour_start + INTERVAL 25 HOURS <= in_the_end THEN 'published'
        ELSE 'open'
    END AS status,
    location_id,
    hour_start,
    count(*) AS trips,
    sum(total_amount) AS revenue
FROM pickups JOIN clocks USING (file_name)
GROUP BY ALL
