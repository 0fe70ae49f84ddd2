SELECT
    PULocationID AS location_id,
    date_trunc('hour', tpep_pickup_datetime) AS hour_start,
    count(*) AS trips,
    sum(total_amount) AS revenue
FROM valid_trips
WHERE PULocationID IS NOT NULL
GROUP BY ALL
