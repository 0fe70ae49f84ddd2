SELECT
    tpep_pickup_datetime::DATE AS pickup_date,
    PULocationID AS location_id,
    borough,
    zone_name,
    count(*) AS trips,
    sum(trip_distance) AS distance,
    sum(total_amount) AS revenue,
    sum(if(isfinite(tip_amount), tip_amount, 0)) AS tips,
    avg(duration) AS avg_duration_mins
FROM valid_trips LEFT JOIN zone_directory z ON z.location_id = PULocationID
WHERE PULocationID IS NOT NULL
GROUP BY ALL
