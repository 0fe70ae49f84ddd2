SELECT
    isodow(tpep_pickup_datetime)::INTEGER AS weekday,
    hour(tpep_pickup_datetime)::INTEGER AS pickup_hour,
    count(*) AS trips,
    avg(fare_amount) AS avg_fare,
    avg(duration) AS avg_duration_mins,
    sum(trip_distance) / sum(duration / 60) AS speed_mph
FROM valid_trips
GROUP BY ALL
