WITH days AS (
    SELECT PULocationID AS location_id, tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trips
    FROM valid_trips
    GROUP BY ALL
)
SELECT
    d.location_id,
    d.pickup_date,
    d.trips,
    (sum(past.trips) FILTER (past.pickup_date >= d.pickup_date - 6))::BIGINT AS trips_7d,
    (sum(past.trips) - d.trips) / 28 AS prior_28d_avg,
    d.trips / nullif(prior_28d_avg, 0) AS demand_ratio
FROM days d
JOIN days past ON past.location_id = d.location_id AND past.pickup_date BETWEEN d.pickup_date - 28 AND d.pickup_date
GROUP BY d.location_id, d.pickup_date, d.trips
