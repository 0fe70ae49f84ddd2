WITH fares AS (
    SELECT
        PULocationID AS pickup_location,
        DOLocationID AS dropoff_location,
        tpep_pickup_datetime,
        round(fare_amount * 100)::BIGINT AS fare_cents
    FROM valid_trips
),
quartiles AS (
    SELECT
        pickup_location,
        dropoff_location,
        list_sort(list(fare_cents))[count(*) // 4 + 1] AS q1_cents,
        list_sort(list(fare_cents))[3 * count(*) // 4 + 1] AS q3_cents,
        count(*) AS route_trips
    FROM fares
    GROUP BY pickup_location, dropoff_location
    HAVING count(*) >= 10
)
SELECT *
FROM fares JOIN quartiles USING (pickup_location, dropoff_location)
WHERE 2 * greatest(q1_cents - fare_cents, fare_cents - q3_cents) > 3 * (q3_cents - q1_cents)
