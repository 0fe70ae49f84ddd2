WITH staged AS (
    SELECT
        tpep_pickup_datetime AS pickup,
        tpep_dropoff_datetime AS dropoff,
        PULocationID AS origin,
        DOLocationID AS destination,
        TRY_CAST(passenger_count::DOUBLE AS INTEGER) AS passengers,
        EXISTS (SELECT 1 FROM raw_zones WHERE locationid = PULocationID) AS is_listed
    FROM trip_files
),
model_rows AS (
    SELECT 'staged' AS model, * FROM staged
    UNION ALL
    SELECT 'joined', staged.*
    FROM staged JOIN raw_zones p ON p.locationid = origin JOIN raw_zones d ON d.locationid = destination
    WHERE passengers IS NOT NULL
),
failures AS (
    SELECT
        model,
        count(is_listed) AS checked_rows,
        count(is_listed) - count(pickup) AS not_null_pickup_ts,
        count(is_listed) - count(dropoff) AS not_null_dropoff_ts,
        count(is_listed) - count(origin) AS not_null_pickup_location,
        count(is_listed) - count(passengers) AS not_null_passengers_count,
        count(origin) FILTER (NOT is_listed) AS relationships_pickup_location,
        count(*) FILTER (passengers NOT BETWEEN 0 AND 10) AS accepted_values_passengers_count
    FROM (VALUES ('staged'), ('joined')) AS models(model) LEFT JOIN model_rows USING (model)
    GROUP BY model
)
SELECT model, test_name, checked_rows, failing_rows, failing_rows = 0 AS passed
FROM (UNPIVOT failures ON COLUMNS(* EXCLUDE (model, checked_rows)) INTO NAME test_name VALUE failing_rows)
