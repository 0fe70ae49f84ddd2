WITH judged AS (
    SELECT
        *,
        coalesce(
            trip_distance > 0 AND trip_distance <= 100
            AND fare_amount > 0 AND fare_amount <= 500
            AND total_amount > 0 AND total_amount <= 500
            AND passenger_count BETWEEN 1 AND 6
            AND epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) BETWEEN 60000000 AND 10800000000,
            false
        ) AS is_valid,
        is_valid AND vendor_key NOT IN (SELECT vendor_key FROM stored_vendor_dim) AS bad_vendor,
        is_valid AND payment_key NOT IN (SELECT payment_key FROM stored_payment_dim) AS bad_payment,
        is_valid AND pickup_key NOT IN (SELECT pickup_key FROM stored_pickup_dim) AS bad_pickup,
        is_valid AND dropoff_key NOT IN (SELECT dropoff_key FROM stored_dropoff_dim) AS bad_dropoff
    FROM stored_fact
)
SELECT
    * EXCLUDE (is_valid, bad_vendor, bad_payment, bad_pickup, bad_dropoff) REPLACE (
        if(bad_vendor, NULL, vendor_key) AS vendor_key,
        if(bad_payment, NULL, payment_key) AS payment_key,
        if(bad_pickup, NULL, pickup_key) AS pickup_key,
        if(bad_dropoff, NULL, dropoff_key) AS dropoff_key
    ),
    CASE
        WHEN NOT is_valid THEN 'removed'
        WHEN bad_vendor OR bad_payment OR bad_pickup OR bad_dropoff THEN 'repaired'
        ELSE 'kept'
    END AS outcome
FROM judged
