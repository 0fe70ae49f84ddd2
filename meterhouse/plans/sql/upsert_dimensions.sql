WITH stored AS (
    SELECT 'vendor' AS dimension, vendor_id AS natural_id, vendor_key AS surrogate_key, vendor_name AS label
    FROM stored_vendor_dim
    UNION ALL SELECT 'payment', payment_id, payment_key, payment_description FROM stored_payment_dim
    UNION ALL SELECT 'pickup', location_id, pickup_key, NULL FROM stored_pickup_dim
    UNION ALL SELECT 'dropoff', location_id, dropoff_key, NULL FROM stored_dropoff_dim
),
codes AS (
    SELECT 'vendor' AS dimension, vendorid::BIGINT AS natural_id FROM raw_trips
    UNION SELECT 'payment', TRY_CAST(payment_type::DOUBLE AS INTEGER) FROM raw_trips
    UNION SELECT 'pickup', TRY_CAST(pulocationid::DOUBLE AS INTEGER) FROM raw_trips
    UNION SELECT 'dropoff', TRY_CAST(dolocationid::DOUBLE AS INTEGER) FROM raw_trips
),
last_keys AS (SELECT dimension, max(surrogate_key) AS last_key FROM stored GROUP BY dimension)
SELECT *, false AS is_new FROM stored
UNION ALL
SELECT
    dimension,
    natural_id,
    greatest(last_key, 0) + row_number() OVER (PARTITION BY dimension ORDER BY natural_id),
    CASE dimension
        WHEN 'vendor' THEN
            CASE natural_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc' ELSE 'Unknown' END
        WHEN 'payment' THEN
            CASE natural_id
                WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
                WHEN 4 THEN 'Dispute' WHEN 6 THEN 'Voided Trip' ELSE 'Unknown'
            END
    END,
    true
FROM codes ANTI JOIN stored USING (dimension, natural_id) LEFT JOIN last_keys USING (dimension)
WHERE natural_id IS NOT NULL
