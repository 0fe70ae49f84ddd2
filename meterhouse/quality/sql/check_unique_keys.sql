WITH key_values AS (
    SELECT 'stored_fact' AS table_name, 'trip_key' AS key_name, trip_key::VARCHAR AS value FROM stored_fact
    UNION ALL SELECT 'stored_vendor_dim', 'vendor_key', vendor_key::VARCHAR FROM stored_vendor_dim
    UNION ALL SELECT 'stored_vendor_dim', 'vendor_id', vendor_id::VARCHAR FROM stored_vendor_dim
    UNION ALL SELECT 'stored_payment_dim', 'payment_key', payment_key::VARCHAR FROM stored_payment_dim
    UNION ALL SELECT 'stored_payment_dim', 'payment_id', payment_id::VARCHAR FROM stored_payment_dim
    UNION ALL SELECT 'stored_pickup_dim', 'pickup_key', pickup_key::VARCHAR FROM stored_pickup_dim
    UNION ALL SELECT 'stored_pickup_dim', 'location_id', location_id::VARCHAR FROM stored_pickup_dim
    UNION ALL SELECT 'stored_dropoff_dim', 'dropoff_key', dropoff_key::VARCHAR FROM stored_dropoff_dim
    UNION ALL SELECT 'stored_dropoff_dim', 'location_id', location_id::VARCHAR FROM stored_dropoff_dim
    UNION ALL SELECT 'raw_zones', 'locationid', locationid::VARCHAR FROM raw_zones
    UNION ALL
    SELECT 'raw_trips', 'trip', if(
        isnan(pulocationid) OR isnan(dolocationid),
        NULL,
        vendorid || '|' || tpep_pickup_datetime || '|' || tpep_dropoff_datetime
            || '|' || pulocationid || '|' || dolocationid
    )
    FROM raw_trips
),
keys(table_name, key_name) AS (
    VALUES
        ('stored_fact', 'trip_key'), ('raw_zones', 'locationid'), ('raw_trips', 'trip'),
        ('stored_vendor_dim', 'vendor_key'), ('stored_vendor_dim', 'vendor_id'),
        ('stored_payment_dim', 'payment_key'), ('stored_payment_dim', 'payment_id'),
        ('stored_pickup_dim', 'pickup_key'), ('stored_pickup_dim', 'location_id'),
        ('stored_dropoff_dim', 'dropoff_key'), ('stored_dropoff_dim', 'location_id')
)
SELECT
    table_name,
    key_name,
    coalesce(sum(n), 0)::BIGINT AS total_rows,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_keys,
    count(value) FILTER (n > 1) AS repeated_keys,
    coalesce(sum(n - 1) FILTER (value IS NOT NULL), 0)::BIGINT AS surplus_rows,
    null_keys = 0 AND repeated_keys = 0 AS passed
FROM keys LEFT JOIN (SELECT *, count(*) AS n FROM key_values GROUP BY ALL) USING (table_name, key_name)
GROUP BY table_name, key_name
