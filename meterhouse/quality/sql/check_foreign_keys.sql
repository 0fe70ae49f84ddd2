WITH orphans AS (
    SELECT 'stored_fact' AS table_name, 'vendor_key' AS column_name, vendor_key AS orphan_value
    FROM stored_fact ANTI JOIN stored_vendor_dim USING (vendor_key)
    UNION ALL
    SELECT 'stored_fact', 'payment_key', payment_key FROM stored_fact ANTI JOIN stored_payment_dim USING (payment_key)
    UNION ALL
    SELECT 'stored_fact', 'pickup_key', pickup_key FROM stored_fact ANTI JOIN stored_pickup_dim USING (pickup_key)
    UNION ALL
    SELECT 'stored_fact', 'dropoff_key', dropoff_key FROM stored_fact ANTI JOIN stored_dropoff_dim USING (dropoff_key)
    UNION ALL
    SELECT 'trip_files', 'PULocationID', PULocationID FROM trip_files ANTI JOIN raw_zones ON locationid = PULocationID
    UNION ALL
    SELECT 'trip_files', 'DOLocationID', DOLocationID FROM trip_files ANTI JOIN raw_zones ON locationid = DOLocationID
)
SELECT *, count(*) AS row_count FROM orphans WHERE orphan_value IS NOT NULL GROUP BY ALL
