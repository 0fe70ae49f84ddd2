SELECT
    'raw_trips' AS table_name,
    count(*) AS row_count,
    count(*) FILTER (source_year = 2018 AND source_month = 10) AS period_rows
FROM raw_trips
UNION ALL SELECT 'stored_fact', count(*), count(*) FILTER (source_year = 2018 AND source_month = 10) FROM stored_fact
UNION ALL SELECT 'stored_vendor_dim', count(*), NULL FROM stored_vendor_dim
UNION ALL SELECT 'stored_payment_dim', count(*), NULL FROM stored_payment_dim
UNION ALL SELECT 'stored_pickup_dim', count(*), NULL FROM stored_pickup_dim
UNION ALL SELECT 'stored_dropoff_dim', count(*), NULL FROM stored_dropoff_dim
