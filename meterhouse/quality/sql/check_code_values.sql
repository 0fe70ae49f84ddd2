WITH codes AS (
    SELECT
        unnest(['passenger_count', 'vendorid', 'payment_type']) AS column_name,
        unnest([passenger_count::DOUBLE, vendorid::DOUBLE, payment_type::DOUBLE]) AS value,
        unnest([0, 1, 1]) AS lowest,
        unnest([10, 2, 6]) AS highest,
        source_year::BIGINT * 100 + source_month AS period
    FROM raw_trips
)
SELECT column_name, value AS bad_value, count(*) AS row_count, min(period) AS first_period, max(period) AS last_period
FROM codes
WHERE NOT isnan(value) AND NOT (value BETWEEN lowest AND highest AND value = floor(value))
GROUP BY ALL
