WITH months AS (
    SELECT (2015 + number // 12)::INTEGER AS source_year, (1 + number % 12)::INTEGER AS source_month
    FROM range(36) AS numbers(number)
),
sizes AS (
    SELECT source_year, source_month, coalesce(i.n, 0) AS incoming_rows, coalesce(s.n, 0) AS stored_rows
    FROM months
    LEFT JOIN (SELECT source_year, source_month, count(*) AS n FROM incoming_trips GROUP BY ALL) i
        USING (source_year, source_month)
    LEFT JOIN (SELECT source_year, source_month, count(*) AS n FROM raw_trips GROUP BY ALL) s
        USING (source_year, source_month)
),
loaded AS (SELECT * FROM sizes WHERE stored_rows < incoming_rows),
afterwards AS (
    SELECT * FROM incoming_trips SEMI JOIN loaded USING (source_year, source_month)
    UNION ALL BY NAME
    SELECT * FROM raw_trips ANTI JOIN loaded USING (source_year, source_month)
),
audit AS (
    SELECT
        source_year,
        source_month,
        count(*) AS total_rows,
        count(*) FILTER (vendorid IS NULL) AS null_vendors,
        count(*) FILTER (payment_type IS NULL OR isnan(payment_type)) AS null_payments,
        round(min(trip_distance::DOUBLE) FILTER (NOT isnan(trip_distance)), 2) AS min_distance,
        round(max(total_amount::DOUBLE) FILTER (NOT isnan(total_amount)), 2) AS max_amount
    FROM afterwards
    GROUP BY ALL
)
SELECT
    source_year,
    source_month,
    CASE
        WHEN incoming_rows = 0 THEN 'missing'
        WHEN stored_rows >= incoming_rows THEN 'skip'
        WHEN stored_rows > 0 THEN 'resume'
        ELSE 'fresh'
    END AS action,
    incoming_rows,
    stored_rows,
    coalesce(total_rows, 0) AS total_rows,
    coalesce(null_vendors, 0) AS null_vendors,
    coalesce(null_payments, 0) AS null_payments,
    min_distance,
    max_amount
FROM sizes LEFT JOIN audit USING (source_year, source_month)
