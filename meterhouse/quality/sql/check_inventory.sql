WITH periods AS (
    SELECT 'raw' AS source, source_year, source_month, count(*) AS n FROM raw_trips GROUP BY ALL
    UNION ALL
    SELECT 'files', source_year, source_month, count(*) FROM incoming_trips GROUP BY ALL
),
observations AS (
    SELECT
        source,
        count(n) AS has_months,
        coalesce(sum(n), 0)::BIGINT AS has_rows,
        count(*) FILTER (source_year NOT BETWEEN 2015 AND 2025) AS years_in_range
    FROM (VALUES ('raw'), ('files')) AS sources(source) LEFT JOIN periods USING (source)
    GROUP BY source
)
SELECT source, check_name, observed, if(check_name = 'years_in_range', observed = 0, observed > 0) AS passed
FROM (UNPIVOT observations ON has_months, has_rows, years_in_range INTO NAME check_name VALUE observed)
