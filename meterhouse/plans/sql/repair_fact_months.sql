SELECT
    source_year,
    source_month,
    if(stored.n < coalesce(valid.n, 0), 'short', 'surplus') AS status,
    stored.n AS rows_before,
    coalesce(valid.n, 0) AS rows_after
FROM (SELECT source_year, source_month, count(*) AS n FROM stored_fact GROUP BY ALL) stored
SEMI JOIN raw_trips USING (source_year, source_month)
LEFT JOIN (SELECT source_year, source_month, count(*) AS n FROM valid_raw_trips GROUP BY ALL) valid
    USING (source_year, source_month)
WHERE rows_before <> rows_after
