WITH sides AS (
    SELECT source_year, source_month, 'file' AS side FROM incoming_trips
    UNION ALL SELECT source_year, source_month, 'raw' FROM raw_values
    UNION ALL SELECT source_year, source_month, 'both' FROM (FROM incoming_trips INTERSECT ALL FROM raw_values)
)
SELECT
    source_year,
    source_month,
    count(*) FILTER (side = 'file') AS file_rows,
    count(*) FILTER (side = 'raw') AS raw_rows,
    count(*) FILTER (side = 'both') AS matched_rows,
    file_rows - matched_rows AS only_in_file,
    raw_rows - matched_rows AS only_in_raw,
    only_in_file = 0 AND only_in_raw = 0 AS identical
FROM sides
GROUP BY source_year, source_month
