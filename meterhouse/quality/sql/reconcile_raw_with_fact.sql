WITH layers AS (
    SELECT source_year, source_month, 'raw' AS layer, NULL::DOUBLE AS total FROM raw_trips
    UNION ALL SELECT source_year, source_month, 'valid', total_amount::DOUBLE FROM valid_raw_trips
    UNION ALL SELECT source_year, source_month, 'fact', if(isnan(total_amount), NULL, total_amount) FROM stored_fact
)
SELECT
    source_year,
    source_month,
    count(*) FILTER (layer = 'raw') AS raw_rows,
    count(*) FILTER (layer = 'valid') AS valid_rows,
    count(*) FILTER (layer = 'fact') AS fact_rows,
    coalesce(sum(total) FILTER (layer = 'valid'), 0) AS valid_revenue,
    coalesce(sum(total) FILTER (layer = 'fact'), 0) AS fact_revenue,
    CASE
        WHEN raw_rows = 0 THEN 'no_source'
        WHEN fact_rows = valid_rows THEN 'equal'
        WHEN fact_rows = 0 THEN 'not_loaded'
        WHEN fact_rows < valid_rows THEN 'short'
        ELSE 'surplus'
    END AS status
FROM layers
GROUP BY source_year, source_month
