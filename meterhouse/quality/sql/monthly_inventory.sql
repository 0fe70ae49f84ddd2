SELECT source_year AS year, source_month AS month, count(*) AS row_count, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM raw_trips
GROUP BY source_year, source_month
ORDER BY source_year, source_month
