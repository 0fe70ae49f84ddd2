SELECT source_year, source_month FROM raw_trips
EXCEPT
SELECT source_year, source_month FROM stored_fact
ORDER BY source_year, source_month
