SELECT
    coalesce(strftime(tpep_pickup_datetime, '%Y-%m'), 'unknown') AS pickup_month,
    source_year,
    source_month,
    (source_year - year(tpep_pickup_datetime)) * 12 + source_month - month(tpep_pickup_datetime) AS months_late,
    count(*) AS row_count
FROM raw_trips
GROUP BY ALL
