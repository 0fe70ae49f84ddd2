WITH active AS (
    SELECT VendorID AS vendor_id, tpep_pickup_datetime::DATE AS day, count(*) AS trips
    FROM trip_files
    WHERE VendorID IS NOT NULL AND year(tpep_pickup_datetime) BETWEEN 2015 AND 2017
    GROUP BY ALL
)
SELECT
    vendor_id,
    day + 1 AS gap_start,
    next_day - 1 AS gap_end,
    (next_day - day - 1)::INTEGER AS gap_days,
    trips AS trips_before
FROM (SELECT *, lead(day) OVER (PARTITION BY vendor_id ORDER BY day) AS next_day FROM active)
WHERE next_day > day + 1
