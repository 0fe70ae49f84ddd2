WITH differing AS (
    SELECT DISTINCT locationid AS location_id
    FROM ((FROM raw_zones EXCEPT FROM new_zones) UNION ALL (FROM new_zones EXCEPT FROM raw_zones))
    WHERE locationid IS NOT NULL
)
SELECT
    location_id,
    CASE
        WHEN NOT EXISTS (FROM raw_zones WHERE locationid = location_id) THEN 'added'
        WHEN NOT EXISTS (FROM new_zones WHERE locationid = location_id) THEN 'removed'
        ELSE 'changed'
    END AS change_type,
    (SELECT min(_zone) FROM raw_zones WHERE locationid = location_id) AS old_zone,
    (SELECT min(_zone) FROM new_zones WHERE locationid = location_id) AS new_zone,
    (SELECT count(*) FROM trip_files WHERE location_id IN (PULocationID, DOLocationID)) AS affected_trips
FROM differing
