WITH differences AS (
    (SELECT * FROM incoming_trips EXCEPT ALL SELECT * FROM raw_values)
    UNION ALL
    (SELECT * FROM raw_values EXCEPT ALL SELECT * FROM incoming_trips)
),
sightings AS (
    SELECT source_year, source_month, 'file' AS place FROM incoming_trips
    UNION SELECT source_year, source_month, 'raw' FROM raw_trips
    UNION SELECT source_year, source_month, 'difference' FROM differences
),
actions AS (
    SELECT
        source_year,
        source_month,
        CASE
            WHEN NOT bool_or(place = 'raw') THEN 'inserted'
            WHEN NOT bool_or(place = 'file') THEN 'retained'
            WHEN bool_or(place = 'difference') THEN 'replaced'
            ELSE 'unchanged'
        END AS action
    FROM sightings
    GROUP BY source_year, source_month
)
SELECT * FROM incoming_trips JOIN actions USING (source_year, source_month)
WHERE action IN ('inserted', 'replaced')
UNION ALL
SELECT * FROM raw_trips JOIN actions USING (source_year, source_month)
WHERE action IN ('retained', 'unchanged')
