WITH columns AS (
    SELECT column_name, row_number() OVER ()::INTEGER AS column_position, column_type
    FROM (DESCRIBE latest_trips)
),
present AS (
    UNPIVOT (
        SELECT count(
            if(typeof(COLUMNS(*)) = 'DOUBLE' AND isnan(TRY_CAST(COLUMNS(*)::VARCHAR AS DOUBLE)), NULL, COLUMNS(*))
        )
        FROM latest_trips
    ) ON COLUMNS(*) INTO NAME column_name VALUE present_rows
),
size AS (SELECT count(*) FROM latest_trips)
SELECT
    column_name,
    column_position,
    CASE column_type
        WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(column_type)
    END AS data_type,
    (FROM size) AS total_rows,
    (FROM size) - present_rows AS missing_rows,
    present_rows
FROM columns JOIN present USING (column_name)
