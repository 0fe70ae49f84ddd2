WITH directory AS (
    SELECT valid_from, locationid, min(borough) AS borough, min(_zone) AS zone_name FROM zone_editions GROUP BY ALL
),
dated AS (
    SELECT *, (SELECT max(valid_from) FROM zone_editions WHERE valid_from <= tpep_pickup_datetime) AS edition_from
    FROM trip_files
)
SELECT
    file_name,
    tpep_pickup_datetime,
    tpep_dropoff_datetime,
    total_amount,
    PULocationID AS pickup_location,
    DOLocationID AS dropoff_location,
    edition_from,
    origin.borough AS pickup_borough,
    origin.zone_name AS pickup_zone,
    destination.borough AS dropoff_borough,
    destination.zone_name AS dropoff_zone
FROM dated
LEFT JOIN directory origin ON origin.valid_from = edition_from AND origin.locationid = PULocationID
LEFT JOIN directory destination ON destination.valid_from = edition_from AND destination.locationid = DOLocationID
