-- Common table expressions that every file in the packages' sql folders may read.
-- The files rely on DuckDB rounding half to even when it casts a DOUBLE to an integer.

-- The published trips that meet the cleaning rules.
valid_trips AS (
    SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000 AS duration
    FROM trip_files
    WHERE trip_distance > 0 AND trip_distance <= 100
      AND fare_amount > 0 AND fare_amount <= 500
      AND total_amount > 0 AND total_amount <= 500
      AND passenger_count BETWEEN 1 AND 6
      AND NOT isnan(trip_distance + fare_amount + total_amount + passenger_count)
      AND duration BETWEEN 1 AND 180
),

-- The raw trips that meet the cleaning rules.
valid_raw_trips AS (
    SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000 AS duration
    FROM raw_trips
    WHERE trip_distance > 0 AND trip_distance <= 100
      AND fare_amount > 0 AND fare_amount <= 500
      AND total_amount > 0 AND total_amount <= 500
      AND passenger_count BETWEEN 1 AND 6
      AND NOT isnan(trip_distance + fare_amount + total_amount + passenger_count)
      AND duration BETWEEN 1 AND 180
),

-- The raw trips with NaN as null.
raw_values AS (
    SELECT * REPLACE (
        if(isnan(passenger_count), NULL, passenger_count) AS passenger_count,
        if(isnan(trip_distance), NULL, trip_distance) AS trip_distance,
        if(isnan(ratecodeid), NULL, ratecodeid) AS ratecodeid,
        if(isnan(pulocationid), NULL, pulocationid) AS pulocationid,
        if(isnan(dolocationid), NULL, dolocationid) AS dolocationid,
        if(isnan(payment_type), NULL, payment_type) AS payment_type,
        if(isnan(fare_amount), NULL, fare_amount) AS fare_amount,
        if(isnan(tip_amount), NULL, tip_amount) AS tip_amount,
        if(isnan(tolls_amount), NULL, tolls_amount) AS tolls_amount,
        if(isnan(total_amount), NULL, total_amount) AS total_amount
    )
    FROM raw_trips
),

-- The columns that the raw layer keeps, at their published width, with NaN as null.
published_values AS (
    SELECT
        VendorID AS vendorid,
        tpep_pickup_datetime,
        tpep_dropoff_datetime,
        if(isnan(passenger_count), NULL, passenger_count) AS passenger_count,
        if(isnan(trip_distance), NULL, trip_distance) AS trip_distance,
        if(isnan(RatecodeID), NULL, RatecodeID) AS ratecodeid,
        PULocationID AS pulocationid,
        DOLocationID AS dolocationid,
        payment_type,
        if(isnan(fare_amount), NULL, fare_amount) AS fare_amount,
        if(isnan(tip_amount), NULL, tip_amount) AS tip_amount,
        if(isnan(tolls_amount), NULL, tolls_amount) AS tolls_amount,
        if(isnan(total_amount), NULL, total_amount) AS total_amount,
        file_name
    FROM trip_files
),

-- The published trips as the raw table would store them.
incoming_trips AS (
    SELECT
        TRY_CAST(vendorid AS TINYINT) AS vendorid,
        tpep_pickup_datetime,
        tpep_dropoff_datetime,
        passenger_count::FLOAT AS passenger_count,
        trip_distance::FLOAT AS trip_distance,
        ratecodeid::FLOAT AS ratecodeid,
        pulocationid::FLOAT AS pulocationid,
        dolocationid::FLOAT AS dolocationid,
        payment_type::FLOAT AS payment_type,
        fare_amount::FLOAT AS fare_amount,
        tip_amount::FLOAT AS tip_amount,
        tolls_amount::FLOAT AS tolls_amount,
        total_amount::FLOAT AS total_amount,
        TRY_CAST(regexp_extract(file_name, '(\d{4})-(0[1-9]|1[0-2])', 1) AS INTEGER) AS source_year,
        TRY_CAST(regexp_extract(file_name, '(\d{4})-(0[1-9]|1[0-2])', 2) AS INTEGER) AS source_month
    FROM published_values
    WHERE source_year IS NOT NULL
),

-- The records of the zone lookup's CSV file.
new_zones AS (
    SELECT
        if(regexp_full_match(fields[1], ' *[+-]?\d+ *'), TRY_CAST(fields[1] AS BIGINT), NULL) AS locationid,
        fields[2] AS borough,
        fields[3] AS _zone,
        fields[4] AS service_zone
    FROM (
        SELECT
            [
                if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
            ] AS texts,
            [if(text IN ('', 'N/A', 'NA'), NULL, text) FOR text IN texts] AS fields
        FROM zone_csv
        WHERE line_no > (SELECT min(line_no) FROM zone_csv) AND regexp_matches(line_text, '\S')
    )
),

-- One row per listed location, with its smallest borough and name.
zone_directory AS (
    SELECT locationid AS location_id, min(borough) AS borough, min(_zone) AS zone_name
    FROM raw_zones
    GROUP BY locationid
)
