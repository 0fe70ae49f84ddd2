-- What any load of the star schema makes of the raw trips, apart from the trip keys, which are open.
SELECT
    vendorid::BIGINT AS vendor_id,
    CASE
        WHEN vendor_id = 1 THEN 'Creative Mobile Technologies'
        WHEN vendor_id = 2 THEN 'VeriFone Inc'
        WHEN vendor_id IS NOT NULL THEN 'Unknown'
    END AS vendor_name,
    TRY_CAST(payment_type::DOUBLE AS INTEGER)::BIGINT AS payment_id,
    CASE
        WHEN payment_id = 1 THEN 'Credit Card'
        WHEN payment_id = 2 THEN 'Cash'
        WHEN payment_id = 3 THEN 'No Charge'
        WHEN payment_id = 4 THEN 'Dispute'
        WHEN payment_id = 6 THEN 'Voided Trip'
        WHEN payment_id IS NOT NULL THEN 'Unknown'
    END AS payment_description,
    TRY_CAST(pulocationid::DOUBLE AS INTEGER)::BIGINT AS pickup_location_id,
    TRY_CAST(dolocationid::DOUBLE AS INTEGER)::BIGINT AS dropoff_location_id,
    tpep_pickup_datetime,
    tpep_dropoff_datetime,
    duration AS trip_duration_minutes,
    COLUMNS('_distance$|_amount$')::DOUBLE,
    TRY_CAST(passenger_count::DOUBLE AS INTEGER) AS passenger_count,
    source_year,
    source_month
FROM valid_raw_trips
