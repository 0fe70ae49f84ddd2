WITH both_layouts AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(file_name, '(\d{4})-(0[1-9]|1[0-2])', 1) AS INTEGER) AS source_year,
        TRY_CAST(regexp_extract(file_name, '(\d{4})-(0[1-9]|1[0-2])', 2) AS INTEGER) AS source_month
    FROM trip_files
    UNION ALL BY NAME
    SELECT *, 2025 AS source_year, 1 AS source_month FROM latest_trips
)
SELECT
    VendorID::BIGINT AS vendorid,
    tpep_pickup_datetime,
    tpep_dropoff_datetime,
    if(isnan(passenger_count), NULL, passenger_count)::FLOAT AS passenger_count,
    if(isnan(trip_distance), NULL, trip_distance)::FLOAT AS trip_distance,
    if(isnan(ratecodeid), NULL, ratecodeid)::FLOAT AS ratecodeid,
    store_and_fwd_flag,
    PULocationID AS pulocationid,
    DOLocationID AS dolocationid,
    payment_type,
    if(isnan(fare_amount), NULL, fare_amount)::FLOAT AS fare_amount,
    if(isnan(extra), NULL, extra)::FLOAT AS extra,
    if(isnan(mta_tax), NULL, mta_tax)::FLOAT AS mta_tax,
    if(isnan(tip_amount), NULL, tip_amount)::FLOAT AS tip_amount,
    if(isnan(tolls_amount), NULL, tolls_amount)::FLOAT AS tolls_amount,
    if(isnan(improvement_surcharge), NULL, improvement_surcharge)::FLOAT AS improvement_surcharge,
    if(isnan(total_amount), NULL, total_amount)::FLOAT AS total_amount,
    if(isnan(congestion_surcharge), NULL, congestion_surcharge)::FLOAT AS congestion_surcharge,
    if(isnan(airport_fee), NULL, airport_fee)::FLOAT AS airport_fee,
    if(isnan(cbd_congestion_fee), NULL, cbd_congestion_fee)::FLOAT AS cbd_congestion_fee,
    source_year,
    source_month
FROM both_layouts
