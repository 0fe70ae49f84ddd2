SELECT
    vendor_key, payment_key, pickup_key, dropoff_key,
    tpep_pickup_datetime, tpep_dropoff_datetime, total_amount, source_year, source_month
FROM raw_trips
LEFT JOIN stored_vendor_dim ON vendor_id = vendorid
LEFT JOIN stored_payment_dim ON payment_id = TRY_CAST(payment_type::DOUBLE AS INTEGER)
LEFT JOIN stored_pickup_dim p ON p.location_id = TRY_CAST(pulocationid::DOUBLE AS INTEGER)
LEFT JOIN stored_dropoff_dim d ON d.location_id = TRY_CAST(dolocationid::DOUBLE AS INTEGER)
