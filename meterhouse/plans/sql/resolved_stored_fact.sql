-- The stored fact rows with the ids that their keys reach, which no later load may change.
SELECT
    trip_key,
    vendor_id,
    payment_id,
    p.location_id AS pickup_location_id,
    d.location_id AS dropoff_location_id,
    f.* EXCLUDE (trip_key, vendor_key, payment_key, pickup_key, dropoff_key)
FROM stored_fact f
LEFT JOIN stored_vendor_dim USING (vendor_key)
LEFT JOIN stored_payment_dim USING (payment_key)
LEFT JOIN stored_pickup_dim p USING (pickup_key)
LEFT JOIN stored_dropoff_dim d USING (dropoff_key)
