WITH gaps AS (
    SELECT
        file_name,
        VendorID AS vendor_id,
        total_amount - list_sum([
            charge
            FOR charge IN [
                fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                improvement_surcharge, congestion_surcharge, airport_fee
            ]
            IF isfinite(charge)
        ]) AS gap
    FROM trip_files
    WHERE isfinite(fare_amount) AND isfinite(total_amount)
)
SELECT
    file_name,
    vendor_id,
    count(*) AS checked_rows,
    count(*) FILTER (abs(gap) > 0.005) AS mismatched_rows,
    coalesce(sum(gap) FILTER (abs(gap) > 0.005), 0) AS unexplained_amount,
    max(abs(gap)) FILTER (abs(gap) > 0.005) AS largest_gap
FROM gaps
GROUP BY file_name, vendor_id
