WITH afterwards AS (
    SELECT source_year, source_month, false AS rebuilt, vendor_key AS vendor, payment_key AS payment, total_amount
    FROM stored_fact
    WHERE NOT (source_year = 2018 AND source_month IN (9, 10))
    UNION ALL
    SELECT source_year, source_month, true, vendorid, TRY_CAST(payment_type::DOUBLE AS INTEGER), total_amount::DOUBLE
    FROM valid_raw_trips
    WHERE source_year = 2018 AND source_month IN (9, 10)
)
SELECT
    source_year,
    source_month,
    rebuilt,
    count(*) AS trips,
    count(*) - count(vendor) AS null_vendors,
    count(*) - count(payment) AS null_payments,
    sum(total_amount) FILTER (NOT isnan(total_amount)) AS revenue,
    if(rebuilt, 0, trips) AS old_keys
FROM afterwards
GROUP BY source_year, source_month, rebuilt
