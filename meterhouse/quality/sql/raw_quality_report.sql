SELECT
    source_year,
    source_month,
    count(*) AS total_rows,
    count(*) - count(vendorid) AS null_vendors,
    count(*) - count(*) FILTER (NOT isnan(payment_type)) AS null_payments,
    round(min(trip_distance::DOUBLE) FILTER (NOT isnan(trip_distance)), 2) AS min_distance,
    round(max(total_amount::DOUBLE) FILTER (NOT isnan(total_amount)), 2) AS max_amount
FROM raw_trips
GROUP BY ALL
