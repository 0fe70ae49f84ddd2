WITH fact AS (
    SELECT
        vendor_key,
        payment_key,
        passenger_count,
        if(isnan(trip_duration_minutes), NULL, trip_duration_minutes) AS minutes,
        if(isnan(trip_distance), NULL, trip_distance) AS miles,
        if(isnan(total_amount), NULL, total_amount) AS total
    FROM stored_fact
)
SELECT
    count(*) - count(vendor_key) AS null_vendors,
    count(*) - count(payment_key) AS null_payments,
    count(*) FILTER (minutes <= 0) AS invalid_duration,
    count(*) FILTER (minutes > 180) AS over_180_mins,
    count(*) FILTER (miles > 100) AS over_100_miles,
    count(*) FILTER (total > 500) AS over_500_amount,
    count(*) FILTER (passenger_count > 6) AS over_6_passengers,
    round(min(miles), 2) AS min_distance,
    round(max(total), 2) AS max_amount,
    round(avg(minutes), 2) AS avg_duration_mins
FROM fact
