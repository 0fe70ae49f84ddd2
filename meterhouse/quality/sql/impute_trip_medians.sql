WITH medians AS (
    SELECT list_sort(list(COLUMNS(*)))[count(COLUMNS(*)) // 2 + 1]
    FROM (SELECT COLUMNS('_count$|_distance$|_amount$') FROM published_values)
),
filled AS (
    SELECT
        file_name,
        tpep_pickup_datetime,
        coalesce(t.passenger_count, m.passenger_count) AS passenger_count,
        coalesce(t.trip_distance, m.trip_distance) AS trip_distance,
        coalesce(t.fare_amount, m.fare_amount) AS fare_amount,
        coalesce(t.tip_amount, m.tip_amount) AS tip_amount,
        coalesce(t.tolls_amount, m.tolls_amount) AS tolls_amount,
        coalesce(t.total_amount, m.total_amount) AS total_amount,
        list_count(
            [t.passenger_count, t.trip_distance, t.fare_amount, t.tip_amount, t.tolls_amount, t.total_amount]
        ) AS present_before
    FROM (SELECT *, (SELECT medians FROM medians) AS m FROM published_values) t
)
SELECT
    * EXCLUDE (present_before),
    (list_count([passenger_count, trip_distance, fare_amount, tip_amount, tolls_amount, total_amount])
        - present_before)::INTEGER AS filled_values
FROM filled
