WITH months AS (
    SELECT
        PULocationID AS location_id,
        date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
        count(*) AS trips,
        sum(total_amount) AS revenue
    FROM valid_trips
    WHERE PULocationID IS NOT NULL
    GROUP BY ALL
)
SELECT
    m.*,
    m.revenue / last_month.revenue AS month_ratio,
    m.revenue / last_year.revenue AS year_ratio,
    sum(m.revenue) OVER (PARTITION BY m.location_id, year(m.pickup_month) ORDER BY m.pickup_month) AS ytd_revenue
FROM months m
LEFT JOIN months last_month
    ON last_month.location_id = m.location_id AND last_month.pickup_month = m.pickup_month - INTERVAL 1 MONTH
LEFT JOIN months last_year
    ON last_year.location_id = m.location_id AND last_year.pickup_month = m.pickup_month - INTERVAL 1 YEAR
