WITH labelled AS (
    SELECT
        printf('%04d-%02d', source_year, source_month) AS period,
        coalesce(vendor_name, '(none)') AS vendor,
        coalesce(payment_description, '(none)') AS payment,
        total_amount
    FROM stored_fact LEFT JOIN stored_vendor_dim USING (vendor_key) LEFT JOIN stored_payment_dim USING (payment_key)
)
SELECT
    grouping(period, vendor, payment)::INTEGER AS total_level,
    coalesce(period, '(all)') AS source_period,
    coalesce(vendor, '(all)') AS vendor_name,
    coalesce(payment, '(all)') AS payment_description,
    count(*) AS trips,
    sum(total_amount) FILTER (NOT isnan(total_amount)) AS revenue
FROM labelled
GROUP BY CUBE (period, vendor, payment)
HAVING count(*) > 0
