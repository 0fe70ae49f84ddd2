SELECT vendor_name, count(*) AS trips, sum(total_amount) FILTER (NOT isnan(total_amount)) AS total_revenue
FROM stored_fact JOIN stored_vendor_dim USING (vendor_key)
GROUP BY vendor_name
