-- monthly_on_time_rate: delivered orders per purchase month, those on time,
-- and the percentage rounded half away from zero.
SELECT year_month, total_orders, on_time_orders,
       CAST(CAST((2 * on_time_orders * 10000 + total_orders) // (2 * total_orders) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(5,2)) AS on_time_rate_pct
FROM (
    SELECT d.year_month, count(DISTINCT f.order_id) AS total_orders,
           CAST(count(DISTINCT CASE WHEN f.is_delivered_on_time THEN f.order_id END) AS HUGEINT) AS on_time_orders
    FROM gld_fact_orders f
    JOIN gld_dim_date d ON d.date_key = f.date_key
    WHERE f.order_status = 'delivered'
    GROUP BY d.year_month
) AS g
ORDER BY year_month
