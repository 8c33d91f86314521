-- monthly_sales: orders, revenue and mean item price per calendar month.
SELECT year, month, month_name, total_orders, total_revenue,
       CAST(CAST(CASE WHEN np = 0 THEN NULL WHEN sp >= 0 THEN (2 * sp + np) // (2 * np)
                      ELSE -((2 * (-sp) + np) // (2 * np)) END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2))
           AS avg_item_price
FROM (
    SELECT d.year, d.month, d.month_name, count(DISTINCT f.order_id) AS total_orders,
           CAST(sum(f.price) AS DECIMAL(12,2)) AS total_revenue,
           sum(CAST(f.price * 100 AS HUGEINT)) AS sp, count(f.price) AS np
    FROM gld_fact_orders f
    JOIN gld_dim_date d ON d.date_key = f.date_key
    GROUP BY d.year, d.month, d.month_name
) AS g
ORDER BY year, month
