-- payment_mix_by_month: per purchase month and primary payment type, orders,
-- total paid and its share of the month's total paid.
WITH g AS (
    SELECT d.year_month, o.primary_payment_type, count(DISTINCT o.order_id) AS orders,
           CAST(sum(o.total_payment_value) AS DECIMAL(20,2)) AS total_payment_value
    FROM slv_orders_enriched o
    JOIN gld_dim_date d ON d.date_key = CAST(strftime(o.order_purchase_timestamp, '%Y%m%d') AS INTEGER)
    GROUP BY d.year_month, o.primary_payment_type
), m AS (
    SELECT year_month, sum(CAST(total_payment_value * 100 AS HUGEINT)) AS month_cents FROM g GROUP BY year_month
)
SELECT g.year_month, g.primary_payment_type, g.orders, g.total_payment_value,
       CAST(CAST(CASE WHEN m.month_cents = 0 THEN NULL
                      WHEN (g.total_payment_value >= 0) = (m.month_cents >= 0)
                      THEN (2 * abs(CAST(g.total_payment_value * 100 AS HUGEINT)) * 10000 + abs(m.month_cents)) // (2 * abs(m.month_cents))
                      ELSE -((2 * abs(CAST(g.total_payment_value * 100 AS HUGEINT)) * 10000 + abs(m.month_cents)) // (2 * abs(m.month_cents)))
                 END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS payment_share_pct
FROM g JOIN m ON m.year_month = g.year_month
ORDER BY g.year_month, g.primary_payment_type NULLS LAST
