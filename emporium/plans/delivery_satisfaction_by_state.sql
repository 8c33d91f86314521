-- delivery_satisfaction_by_state: delivered orders per customer state with
-- mean delivery days, mean review and on-time percentage.
SELECT customer_state, total_orders,
       CAST(CAST(CASE WHEN nd = 0 THEN NULL WHEN sd >= 0 THEN (2 * sd * 10 + nd) // (2 * nd)
                      ELSE -((2 * (-sd) * 10 + nd) // (2 * nd)) END AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,1)) AS avg_delivery_days,
       CAST(CAST(CASE WHEN nr = 0 THEN NULL WHEN sr >= 0 THEN (2 * sr + nr) // (2 * nr)
                      ELSE -((2 * (-sr) + nr) // (2 * nr)) END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(3,2)) AS avg_review_score,
       CAST(CAST((2 * on_time * 10000 + total_orders) // (2 * total_orders) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2))
           AS on_time_rate_pct
FROM (
    SELECT c.customer_state, count(DISTINCT f.order_id) AS total_orders,
           CAST(count(DISTINCT CASE WHEN f.is_delivered_on_time THEN f.order_id END) AS HUGEINT) AS on_time,
           sum(CAST(f.delivery_days AS HUGEINT)) AS sd, count(f.delivery_days) AS nd,
           sum(CAST(f.review_score * 100 AS HUGEINT)) AS sr, count(f.review_score) AS nr
    FROM gld_fact_orders f
    LEFT JOIN gld_dim_customers c ON c.customer_key = f.customer_key
    WHERE f.order_status = 'delivered'
    GROUP BY c.customer_state
) AS g
