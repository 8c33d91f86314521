-- seller_delivery_performance: delivered orders per seller, those on time and
-- their percentage, mean delivery days and mean review.
SELECT seller_key, delivered_orders, on_time_orders,
       CAST(CAST((2 * on_time_orders * 10000 + delivered_orders) // (2 * delivered_orders) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(5,2)) AS on_time_rate_pct,
       CAST(CAST(CASE WHEN nd = 0 THEN NULL WHEN sd >= 0 THEN (2 * sd * 10 + nd) // (2 * nd)
                      ELSE -((2 * (-sd) * 10 + nd) // (2 * nd)) END AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,1)) AS avg_delivery_days,
       CAST(CAST(CASE WHEN nr = 0 THEN NULL WHEN sr >= 0 THEN (2 * sr + nr) // (2 * nr)
                      ELSE -((2 * (-sr) + nr) // (2 * nr)) END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(3,2)) AS avg_review_score
FROM (
    SELECT seller_key, count(DISTINCT order_id) AS delivered_orders,
           CAST(count(DISTINCT CASE WHEN is_delivered_on_time THEN order_id END) AS HUGEINT) AS on_time_orders,
           sum(CAST(delivery_days AS HUGEINT)) AS sd, count(delivery_days) AS nd,
           sum(CAST(review_score * 100 AS HUGEINT)) AS sr, count(review_score) AS nr
    FROM gld_fact_orders
    WHERE order_status = 'delivered'
    GROUP BY seller_key
) AS g
