-- late_delivery_review_penalty: mean order review of delivered orders on time,
-- under ten days late and ten or more days late, with the gap to on time.
WITH g AS (
    SELECT CASE WHEN is_delivered_on_time THEN 'on_time'
                WHEN delivery_vs_estimate_days <= -10 THEN 'late_10_plus_days'
                ELSE 'late_under_10_days' END AS lateness_group,
           count(*) AS orders, sum(CAST(avg_review_score * 100 AS HUGEINT)) AS s
    FROM slv_orders_enriched
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
      AND order_estimated_delivery_date IS NOT NULL AND avg_review_score IS NOT NULL
    GROUP BY 1
), base AS (SELECT s AS s0, orders AS n0 FROM g WHERE lateness_group = 'on_time')
SELECT g.lateness_group, g.orders,
       CAST(CAST((2 * g.s + g.orders) // (2 * g.orders) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(3,2)) AS avg_review_score,
       CAST(CAST(CASE WHEN base.n0 IS NULL THEN NULL
                      WHEN g.s * base.n0 - base.s0 * g.orders >= 0
                      THEN (2 * (g.s * base.n0 - base.s0 * g.orders) + g.orders * base.n0) // (2 * g.orders * base.n0)
                      ELSE -((2 * (base.s0 * g.orders - g.s * base.n0) + g.orders * base.n0) // (2 * g.orders * base.n0))
                 END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(3,2)) AS review_gap
FROM g LEFT JOIN base ON true
