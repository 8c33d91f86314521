-- gld_dim_customers: every bronze customer with order count, lifetime value,
-- mean order value, first and last purchase, mean review and segment.  Means
-- are rounded half away from zero in integer hundredths.
SELECT c.customer_id AS customer_key, c.customer_id, c.customer_unique_id, c.customer_city,
       c.customer_state, c.customer_zip,
       coalesce(a.total_orders, 0) AS total_orders,
       coalesce(a.lifetime_value, 0)::DECIMAL(20,2) AS lifetime_value,
       coalesce(a.avg_order_value, 0)::DECIMAL(10,2) AS avg_order_value,
       a.first_order_date, a.last_order_date, a.avg_review_score,
       CASE WHEN coalesce(a.total_orders, 0) = 0 THEN 'No Orders'
            WHEN a.total_orders = 1 THEN 'One-Time'
            WHEN a.total_orders <= 3 THEN 'Repeat'
            ELSE 'Loyal' END AS customer_segment
FROM brz_customers c
LEFT JOIN (
    SELECT customer_id, total_orders, lifetime_value, first_order_date, last_order_date,
           CAST(CAST(CASE WHEN nv = 0 THEN NULL WHEN sv >= 0 THEN (2 * sv + nv) // (2 * nv)
                          ELSE -((2 * (-sv) + nv) // (2 * nv)) END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2))
               AS avg_order_value,
           CAST(CAST(CASE WHEN nr = 0 THEN NULL WHEN sr >= 0 THEN (2 * sr + nr) // (2 * nr)
                          ELSE -((2 * (-sr) + nr) // (2 * nr)) END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(3,2))
               AS avg_review_score
    FROM (
        SELECT customer_id, count(DISTINCT order_id) AS total_orders,
               CAST(sum(total_order_value) AS DECIMAL(20,2)) AS lifetime_value,
               min(order_purchase_timestamp) AS first_order_date,
               max(order_purchase_timestamp) AS last_order_date,
               sum(CAST(total_order_value * 100 AS HUGEINT)) AS sv, count(total_order_value) AS nv,
               sum(CAST(avg_review_score * 100 AS HUGEINT)) AS sr, count(avg_review_score) AS nr
        FROM slv_orders_enriched
        WHERE customer_id IS NOT NULL
        GROUP BY customer_id
    ) AS sums
) a ON a.customer_id = c.customer_id
