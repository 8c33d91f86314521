-- gld_dim_sellers: every bronze seller with orders, items, revenue, mean item
-- price, item-weighted mean of the orders' review means, and revenue tier.
SELECT s.seller_id AS seller_key, s.seller_id, s.seller_city, s.seller_state, s.seller_zip,
       coalesce(a.total_orders, 0) AS total_orders,
       coalesce(a.total_items_sold, 0) AS total_items_sold,
       coalesce(a.total_revenue, 0)::DECIMAL(20,2) AS total_revenue,
       coalesce(CAST(CAST(CASE WHEN a.np = 0 THEN NULL WHEN a.sp >= 0 THEN (2 * a.sp + a.np) // (2 * a.np)
                               ELSE -((2 * (-a.sp) + a.np) // (2 * a.np)) END AS DECIMAL(38,0)) * 0.01
                     AS DECIMAL(10,2)), 0)::DECIMAL(10,2) AS avg_item_price,
       CAST(CAST(CASE WHEN a.nr = 0 THEN NULL WHEN a.sr >= 0 THEN (2 * a.sr + a.nr) // (2 * a.nr)
                      ELSE -((2 * (-a.sr) + a.nr) // (2 * a.nr)) END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(3,2))
           AS avg_review_score,
       CASE WHEN coalesce(a.total_revenue, 0) = 0 THEN 'Inactive'
            WHEN a.total_revenue >= 50000 THEN 'Platinum'
            WHEN a.total_revenue >= 10000 THEN 'Gold'
            WHEN a.total_revenue >= 1000 THEN 'Silver'
            ELSE 'Bronze' END AS seller_tier
FROM brz_sellers s
LEFT JOIN (
    SELECT i.seller_id, count(DISTINCT i.order_id) AS total_orders, count(*) AS total_items_sold,
           CAST(sum(i.price) AS DECIMAL(20,2)) AS total_revenue,
           sum(CAST(i.price * 100 AS HUGEINT)) AS sp, count(i.price) AS np,
           sum(CAST(r.avg_review_score * 100 AS HUGEINT)) AS sr, count(r.avg_review_score) AS nr
    FROM brz_order_items i
    LEFT JOIN order_review_rollup r ON r.order_id = i.order_id
    WHERE i.seller_id IS NOT NULL
    GROUP BY i.seller_id
) a ON a.seller_id = s.seller_id
