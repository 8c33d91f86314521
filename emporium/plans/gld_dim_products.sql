-- gld_dim_products: every translated product with distinct orders, revenue and
-- mean price over all its items.
SELECT p.product_id AS product_key, p.product_id, p.product_category, p.product_category_portuguese,
       p.product_name_length, p.product_description_length, p.product_photos_qty, p.product_weight_g,
       p.product_length_cm, p.product_height_cm, p.product_width_cm,
       coalesce(a.times_ordered, 0) AS times_ordered,
       coalesce(a.total_revenue, 0)::DECIMAL(20,2) AS total_revenue,
       coalesce(CAST(CAST(CASE WHEN a.n = 0 THEN NULL WHEN a.s >= 0 THEN (2 * a.s + a.n) // (2 * a.n)
                               ELSE -((2 * (-a.s) + a.n) // (2 * a.n)) END AS DECIMAL(38,0)) * 0.01
                     AS DECIMAL(10,2)), 0)::DECIMAL(10,2) AS avg_price
FROM slv_products_translated p
LEFT JOIN (
    SELECT product_id, count(DISTINCT order_id) AS times_ordered,
           CAST(sum(price) AS DECIMAL(20,2)) AS total_revenue,
           sum(CAST(price * 100 AS HUGEINT)) AS s, count(price) AS n
    FROM brz_order_items
    GROUP BY product_id
) a ON a.product_id = p.product_id
