-- category_revenue: top 15 categories by revenue with distinct orders, mean
-- item price and mean review, means rounded half away from zero.
SELECT product_category, total_orders, total_revenue,
       CAST(CAST(CASE WHEN np = 0 THEN NULL WHEN sp >= 0 THEN (2 * sp + np) // (2 * np)
                      ELSE -((2 * (-sp) + np) // (2 * np)) END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS avg_price,
       CAST(CAST(CASE WHEN nr = 0 THEN NULL WHEN sr >= 0 THEN (2 * sr + nr) // (2 * nr)
                      ELSE -((2 * (-sr) + nr) // (2 * nr)) END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(3,2)) AS avg_review
FROM (
    SELECT p.product_category, count(DISTINCT f.order_id) AS total_orders,
           CAST(sum(f.price) AS DECIMAL(12,2)) AS total_revenue,
           sum(CAST(f.price * 100 AS HUGEINT)) AS sp, count(f.price) AS np,
           sum(CAST(f.review_score * 100 AS HUGEINT)) AS sr, count(f.review_score) AS nr
    FROM gld_fact_orders f
    JOIN gld_dim_products p ON p.product_key = f.product_key
    GROUP BY p.product_category
) AS g
ORDER BY total_revenue DESC NULLS FIRST, product_category
LIMIT 15
