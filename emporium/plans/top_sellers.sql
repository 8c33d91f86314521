-- top_sellers: the 25 sellers with orders and the most revenue.
SELECT seller_key, seller_city, seller_state, seller_tier, total_orders,
       CAST(total_revenue AS DECIMAL(12,2)) AS total_revenue, avg_review_score, total_items_sold
FROM gld_dim_sellers
WHERE total_orders > 0
ORDER BY total_revenue DESC NULLS FIRST, seller_key
LIMIT 25
