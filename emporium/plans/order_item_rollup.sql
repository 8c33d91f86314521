-- order_item_rollup: per order, item rows, price and freight sums and their
-- total, and the smallest seller and product ids.
SELECT order_id, count(*) AS item_count,
       CAST(sum(price) AS DECIMAL(20,2)) AS total_price,
       CAST(sum(freight_value) AS DECIMAL(20,2)) AS total_freight,
       CAST(sum(price) + sum(freight_value) AS DECIMAL(20,2)) AS total_order_value,
       min(seller_id) AS primary_seller_id,
       min(product_id) AS primary_product_id
FROM brz_order_items
GROUP BY order_id
