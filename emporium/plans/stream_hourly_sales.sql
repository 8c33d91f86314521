-- Orders, items and revenue per hour of purchase.
WITH bought AS (
    SELECT DISTINCT order_id, date_trunc('hour', order_purchase_timestamp) AS purchase_hour
    FROM brz_orders WHERE order_purchase_timestamp IS NOT NULL
)
SELECT purchase_hour, count(DISTINCT order_id) AS total_orders, count(*) AS total_items_sold,
       sum(price)::DECIMAL(20, 2) AS total_revenue
FROM bought JOIN brz_order_items USING (order_id) GROUP BY purchase_hour
