-- check_delivery_days: delivered fact rows with negative delivery days.
SELECT order_item_key, order_id, delivery_days, order_status
FROM gld_fact_orders
WHERE order_status = 'delivered' AND delivery_days < 0
