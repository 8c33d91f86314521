-- brz_orders: cleaned orders that have an order id.
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM clean_raw_orders
WHERE order_id IS NOT NULL
