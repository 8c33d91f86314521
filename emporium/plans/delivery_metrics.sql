-- delivery_metrics: whole days from purchase to delivery and from delivery to
-- the estimate, truncated toward zero, and the never-NULL on-time flag.
SELECT order_id,
       CAST(date_sub('day', order_purchase_timestamp, order_delivered_customer_date) AS INTEGER) AS delivery_days,
       CAST(date_sub('day', order_delivered_customer_date, order_estimated_delivery_date) AS INTEGER)
           AS delivery_vs_estimate_days,
       coalesce(order_delivered_customer_date <= order_estimated_delivery_date, false) AS is_delivered_on_time
FROM brz_orders
