-- Late deliveries, each seller's part in them and the cause.
WITH sellers AS (
    SELECT order_id, seller_id, min(shipping_limit_date) AS handover_limit
    FROM brz_order_items GROUP BY order_id, seller_id
), late AS (
    SELECT o.order_id, s.seller_id,
           epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date) AS late_us,
           epoch_us(order_delivered_carrier_date) - epoch_us(handover_limit) AS handover_us
    FROM brz_orders o JOIN sellers s ON s.order_id = o.order_id
    WHERE order_status = 'delivered' AND order_delivered_customer_date > order_estimated_delivery_date
)
SELECT order_id, seller_id, (late_us // 86400000000)::INT AS days_late,
       trunc(handover_us / 86400000000)::INT AS handover_days_late,
       CASE WHEN handover_us IS NULL THEN 'unknown' WHEN handover_us <= 0 THEN 'carrier'
            WHEN late_us <= handover_us THEN 'seller' ELSE 'both' END AS cause
FROM late
