-- gld_fact_orders: one row per (item, enriched order) pair with equal order id.
SELECT md5(i.order_id || '-' || CAST(i.order_item_id AS VARCHAR)) AS order_item_key,
       i.order_id, i.order_item_id,
       o.customer_id AS customer_key, i.product_id AS product_key, i.seller_id AS seller_key,
       CAST(strftime(o.order_purchase_timestamp, '%Y%m%d') AS INTEGER) AS date_key,
       o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_customer_date, o.order_estimated_delivery_date,
       i.price, i.freight_value, CAST(i.price + i.freight_value AS DECIMAL(11,2)) AS total_item_value,
       o.delivery_days, o.delivery_vs_estimate_days, o.is_delivered_on_time,
       o.avg_review_score AS review_score, o.primary_payment_type, o.max_installments
FROM brz_order_items i
JOIN slv_orders_enriched o ON o.order_id = i.order_id
