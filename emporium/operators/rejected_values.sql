-- Raw values that are there but do not parse as the time or number they should be.
WITH cells AS (
    SELECT 'raw_orders' AS table_name, column_name, value, 'time' AS kind
    FROM (SELECT order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date FROM raw_orders)
    UNPIVOT (value FOR column_name IN (order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date))
    UNION ALL
    SELECT 'raw_order_items' AS table_name, column_name, value, 'time' AS kind
    FROM (SELECT shipping_limit_date FROM raw_order_items)
    UNPIVOT (value FOR column_name IN (shipping_limit_date))
    UNION ALL
    SELECT 'raw_order_items' AS table_name, column_name, value, 'number' AS kind
    FROM (SELECT price, freight_value FROM raw_order_items)
    UNPIVOT (value FOR column_name IN (price, freight_value))
    UNION ALL
    SELECT 'raw_order_payments' AS table_name, column_name, value, 'number' AS kind
    FROM (SELECT payment_installments, payment_value FROM raw_order_payments)
    UNPIVOT (value FOR column_name IN (payment_installments, payment_value))
    UNION ALL
    SELECT 'raw_order_reviews' AS table_name, column_name, value, 'time' AS kind
    FROM (SELECT review_creation_date, review_answer_timestamp FROM raw_order_reviews)
    UNPIVOT (value FOR column_name IN (review_creation_date, review_answer_timestamp))
    UNION ALL
    SELECT 'raw_order_reviews' AS table_name, column_name, value, 'number' AS kind
    FROM (SELECT review_score FROM raw_order_reviews)
    UNPIVOT (value FOR column_name IN (review_score))
    UNION ALL
    SELECT 'raw_customers' AS table_name, column_name, value, 'whole' AS kind
    FROM (SELECT customer_zip_code_prefix FROM raw_customers)
    UNPIVOT (value FOR column_name IN (customer_zip_code_prefix))
    UNION ALL
    SELECT 'raw_products' AS table_name, column_name, value, 'number' AS kind
    FROM (SELECT product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm FROM raw_products)
    UNPIVOT (value FOR column_name IN (product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm))
    UNION ALL
    SELECT 'raw_sellers' AS table_name, column_name, value, 'whole' AS kind
    FROM (SELECT seller_zip_code_prefix FROM raw_sellers)
    UNPIVOT (value FOR column_name IN (seller_zip_code_prefix))
    UNION ALL
    SELECT 'raw_geolocation' AS table_name, column_name, value, 'whole' AS kind
    FROM (SELECT geolocation_zip_code_prefix FROM raw_geolocation)
    UNPIVOT (value FOR column_name IN (geolocation_zip_code_prefix))
), stripped AS (
    SELECT *, trim(value, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS text
    FROM cells
    WHERE value NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None')
)
SELECT table_name, column_name, value, count(*) AS occurrences
FROM stripped
WHERE text <> '' AND CASE kind
    WHEN 'time' THEN NOT regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
        OR try_cast(text AS TIMESTAMP) IS NULL
    WHEN 'number' THEN NOT regexp_full_match(text, '[+-]?[0-9]+([.][0-9]+)?')
    ELSE NOT regexp_full_match(text, '[0-9]+') OR try_cast(text AS BIGINT) IS NULL END
GROUP BY ALL
