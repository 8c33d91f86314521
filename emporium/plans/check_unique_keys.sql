-- check_unique_keys: key values occurring more than once, per checked column.
SELECT 'raw_orders' AS model, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM clean_raw_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'brz_orders' AS model, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM brz_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'slv_orders_enriched' AS model, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM slv_orders_enriched WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_customers' AS model, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM clean_raw_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'brz_customers' AS model, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM brz_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_products' AS model, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM clean_raw_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'brz_products' AS model, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM brz_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'slv_products_translated' AS model, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM slv_products_translated WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_sellers' AS model, 'seller_id' AS column_name, CAST(seller_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM clean_raw_sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1
UNION ALL
SELECT 'brz_sellers' AS model, 'seller_id' AS column_name, CAST(seller_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM brz_sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1
UNION ALL
SELECT 'gld_fact_orders' AS model, 'order_item_key' AS column_name, CAST(order_item_key AS VARCHAR) AS key_value, count(*) AS occurrences
FROM gld_fact_orders WHERE order_item_key IS NOT NULL GROUP BY order_item_key HAVING count(*) > 1
UNION ALL
SELECT 'gld_dim_customers' AS model, 'customer_key' AS column_name, CAST(customer_key AS VARCHAR) AS key_value, count(*) AS occurrences
FROM gld_dim_customers WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1
UNION ALL
SELECT 'gld_dim_products' AS model, 'product_key' AS column_name, CAST(product_key AS VARCHAR) AS key_value, count(*) AS occurrences
FROM gld_dim_products WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1
UNION ALL
SELECT 'gld_dim_sellers' AS model, 'seller_key' AS column_name, CAST(seller_key AS VARCHAR) AS key_value, count(*) AS occurrences
FROM gld_dim_sellers WHERE seller_key IS NOT NULL GROUP BY seller_key HAVING count(*) > 1
UNION ALL
SELECT 'gld_dim_date' AS model, 'date_key' AS column_name, CAST(date_key AS VARCHAR) AS key_value, count(*) AS occurrences
FROM gld_dim_date WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1
