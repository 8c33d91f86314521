-- check_not_null_columns: null rows of each of the 27 checked columns.
SELECT 'raw_orders' AS model, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM clean_raw_orders
UNION ALL
SELECT 'brz_orders' AS model, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM brz_orders
UNION ALL
SELECT 'slv_orders_enriched' AS model, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM slv_orders_enriched
UNION ALL
SELECT 'raw_customers' AS model, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM clean_raw_customers
UNION ALL
SELECT 'brz_customers' AS model, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM brz_customers
UNION ALL
SELECT 'raw_products' AS model, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_rows FROM clean_raw_products
UNION ALL
SELECT 'brz_products' AS model, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_rows FROM brz_products
UNION ALL
SELECT 'slv_products_translated' AS model, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_rows FROM slv_products_translated
UNION ALL
SELECT 'raw_sellers' AS model, 'seller_id' AS column_name, count(*) FILTER (WHERE seller_id IS NULL) AS null_rows FROM clean_raw_sellers
UNION ALL
SELECT 'brz_sellers' AS model, 'seller_id' AS column_name, count(*) FILTER (WHERE seller_id IS NULL) AS null_rows FROM brz_sellers
UNION ALL
SELECT 'gld_fact_orders' AS model, 'order_item_key' AS column_name, count(*) FILTER (WHERE order_item_key IS NULL) AS null_rows FROM gld_fact_orders
UNION ALL
SELECT 'gld_dim_customers' AS model, 'customer_key' AS column_name, count(*) FILTER (WHERE customer_key IS NULL) AS null_rows FROM gld_dim_customers
UNION ALL
SELECT 'gld_dim_products' AS model, 'product_key' AS column_name, count(*) FILTER (WHERE product_key IS NULL) AS null_rows FROM gld_dim_products
UNION ALL
SELECT 'gld_dim_sellers' AS model, 'seller_key' AS column_name, count(*) FILTER (WHERE seller_key IS NULL) AS null_rows FROM gld_dim_sellers
UNION ALL
SELECT 'gld_dim_date' AS model, 'date_key' AS column_name, count(*) FILTER (WHERE date_key IS NULL) AS null_rows FROM gld_dim_date
UNION ALL
SELECT 'brz_orders' AS model, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM brz_orders
UNION ALL
SELECT 'brz_order_items' AS model, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM brz_order_items
UNION ALL
SELECT 'brz_order_items' AS model, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_rows FROM brz_order_items
UNION ALL
SELECT 'brz_order_payments' AS model, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM brz_order_payments
UNION ALL
SELECT 'brz_order_reviews' AS model, 'review_id' AS column_name, count(*) FILTER (WHERE review_id IS NULL) AS null_rows FROM brz_order_reviews
UNION ALL
SELECT 'brz_order_reviews' AS model, 'review_score' AS column_name, count(*) FILTER (WHERE review_score IS NULL) AS null_rows FROM brz_order_reviews
UNION ALL
SELECT 'gld_fact_orders' AS model, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM gld_fact_orders
UNION ALL
SELECT 'gld_fact_orders' AS model, 'customer_key' AS column_name, count(*) FILTER (WHERE customer_key IS NULL) AS null_rows FROM gld_fact_orders
UNION ALL
SELECT 'gld_fact_orders' AS model, 'product_key' AS column_name, count(*) FILTER (WHERE product_key IS NULL) AS null_rows FROM gld_fact_orders
UNION ALL
SELECT 'gld_fact_orders' AS model, 'seller_key' AS column_name, count(*) FILTER (WHERE seller_key IS NULL) AS null_rows FROM gld_fact_orders
UNION ALL
SELECT 'gld_fact_orders' AS model, 'date_key' AS column_name, count(*) FILTER (WHERE date_key IS NULL) AS null_rows FROM gld_fact_orders
UNION ALL
SELECT 'gld_fact_orders' AS model, 'price' AS column_name, count(*) FILTER (WHERE price IS NULL) AS null_rows FROM gld_fact_orders
