-- quality_report: every check of the suite with its failure count and status.
SELECT check_type, model, CAST(column_name AS VARCHAR) AS column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
SELECT 'unique' AS check_type, 'raw_orders' AS model, 'order_id' AS column_name,
       (SELECT count(*) FROM (SELECT order_id FROM clean_raw_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1) AS d) AS failures
UNION ALL
SELECT 'unique' AS check_type, 'brz_orders' AS model, 'order_id' AS column_name,
       (SELECT count(*) FROM (SELECT order_id FROM brz_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1) AS d) AS failures
UNION ALL
SELECT 'unique' AS check_type, 'slv_orders_enriched' AS model, 'order_id' AS column_name,
       (SELECT count(*) FROM (SELECT order_id FROM slv_orders_enriched WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1) AS d) AS failures
UNION ALL
SELECT 'unique' AS check_type, 'raw_customers' AS model, 'customer_id' AS column_name,
       (SELECT count(*) FROM (SELECT customer_id FROM clean_raw_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1) AS d) AS failures
UNION ALL
SELECT 'unique' AS check_type, 'brz_customers' AS model, 'customer_id' AS column_name,
       (SELECT count(*) FROM (SELECT customer_id FROM brz_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1) AS d) AS failures
UNION ALL
SELECT 'unique' AS check_type, 'raw_products' AS model, 'product_id' AS column_name,
       (SELECT count(*) FROM (SELECT product_id FROM clean_raw_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1) AS d) AS failures
UNION ALL
SELECT 'unique' AS check_type, 'brz_products' AS model, 'product_id' AS column_name,
       (SELECT count(*) FROM (SELECT product_id FROM brz_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1) AS d) AS failures
UNION ALL
SELECT 'unique' AS check_type, 'slv_products_translated' AS model, 'product_id' AS column_name,
       (SELECT count(*) FROM (SELECT product_id FROM slv_products_translated WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1) AS d) AS failures
UNION ALL
SELECT 'unique' AS check_type, 'raw_sellers' AS model, 'seller_id' AS column_name,
       (SELECT count(*) FROM (SELECT seller_id FROM clean_raw_sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1) AS d) AS failures
UNION ALL
SELECT 'unique' AS check_type, 'brz_sellers' AS model, 'seller_id' AS column_name,
       (SELECT count(*) FROM (SELECT seller_id FROM brz_sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1) AS d) AS failures
UNION ALL
SELECT 'unique' AS check_type, 'gld_fact_orders' AS model, 'order_item_key' AS column_name,
       (SELECT count(*) FROM (SELECT order_item_key FROM gld_fact_orders WHERE order_item_key IS NOT NULL GROUP BY order_item_key HAVING count(*) > 1) AS d) AS failures
UNION ALL
SELECT 'unique' AS check_type, 'gld_dim_customers' AS model, 'customer_key' AS column_name,
       (SELECT count(*) FROM (SELECT customer_key FROM gld_dim_customers WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1) AS d) AS failures
UNION ALL
SELECT 'unique' AS check_type, 'gld_dim_products' AS model, 'product_key' AS column_name,
       (SELECT count(*) FROM (SELECT product_key FROM gld_dim_products WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1) AS d) AS failures
UNION ALL
SELECT 'unique' AS check_type, 'gld_dim_sellers' AS model, 'seller_key' AS column_name,
       (SELECT count(*) FROM (SELECT seller_key FROM gld_dim_sellers WHERE seller_key IS NOT NULL GROUP BY seller_key HAVING count(*) > 1) AS d) AS failures
UNION ALL
SELECT 'unique' AS check_type, 'gld_dim_date' AS model, 'date_key' AS column_name,
       (SELECT count(*) FROM (SELECT date_key FROM gld_dim_date WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1) AS d) AS failures
UNION ALL
SELECT 'not_null', 'raw_orders', 'order_id', (SELECT count(*) FROM clean_raw_orders WHERE order_id IS NULL)
UNION ALL
SELECT 'not_null', 'brz_orders', 'order_id', (SELECT count(*) FROM brz_orders WHERE order_id IS NULL)
UNION ALL
SELECT 'not_null', 'slv_orders_enriched', 'order_id', (SELECT count(*) FROM slv_orders_enriched WHERE order_id IS NULL)
UNION ALL
SELECT 'not_null', 'raw_customers', 'customer_id', (SELECT count(*) FROM clean_raw_customers WHERE customer_id IS NULL)
UNION ALL
SELECT 'not_null', 'brz_customers', 'customer_id', (SELECT count(*) FROM brz_customers WHERE customer_id IS NULL)
UNION ALL
SELECT 'not_null', 'raw_products', 'product_id', (SELECT count(*) FROM clean_raw_products WHERE product_id IS NULL)
UNION ALL
SELECT 'not_null', 'brz_products', 'product_id', (SELECT count(*) FROM brz_products WHERE product_id IS NULL)
UNION ALL
SELECT 'not_null', 'slv_products_translated', 'product_id', (SELECT count(*) FROM slv_products_translated WHERE product_id IS NULL)
UNION ALL
SELECT 'not_null', 'raw_sellers', 'seller_id', (SELECT count(*) FROM clean_raw_sellers WHERE seller_id IS NULL)
UNION ALL
SELECT 'not_null', 'brz_sellers', 'seller_id', (SELECT count(*) FROM brz_sellers WHERE seller_id IS NULL)
UNION ALL
SELECT 'not_null', 'gld_fact_orders', 'order_item_key', (SELECT count(*) FROM gld_fact_orders WHERE order_item_key IS NULL)
UNION ALL
SELECT 'not_null', 'gld_dim_customers', 'customer_key', (SELECT count(*) FROM gld_dim_customers WHERE customer_key IS NULL)
UNION ALL
SELECT 'not_null', 'gld_dim_products', 'product_key', (SELECT count(*) FROM gld_dim_products WHERE product_key IS NULL)
UNION ALL
SELECT 'not_null', 'gld_dim_sellers', 'seller_key', (SELECT count(*) FROM gld_dim_sellers WHERE seller_key IS NULL)
UNION ALL
SELECT 'not_null', 'gld_dim_date', 'date_key', (SELECT count(*) FROM gld_dim_date WHERE date_key IS NULL)
UNION ALL
SELECT 'not_null', 'brz_orders', 'customer_id', (SELECT count(*) FROM brz_orders WHERE customer_id IS NULL)
UNION ALL
SELECT 'not_null', 'brz_order_items', 'order_id', (SELECT count(*) FROM brz_order_items WHERE order_id IS NULL)
UNION ALL
SELECT 'not_null', 'brz_order_items', 'product_id', (SELECT count(*) FROM brz_order_items WHERE product_id IS NULL)
UNION ALL
SELECT 'not_null', 'brz_order_payments', 'order_id', (SELECT count(*) FROM brz_order_payments WHERE order_id IS NULL)
UNION ALL
SELECT 'not_null', 'brz_order_reviews', 'review_id', (SELECT count(*) FROM brz_order_reviews WHERE review_id IS NULL)
UNION ALL
SELECT 'not_null', 'brz_order_reviews', 'review_score', (SELECT count(*) FROM brz_order_reviews WHERE review_score IS NULL)
UNION ALL
SELECT 'not_null', 'gld_fact_orders', 'order_id', (SELECT count(*) FROM gld_fact_orders WHERE order_id IS NULL)
UNION ALL
SELECT 'not_null', 'gld_fact_orders', 'customer_key', (SELECT count(*) FROM gld_fact_orders WHERE customer_key IS NULL)
UNION ALL
SELECT 'not_null', 'gld_fact_orders', 'product_key', (SELECT count(*) FROM gld_fact_orders WHERE product_key IS NULL)
UNION ALL
SELECT 'not_null', 'gld_fact_orders', 'seller_key', (SELECT count(*) FROM gld_fact_orders WHERE seller_key IS NULL)
UNION ALL
SELECT 'not_null', 'gld_fact_orders', 'date_key', (SELECT count(*) FROM gld_fact_orders WHERE date_key IS NULL)
UNION ALL
SELECT 'not_null', 'gld_fact_orders', 'price', (SELECT count(*) FROM gld_fact_orders WHERE price IS NULL)
UNION ALL
SELECT 'accepted_values', 'brz_orders', 'order_status', (SELECT count(DISTINCT order_status) FROM brz_orders WHERE order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved'))
UNION ALL
SELECT 'accepted_values', 'brz_order_payments', 'payment_type', (SELECT count(DISTINCT payment_type) FROM brz_order_payments WHERE payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined'))
UNION ALL
SELECT 'relationships', 'gld_fact_orders', 'customer_key',
       (SELECT count(DISTINCT customer_key) FROM gld_fact_orders WHERE customer_key IS NOT NULL
        AND customer_key NOT IN (SELECT customer_key FROM gld_dim_customers WHERE customer_key IS NOT NULL))
UNION ALL
SELECT 'relationships', 'gld_fact_orders', 'product_key',
       (SELECT count(DISTINCT product_key) FROM gld_fact_orders WHERE product_key IS NOT NULL
        AND product_key NOT IN (SELECT product_key FROM gld_dim_products WHERE product_key IS NOT NULL))
UNION ALL
SELECT 'relationships', 'gld_fact_orders', 'seller_key',
       (SELECT count(DISTINCT seller_key) FROM gld_fact_orders WHERE seller_key IS NOT NULL
        AND seller_key NOT IN (SELECT seller_key FROM gld_dim_sellers WHERE seller_key IS NOT NULL))
UNION ALL
SELECT 'relationships', 'gld_fact_orders', 'date_key',
       (SELECT count(DISTINCT date_key) FROM gld_fact_orders WHERE date_key IS NOT NULL
        AND date_key NOT IN (SELECT date_key FROM gld_dim_date WHERE date_key IS NOT NULL))
UNION ALL
SELECT 'non_negative_amounts', 'gld_fact_orders', NULL, (SELECT count(*) FROM gld_fact_orders WHERE price < 0 OR freight_value < 0)
UNION ALL
SELECT 'review_range', 'gld_fact_orders', NULL, (SELECT count(*) FROM gld_fact_orders WHERE review_score < 1 OR review_score > 5)
UNION ALL
SELECT 'delivery_days', 'gld_fact_orders', NULL, (SELECT count(*) FROM gld_fact_orders WHERE order_status = 'delivered' AND delivery_days < 0)
) AS checks
