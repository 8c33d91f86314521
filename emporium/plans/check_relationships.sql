-- check_relationships: fact foreign keys with no dimension row.
SELECT 'customer_key' AS column_name, customer_key AS missing_value, count(*) AS fact_rows
FROM gld_fact_orders WHERE customer_key IS NOT NULL
  AND customer_key NOT IN (SELECT customer_key FROM gld_dim_customers WHERE customer_key IS NOT NULL)
GROUP BY customer_key
UNION ALL
SELECT 'product_key', product_key, count(*)
FROM gld_fact_orders WHERE product_key IS NOT NULL
  AND product_key NOT IN (SELECT product_key FROM gld_dim_products WHERE product_key IS NOT NULL)
GROUP BY product_key
UNION ALL
SELECT 'seller_key', seller_key, count(*)
FROM gld_fact_orders WHERE seller_key IS NOT NULL
  AND seller_key NOT IN (SELECT seller_key FROM gld_dim_sellers WHERE seller_key IS NOT NULL)
GROUP BY seller_key
UNION ALL
SELECT 'date_key', CAST(date_key AS VARCHAR), count(*)
FROM gld_fact_orders WHERE date_key IS NOT NULL
  AND date_key NOT IN (SELECT date_key FROM gld_dim_date)
GROUP BY date_key
