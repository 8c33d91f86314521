-- Pairs of products that at least two orders contain, and their lift.
WITH contents AS (
    SELECT DISTINCT order_id, product_key AS product FROM gld_fact_orders WHERE order_id <> ''
), sold AS (
    SELECT product, count(*) AS orders FROM contents GROUP BY product
), pairs AS (
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_together
    FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product < b.product
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT product_a, product_b, orders_together, sa.orders AS orders_a, sb.orders AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM contents)::DOUBLE
           / (sa.orders::DOUBLE * sb.orders::DOUBLE) AS lift
FROM pairs JOIN sold sa ON sa.product = product_a JOIN sold sb ON sb.product = product_b
