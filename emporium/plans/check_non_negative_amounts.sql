-- check_non_negative_amounts: fact rows with a negative price or freight.
SELECT order_item_key, order_id, price, freight_value
FROM gld_fact_orders
WHERE price < 0 OR freight_value < 0
