-- check_review_range: fact rows whose order review mean is below 1 or above 5.
SELECT order_item_key, order_id, review_score
FROM gld_fact_orders
WHERE review_score < 1 OR review_score > 5
