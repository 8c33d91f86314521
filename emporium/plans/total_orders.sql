-- total_orders: distinct orders.
SELECT total_orders FROM measures_overall
