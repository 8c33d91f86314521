-- total_order_value: sum of price plus freight per item.
SELECT total_order_value FROM measures_overall
