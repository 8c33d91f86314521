-- average_order_value: revenue per distinct order; 0 without orders.
SELECT average_order_value FROM measures_overall
