-- What was paid for each order against the value of its items.
SELECT order_id, order_value, paid_value, (paid_value - order_value)::DECIMAL(20, 2) AS difference,
       CASE WHEN order_id NOT IN (SELECT order_id FROM brz_orders) THEN 'unknown_order'
            WHEN order_id NOT IN (SELECT order_id FROM brz_order_items) THEN 'no_items'
            WHEN order_id NOT IN (SELECT order_id FROM brz_order_payments) THEN 'no_payment'
            WHEN paid_value < order_value THEN 'underpaid'
            WHEN paid_value > order_value THEN 'overpaid' ELSE 'matched' END AS status
FROM (SELECT order_id, coalesce(total_order_value, 0)::DECIMAL(20, 2) AS order_value,
             coalesce(total_payment_value, 0)::DECIMAL(20, 2) AS paid_value
      FROM order_item_rollup FULL JOIN order_payment_rollup USING (order_id))
