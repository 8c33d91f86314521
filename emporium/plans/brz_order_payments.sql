-- brz_order_payments: payments with an order id; instalments rounded half to
-- even, value as decimal(10,2).
SELECT order_id, payment_sequential, payment_type,
       CAST(round_even(payment_installments, 0) AS INTEGER) AS payment_installments,
       CAST(CAST(payment_value AS VARCHAR) AS DECIMAL(10,2)) AS payment_value
FROM clean_raw_order_payments
WHERE order_id IS NOT NULL
