-- check_accepted_values: bronze statuses and payment types outside their lists.
SELECT 'brz_orders' AS model, 'order_status' AS column_name, order_status AS value, count(*) AS occurrences
FROM brz_orders
WHERE order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing',
                           'created', 'approved')
GROUP BY order_status
UNION ALL
SELECT 'brz_order_payments', 'payment_type', payment_type, count(*)
FROM brz_order_payments
WHERE payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
GROUP BY payment_type
