-- order_payment_rollup: per order, total paid, distinct payment types, most
-- instalments and the type of the largest payment (a NULL value first, ties
-- to the lower sequence number, then the smaller type).
SELECT order_id,
       CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_payment_value,
       count(DISTINCT payment_type) AS payment_type_count,
       max(payment_installments) AS max_installments,
       max(CASE WHEN rank_in_order = 1 THEN payment_type END) AS primary_payment_type
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY payment_value DESC NULLS FIRST, payment_sequential,
                                          payment_type NULLS FIRST) AS rank_in_order
    FROM brz_order_payments
) AS ranked
GROUP BY order_id
