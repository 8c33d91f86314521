-- Persons of each first-purchase month who buy again, by months since.
WITH bought AS (
    SELECT DISTINCT c.customer_unique_id AS person, o.order_id, date_trunc('month', o.order_purchase_timestamp) AS month
    FROM brz_orders o JOIN brz_customers c ON c.customer_id = o.customer_id
    WHERE o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id <> ''
), firsts AS (
    SELECT person, min(month) AS first_month FROM bought GROUP BY person
), sizes AS (
    SELECT first_month, count(*) AS cohort_size FROM firsts GROUP BY first_month
)
SELECT strftime(first_month, '%Y-%m') AS cohort_month, date_diff('month', first_month, month)::INT AS months_since,
       count(DISTINCT person) AS customers, count(DISTINCT order_id) AS orders, any_value(cohort_size) AS cohort_size,
       round(count(DISTINCT person)::DECIMAL(20, 10) / any_value(cohort_size), 6)::DECIMAL(20, 6) AS retention_rate
FROM bought JOIN firsts USING (person) JOIN sizes USING (first_month)
GROUP BY first_month, month
