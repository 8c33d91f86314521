-- segment_value: top 20 (segment, state) pairs of customers with orders by the
-- unweighted mean of their average order values.
SELECT customer_segment, customer_state, customer_count,
       CAST(CAST(CASE WHEN n1 = 0 THEN NULL WHEN s1 >= 0 THEN (2 * s1 + n1) // (2 * n1)
                      ELSE -((2 * (-s1) + n1) // (2 * n1)) END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS avg_order_value,
       CAST(CAST(CASE WHEN n2 = 0 THEN NULL WHEN s2 >= 0 THEN (2 * s2 + n2) // (2 * n2)
                      ELSE -((2 * (-s2) + n2) // (2 * n2)) END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS avg_lifetime_value,
       CAST(CAST(CASE WHEN n3 = 0 THEN NULL WHEN s3 >= 0 THEN (2 * s3 + n3) // (2 * n3)
                      ELSE -((2 * (-s3) + n3) // (2 * n3)) END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(3,2)) AS avg_review
FROM (
    SELECT customer_segment, customer_state, count(DISTINCT customer_key) AS customer_count,
           sum(CAST(avg_order_value * 100 AS HUGEINT)) AS s1, count(avg_order_value) AS n1,
           sum(CAST(lifetime_value * 100 AS HUGEINT)) AS s2, count(lifetime_value) AS n2,
           sum(CAST(avg_review_score * 100 AS HUGEINT)) AS s3, count(avg_review_score) AS n3
    FROM gld_dim_customers
    WHERE total_orders > 0
    GROUP BY customer_segment, customer_state
) AS g
ORDER BY avg_order_value DESC NULLS FIRST, customer_segment NULLS LAST, customer_state NULLS LAST
LIMIT 20
