-- repeat_customer_order_value_uplift: mean order value of one-time and of
-- repeat customers, and the percentage uplift from exact means.
SELECT n1 AS one_time_customers, n2 AS repeat_customers,
       CAST(CAST(CASE WHEN n1 = 0 THEN NULL WHEN s1 >= 0 THEN (2 * s1 + n1) // (2 * n1)
                      ELSE -((2 * (-s1) + n1) // (2 * n1)) END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2))
           AS one_time_avg_order_value,
       CAST(CAST(CASE WHEN n2 = 0 THEN NULL WHEN s2 >= 0 THEN (2 * s2 + n2) // (2 * n2)
                      ELSE -((2 * (-s2) + n2) // (2 * n2)) END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2))
           AS repeat_avg_order_value,
       CAST(CAST(CASE WHEN n1 = 0 OR n2 = 0 OR s1 = 0 THEN NULL
                      WHEN (num >= 0) = (den >= 0) THEN (2 * abs(num) + abs(den)) // (2 * abs(den))
                      ELSE -((2 * abs(num) + abs(den)) // (2 * abs(den))) END AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(7,2)) AS uplift_pct
FROM (
    SELECT s1, n1, s2, n2, (s2 * n1 - s1 * n2) * 10000 AS num, s1 * n2 AS den
    FROM (
        SELECT sum(CASE WHEN customer_segment = 'One-Time' THEN CAST(avg_order_value * 100 AS HUGEINT) END) AS s1,
               count(CASE WHEN customer_segment = 'One-Time' THEN avg_order_value END) AS n1,
               sum(CASE WHEN customer_segment IN ('Repeat', 'Loyal') THEN CAST(avg_order_value * 100 AS HUGEINT) END) AS s2,
               count(CASE WHEN customer_segment IN ('Repeat', 'Loyal') THEN avg_order_value END) AS n2
        FROM gld_dim_customers
        WHERE total_orders > 0
    ) AS t
) AS u
