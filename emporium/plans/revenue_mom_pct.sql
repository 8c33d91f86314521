-- revenue_mom_pct: revenue of every calendar month against the preceding
-- calendar month; 0 without a previous value.
WITH months AS (
    SELECT DISTINCT year_month, year * 12 + month AS month_no FROM gld_dim_date
), revenue AS (
    SELECT d.year_month, CAST(sum(f.price) AS DECIMAL(20,2)) AS total_revenue
    FROM gld_fact_orders f
    JOIN gld_dim_date d ON d.date_key = f.date_key
    GROUP BY d.year_month
), cur AS (
    SELECT m.year_month, m.month_no, r.total_revenue
    FROM months m LEFT JOIN revenue r ON r.year_month = m.year_month
)
SELECT c.year_month, c.total_revenue, p.total_revenue AS previous_revenue,
       CASE WHEN p.total_revenue IS NULL OR p.total_revenue = 0 THEN CAST(0 AS DECIMAL(20,6))
            ELSE CAST(CAST(CASE WHEN (num >= 0) = (den >= 0) THEN (2 * abs(num) + abs(den)) // (2 * abs(den))
                                ELSE -((2 * abs(num) + abs(den)) // (2 * abs(den))) END AS DECIMAL(38,0))
                      * 0.000001 AS DECIMAL(20,6)) END AS revenue_mom_pct
FROM cur c
LEFT JOIN cur p ON p.month_no = c.month_no - 1
CROSS JOIN LATERAL (SELECT (CAST(coalesce(c.total_revenue, 0) * 100 AS HUGEINT)
                            - CAST(p.total_revenue * 100 AS HUGEINT)) * 1000000 AS num,
                           CAST(p.total_revenue * 100 AS HUGEINT) AS den) AS q
