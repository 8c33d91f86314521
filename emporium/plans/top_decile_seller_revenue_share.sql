-- top_decile_seller_revenue_share: revenue share of the top tenth (rounded up)
-- of sellers with revenue.
SELECT count(*) AS seller_count,
       CAST((count(*) + 9) // 10 AS BIGINT) AS top_seller_count,
       CAST(sum(CASE WHEN rn <= (n + 9) // 10 THEN total_revenue END) AS DECIMAL(20,2)) AS top_revenue,
       CAST(sum(total_revenue) AS DECIMAL(20,2)) AS total_revenue,
       CAST(CAST((2 * sum(CASE WHEN rn <= (n + 9) // 10 THEN CAST(total_revenue * 100 AS HUGEINT) END) * 10000
                  + sum(CAST(total_revenue * 100 AS HUGEINT)))
                 // (2 * sum(CAST(total_revenue * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2))
           AS top_share_pct
FROM (
    SELECT total_revenue, row_number() OVER (ORDER BY total_revenue DESC, seller_key) AS rn,
           count(*) OVER () AS n
    FROM gld_dim_sellers
    WHERE total_revenue > 0
) AS ranked
