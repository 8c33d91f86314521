-- delivery_vs_review: delivered, scored fact rows by delivery bucket.
SELECT delivery_bucket, total_orders,
       CAST(CAST(CASE WHEN nr = 0 THEN NULL WHEN sr >= 0 THEN (2 * sr + nr) // (2 * nr)
                      ELSE -((2 * (-sr) + nr) // (2 * nr)) END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(3,2)) AS avg_review_score,
       CAST(CAST(CASE WHEN nd = 0 THEN NULL WHEN sd >= 0 THEN (2 * sd * 10 + nd) // (2 * nd)
                      ELSE -((2 * (-sd) * 10 + nd) // (2 * nd)) END AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,1)) AS avg_delivery_days
FROM (
    SELECT CASE WHEN delivery_days <= 5 THEN '01. 0-5 days' WHEN delivery_days <= 10 THEN '02. 6-10 days'
                WHEN delivery_days <= 15 THEN '03. 11-15 days' WHEN delivery_days <= 20 THEN '04. 16-20 days'
                WHEN delivery_days <= 30 THEN '05. 21-30 days' ELSE '06. 30+ days' END AS delivery_bucket,
           count(DISTINCT order_id) AS total_orders,
           sum(CAST(review_score * 100 AS HUGEINT)) AS sr, count(review_score) AS nr,
           sum(CAST(delivery_days AS HUGEINT)) AS sd, count(delivery_days) AS nd
    FROM gld_fact_orders
    WHERE order_status = 'delivered' AND delivery_days IS NOT NULL AND review_score IS NOT NULL
    GROUP BY 1
) AS g
ORDER BY delivery_bucket
