-- measures_by_month: the twelve dashboard measures per purchase month of the
-- calendar, each evaluated over that month's fact rows only.
SELECT year_month, total_revenue, total_freight, total_order_value,
       CASE WHEN total_orders = 0 THEN CAST(0 AS DECIMAL(20,6)) ELSE CAST(CAST(CASE WHEN total_orders = 0 THEN NULL WHEN sp >= 0 THEN (2 * sp * 10000 + total_orders) // (2 * total_orders)
                      ELSE -((2 * (-sp) * 10000 + total_orders) // (2 * total_orders)) END AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(20,6)) END AS average_order_value,
       total_orders, total_items_sold, total_customers,
       CAST(CAST(CASE WHEN nd = 0 THEN NULL WHEN sd >= 0 THEN (2 * sd * 1000000 + nd) // (2 * nd)
                      ELSE -((2 * (-sd) * 1000000 + nd) // (2 * nd)) END AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(20,6)) AS average_delivery_days,
       CASE WHEN total_orders = 0 THEN CAST(0 AS DECIMAL(20,6)) ELSE CAST(CAST(CASE WHEN total_orders = 0 THEN NULL WHEN on_time >= 0 THEN (2 * on_time * 1000000 + total_orders) // (2 * total_orders)
                      ELSE -((2 * (-on_time) * 1000000 + total_orders) // (2 * total_orders)) END AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(20,6)) END AS on_time_delivery_rate,
       CAST(CAST(CASE WHEN nr = 0 THEN NULL WHEN sr >= 0 THEN (2 * sr * 10000 + nr) // (2 * nr)
                      ELSE -((2 * (-sr) * 10000 + nr) // (2 * nr)) END AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(20,6)) AS average_review_score,
       CAST(CAST(CASE WHEN nl = 0 THEN NULL WHEN sl >= 0 THEN (2 * sl * 10000 + nl) // (2 * nl)
                      ELSE -((2 * (-sl) * 10000 + nl) // (2 * nl)) END AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(20,6)) AS late_delivery_avg_review,
       CAST(CAST(CASE WHEN no = 0 THEN NULL WHEN so >= 0 THEN (2 * so * 10000 + no) // (2 * no)
                      ELSE -((2 * (-so) * 10000 + no) // (2 * no)) END AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(20,6)) AS on_time_delivery_avg_review
FROM (
    SELECT d.year_month, CAST(sum(f.price) AS DECIMAL(20,2)) AS total_revenue,
           CAST(sum(f.freight_value) AS DECIMAL(20,2)) AS total_freight,
           CAST(sum(f.total_item_value) AS DECIMAL(20,2)) AS total_order_value,
           sum(CAST(f.price * 100 AS HUGEINT)) AS sp,
           count(DISTINCT f.order_id) AS total_orders, count(*) AS total_items_sold,
           count(DISTINCT f.customer_key) AS total_customers,
           CAST(count(DISTINCT CASE WHEN f.is_delivered_on_time THEN f.order_id END) AS HUGEINT) AS on_time,
           sum(CAST(f.delivery_days AS HUGEINT)) AS sd, count(f.delivery_days) AS nd,
           sum(CAST(f.review_score * 100 AS HUGEINT)) AS sr, count(f.review_score) AS nr,
           sum(CASE WHEN NOT f.is_delivered_on_time THEN CAST(f.review_score * 100 AS HUGEINT) END) AS sl,
           count(CASE WHEN NOT f.is_delivered_on_time THEN f.review_score END) AS nl,
           sum(CASE WHEN f.is_delivered_on_time THEN CAST(f.review_score * 100 AS HUGEINT) END) AS so,
           count(CASE WHEN f.is_delivered_on_time THEN f.review_score END) AS no
    FROM gld_fact_orders f
    JOIN gld_dim_date d ON d.date_key = f.date_key
    GROUP BY d.year_month
) AS g
