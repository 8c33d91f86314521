-- total_revenue: sum of item prices, freight excluded.
SELECT total_revenue FROM measures_overall
