-- on_time_delivery_avg_review: mean review of rows delivered on time.
SELECT on_time_delivery_avg_review FROM measures_overall
