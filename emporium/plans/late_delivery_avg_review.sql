-- late_delivery_avg_review: mean review of rows not delivered on time.
SELECT late_delivery_avg_review FROM measures_overall
