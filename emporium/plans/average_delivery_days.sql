-- average_delivery_days: item-weighted mean delivery days.
SELECT average_delivery_days FROM measures_overall
