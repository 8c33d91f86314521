-- on_time_delivery_rate: distinct on-time orders over distinct orders, any status, 0-1 scale.
SELECT on_time_delivery_rate FROM measures_overall
