-- total_freight: sum of freight values.
SELECT total_freight FROM measures_overall
