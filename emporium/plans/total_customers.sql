-- total_customers: distinct non-null customers.
SELECT total_customers FROM measures_overall
