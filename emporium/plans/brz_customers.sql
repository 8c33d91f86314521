-- brz_customers: cleaned customers with an id; city title-cased run by run of
-- letters and digits, state upper-cased.
SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS customer_zip,
       array_to_string(list_transform(
           regexp_extract_all(customer_city, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
           lambda w: CASE WHEN regexp_matches(w, '^[\p{L}\p{N}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END),
           '') AS customer_city,
       upper(customer_state) AS customer_state
FROM clean_raw_customers
WHERE customer_id IS NOT NULL
