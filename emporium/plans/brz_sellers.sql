-- brz_sellers: cleaned sellers with an id; city title-cased, state upper-cased.
SELECT seller_id, seller_zip_code_prefix AS seller_zip,
       array_to_string(list_transform(
           regexp_extract_all(seller_city, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
           lambda w: CASE WHEN regexp_matches(w, '^[\p{L}\p{N}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END),
           '') AS seller_city,
       upper(seller_state) AS seller_state
FROM clean_raw_sellers
WHERE seller_id IS NOT NULL
