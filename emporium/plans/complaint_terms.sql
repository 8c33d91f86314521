-- Words of unhappy reviews by product category, and how much more often they
-- stand in unhappy reviews than chance would have it.
WITH scored AS (
    SELECT row_number() OVER () AS review, order_id, review_score <= 2 AS unhappy,
           regexp_extract_all(strip_accents(lower(
               coalesce(review_comment_title, '') || chr(10) || coalesce(review_comment_message, ''))), '[\p{L}\p{N}]+') AS words
    FROM brz_order_reviews WHERE review_score IS NOT NULL
), reviewed AS (
    SELECT DISTINCT review, unhappy, words, product_category
    FROM scored JOIN brz_order_items USING (order_id) JOIN slv_products_translated USING (product_id)
), totals AS (
    SELECT product_category, avg(unhappy::INT) AS unhappy_share FROM reviewed GROUP BY product_category
), said AS (
    SELECT product_category, unhappy, unnest(list_distinct(words)) AS word FROM reviewed
)
SELECT product_category, word, count(*) AS reviews, count(*) FILTER (unhappy) AS unhappy_reviews,
       count(*) FILTER (unhappy) / count(*) / any_value(unhappy_share) AS lift
FROM said JOIN totals USING (product_category)
GROUP BY product_category, word HAVING bool_or(unhappy)
