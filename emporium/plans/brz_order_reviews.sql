-- brz_order_reviews: reviews with review and order ids; score rounded half to even.
SELECT review_id, order_id,
       CAST(round_even(review_score, 0) AS INTEGER) AS review_score,
       review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp
FROM clean_raw_order_reviews
WHERE review_id IS NOT NULL AND order_id IS NOT NULL
