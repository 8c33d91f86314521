-- average_review_score: item-weighted mean review score.
SELECT average_review_score FROM measures_overall
