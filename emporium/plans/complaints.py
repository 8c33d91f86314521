"""What customers complain about: words that set unhappy reviews apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.text import without_accents

#: Highest score of an unhappy review.
UNHAPPY = 2


def complaint_terms(reviews: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product category and word of its unhappy reviews: reviews and unhappy
    reviews with the word, and its lift.

    The lift is the unhappy share of reviews with the word over that of all
    reviews of the category, so words above 1 mark complaints.  A word counts once
    in each review, without regard to case and accents.  A review belongs to every
    category that its order has products of; reviews without a score or a known
    product are left out.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    plain = without_accents(F.lower(F.concat(text("review_comment_title"), F.lit("\n"), text("review_comment_message"))))
    scored = reviews.where(F.col("review_score").isNotNull()).select(
        "order_id", (F.col("review_score") <= UNHAPPY).alias("unhappy"),
        F.array_distinct(F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{N}]+"), F.lit(0))).alias("words"))
    sold = (items.select("order_id", "product_id").join(products.select("product_id", "product_category"), "product_id")
            .select("order_id", "product_category").distinct())
    reviewed = scored.join(sold, "order_id")
    happy_or_not = [F.count(F.lit(1)).alias("reviews"), F.count_if("unhappy").alias("unhappy_reviews")]
    counts = (reviewed.select("product_category", "unhappy", F.explode("words").alias("word"))
              .groupBy("product_category", "word").agg(*happy_or_not))
    # Texts are not needed for these totals, so Spark leaves them out of their join.
    totals = reviewed.groupBy("product_category").agg(*happy_or_not).select(
        "product_category", (F.col("unhappy_reviews") / F.col("reviews")).alias("unhappy_share"))
    return counts.where(F.col("unhappy_reviews") > 0).join(totals, "product_category").select(
        "product_category", "word", "reviews", "unhappy_reviews",
        (F.col("unhappy_reviews") / F.col("reviews") / F.col("unhappy_share")).alias("lift"))
