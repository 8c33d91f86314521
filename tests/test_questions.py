"""Business questions against rows worked out by hand, in order."""

from __future__ import annotations

import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from emporium import jobs
from emporium.__main__ import exit_status
from emporium.functions.exact import exact_diff_of_means, money
from emporium.operators.cleaning import clean_table
from emporium.plans import analyses
from emporium.schemas import CLEANING_RULES, FREE_TEXT

from .helpers import raw, review

FACT = ("order_id string, product_key string, price decimal(10,2), review_score int, order_status string, "
        "delivery_days int")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_category_revenue_ranks_ties_by_name_and_drops_unmatched_products(spark):
    fact = spark.createDataFrame([
        ("o1", "a", D("10.00"), 5, "delivered", 3), ("o1", "b", D("10.00"), None, "delivered", 3),
        ("o2", "c", D("15.00"), 4, "delivered", 3), ("o3", "c", D("10.01"), 3, "delivered", 3),
        ("o4", "none", D("99.00"), 1, "delivered", 3)], FACT)
    products = spark.createDataFrame([("a", "toys"), ("b", "art"), ("c", None)],
                                     "product_key string, product_category string")
    assert rows(analyses.category_revenue(fact, products)) == [
        (None, 2, D("25.01"), D("12.51"), D("3.50")),
        ("art", 1, D("10.00"), D("10.00"), None),
        ("toys", 1, D("10.00"), D("10.00"), D("5.00"))]
    assert len(rows(analyses.category_revenue(fact, products, k=2))) == 2


def test_delivery_vs_review_takes_delivered_and_scored_rows(spark):
    fact = spark.createDataFrame([
        ("o1", "a", D("1.00"), 5, "delivered", 5), ("o1", "b", D("1.00"), 4, "delivered", 5),
        ("o2", "a", D("1.00"), 1, "delivered", 31), ("o3", "a", D("1.00"), None, "delivered", 2),
        ("o4", "a", D("1.00"), 5, "shipped", 2), ("o5", "a", D("1.00"), 2, "delivered", -1)], FACT)
    assert rows(analyses.delivery_vs_review(fact)) == [
        ("01. 0-5 days", 2, D("3.67"), D("3.0")), ("06. 30+ days", 1, D("1.00"), D("31.0"))]


def test_monthly_questions_count_an_order_once(spark):
    fact = spark.createDataFrame([
        ("o1", 2017, 2, "February", "2017-02", D("5.00"), "delivered", True),
        ("o1", 2017, 2, "February", "2017-02", D("6.01"), "delivered", True),
        ("o2", 2016, 12, "December", "2016-12", D("7.00"), "shipped", False),
        ("o3", 2017, 2, "February", "2017-02", D("1.00"), "delivered", False)],
        "order_id string, year int, month int, month_name string, year_month string, price decimal(10,2), "
        "order_status string, is_delivered_on_time boolean")
    assert rows(analyses.monthly_sales(fact)) == [
        (2016, 12, "December", 1, D("7.00"), D("7.00")), (2017, 2, "February", 2, D("12.01"), D("4.00"))]
    assert rows(analyses.monthly_on_time_rate(fact)) == [("2017-02", 2, 1, D("50.00"))]


def test_customer_and_seller_rankings(spark):
    customers = spark.createDataFrame([
        ("c1", "Repeat", "SP", 2, D("10.00"), D("20.00"), D("4.00")),
        ("c2", "Repeat", "SP", 3, D("20.00"), D("60.00"), None),
        ("c3", "Loyal", "RJ", 9, D("15.00"), D("90.00"), D("5.00")),
        ("c4", "No Orders", "SP", 0, D("0.00"), D("0.00"), None)],
        "customer_key string, customer_segment string, customer_state string, total_orders long, "
        "avg_order_value decimal(10,2), lifetime_value decimal(20,2), avg_review_score decimal(3,2)")
    assert rows(analyses.segment_value(customers)) == [
        ("Loyal", "RJ", 1, D("15.00"), D("90.00"), D("5.00")), ("Repeat", "SP", 2, D("15.00"), D("40.00"), D("4.00"))]
    sellers = spark.createDataFrame(
        [("s2", 1, D("5.00")), ("s1", 4, D("5.00")), ("s3", 0, D("9.00")), ("s4", 1, D("6.00"))],
        "seller_key string, total_orders long, total_revenue decimal(20,2)").selectExpr(
        "*", "'x' AS seller_city", "'SP' AS seller_state", "'Low' AS seller_tier", "4.0 AS avg_review_score",
        "1L AS total_items_sold")
    assert [r.seller_key for r in analyses.top_sellers(sellers).collect()] == ["s4", "s1", "s2"]


def test_row_counts_and_amounts_beyond_their_types(spark):
    n = 5_000_000_000
    sums = spark.range(1).select(F.lit(D(4 * n)).alias("a"), F.lit(D(3 * n)).alias("b"), F.lit(n).alias("n"))
    gap = exact_diff_of_means(F.col("a"), F.col("n"), F.col("b"), F.col("n"), 3, 2)
    assert sums.select(gap).first()[0] == D("1.00")
    with pytest.raises(Exception, match="does not fit"):
        spark.sql("SELECT 99999999.999BD AS x").select(money(F.col("x"))).collect()


def test_reviews_that_differ_only_in_text_stay_apart_as_digests(spark):
    base = review("r1", "o1")
    texts = [None, " ", "good", "good", "bad"]  # a blank text becomes '', which is not NULL
    reviews = raw(spark, "raw_order_reviews", [base | {"review_comment_message": t} for t in texts])
    rule = CLEANING_RULES["raw_order_reviews"]
    assert clean_table(reviews, rule, FREE_TEXT["raw_order_reviews"]).count() == clean_table(reviews, rule).count() == 4


def test_folders_of_the_same_name_have_stores_of_their_own(spark):
    one, two = (jobs.table_store(spark, p) for p in ("/a/x/raw", "/b/y/raw/"))
    assert one.root != two.root and one.database("gold") != two.database("gold")
    assert jobs.table_store(spark, "/b/y/raw").root == two.root


def test_questions_read_the_stored_gold_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    jobs.build_warehouse(spark, folder)
    stored = jobs.stored_warehouse(spark, folder)
    for question in (jobs.category_revenue, jobs.monthly_sales, jobs.segment_value, jobs.delivery_vs_review,
                     jobs.top_sellers, jobs.monthly_on_time_rate):
        answer = question(spark, stored)
        assert rows(answer) == rows(question(spark, folder))
        assert all("/gold/" in file for file in answer.inputFiles())


def test_a_failed_check_gives_an_exit_status(spark):
    report = spark.createDataFrame([("unique", "pass"), ("not_null", "fail")], "check_type string, status string")
    assert exit_status(report) == 1
    assert exit_status(report.where("status = 'pass'")) == 0
