import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from emporium.functions.keys import text_ids
from emporium.plans.gold import customer_segment, seller_tier
from emporium.plans.warehouse import GOLD_MODELS
from tests.helpers import customer, item, order, payment, product, review, seller, warehouse

D = Decimal


def rows_by(df, key):
    return {r[key]: r for r in df.collect()}


def test_payment_rollup_takes_largest_single_payment(spark):
    wh = warehouse(spark, payments=[
        payment("o1", 1, "voucher", "10.00"), payment("o1", 2, "voucher", "10.00"),
        payment("o1", 3, "credit_card", "50.00"),
        payment("o2", 1, "boleto", "5.00"), payment("o2", 2, "voucher", "5.00"),
        payment("o3", 1, "boleto", "5.00"), payment("o3", 2, "voucher", None),
        payment("o4", 1, "Credit_Card", "1.00", "2.5"), payment("o4", 2, "credit_card", "1.00", "3.5"),
    ])
    got = rows_by(wh.order_payment_rollup, "order_id")
    assert (got["o1"].primary_payment_type, got["o1"].payment_type_count, got["o1"].total_payment_value) == \
        ("credit_card", 2, D("70.00"))
    assert got["o2"].primary_payment_type == "boleto"
    assert got["o3"].primary_payment_type == "voucher"
    # instalments round half to even; types compare case-sensitively
    assert (got["o4"].max_installments, got["o4"].payment_type_count) == (4, 2)


def test_review_rollup_exact_means(spark):
    wh = warehouse(spark, reviews=[review("r1", "o1", "1"), review("r2", "o1", "2"),
                                   review("r3", "o2", "1"), review("r4", "o2", "1"), review("r5", "o2", "2"),
                                   review("r6", "o3", "cinco"), review("r7", "o4", "6"), review("r7", "o5", "4.0")])
    got = rows_by(wh.order_review_rollup, "order_id")
    assert (got["o1"].avg_review_score, got["o1"].review_count) == (D("1.50"), 2)
    assert got["o2"].avg_review_score == D("1.33")
    assert (got["o3"].avg_review_score, got["o3"].review_count) == (None, 1)
    assert got["o4"].avg_review_score == D("6.00") and got["o5"].avg_review_score == D("4.00")


def test_item_rollup_minima_are_independent(spark):
    wh = warehouse(spark, items=[item("o1", 1, product="p1", seller="s2"), item("o1", 2, product="p2", seller="s1"),
                                 item("o2", 1, price="10.00", freight=None)])
    got = rows_by(wh.order_item_rollup, "order_id")
    assert (got["o1"].primary_seller_id, got["o1"].primary_product_id, got["o1"].item_count) == ("s1", "p1", 2)
    assert (got["o2"].total_price, got["o2"].total_freight, got["o2"].total_order_value) == (D("10.00"), None, None)


def test_enriched_orders_defaults_and_delivery(spark):
    wh = warehouse(spark,
                   orders=[order("o1", bought="2017-01-01 23:00:00", delivered="2017-01-03 01:00:00",
                                 estimate="2017-01-03 00:00:00"),
                           order("o2", delivered="2017-03-10 00:00:00", estimate="2017-03-10 00:00:00"),
                           order("o3", status="shipped", delivered=None),
                           order("o4")],
                   items=[item("o4", 1, price="10.00", freight=None)])
    got = rows_by(wh.slv_orders_enriched, "order_id")
    assert (got["o1"].delivery_days, got["o1"].delivery_vs_estimate_days, got["o1"].is_delivered_on_time) == (1, 0, False)
    assert got["o2"].is_delivered_on_time is True
    assert (got["o3"].delivery_days, got["o3"].is_delivered_on_time) == (None, False)
    o3 = got["o3"]
    assert (o3.item_count, o3.total_price, o3.total_order_value, o3.total_payment_value, o3.review_count) == \
        (0, D("0.00"), D("0.00"), D("0.00"), 0)
    assert (o3.payment_type_count, o3.max_installments, o3.avg_review_score, o3.primary_seller_id) == \
        (None, None, None, None)
    assert (got["o4"].total_price, got["o4"].total_order_value) == (D("10.00"), D("0.00"))
    fact = wh.gld_fact_orders.collect()
    assert len(fact) == 1 and fact[0].total_item_value is None and fact[0].date_key == 20170301


def test_fact_multiplies_repeated_orders_and_drops_orphans(spark):
    wh = warehouse(spark, orders=[order("o1"), order("o1", status="shipped", delivered=None)],
                   items=[item("o1", 1), item("o1", 2), item("ghost", 1, seller="s9")])
    fact = wh.gld_fact_orders
    assert fact.count() == 4
    assert fact.where(F.col("order_id") == "ghost").count() == 0
    expected = spark.sql("select md5('o1-1'), md5('o1-2')").first()
    assert sorted({r.order_item_key for r in fact.collect()}) == sorted(expected)


def test_segments_and_tiers(spark):
    df = spark.createDataFrame([(v,) for v in [None, 0, 1, 2, 3, 4]], "n long")
    assert [r[0] for r in df.select(customer_segment(F.col("n"))).collect()] == \
        ["No Orders", "No Orders", "One-Time", "Repeat", "Repeat", "Loyal"]
    vals = [None, "0", "-1", "999.99", "1000", "10000", "50000"]
    df = spark.createDataFrame([(v,) for v in vals], "v string").select(F.col("v").cast("decimal(20,2)").alias("v"))
    assert [r[0] for r in df.select(seller_tier(F.col("v"))).collect()] == \
        ["Inactive", "Inactive", "Bronze", "Bronze", "Silver", "Gold", "Platinum"]


def test_seller_review_is_item_weighted_and_orphans_count(spark):
    wh = warehouse(spark,
                   orders=[order("o1"), order("o2")],
                   items=[item("o1", 1), item("o1", 2), item("o1", 3), item("o2", 1), item("ghost", 1, price="5.00")],
                   reviews=[review("r1", "o1", "5"), review("r2", "o2", "1")],
                   sellers=[{"seller_id": "s1", "seller_city": "sao paulo"}, {"seller_id": "s2"}],
                   products=[{"product_id": "p1", "product_category_name": "x"}])
    s = rows_by(wh.gld_dim_sellers, "seller_id")
    assert s["s1"].avg_review_score == D("4.00")
    assert (s["s1"].total_items_sold, s["s1"].total_orders, s["s1"].total_revenue) == (5, 3, D("45.00"))
    assert (s["s2"].total_orders, s["s2"].total_revenue, s["s2"].avg_item_price, s["s2"].seller_tier) == \
        (0, D("0.00"), D("0.00"), "Inactive")
    p = rows_by(wh.gld_dim_products, "product_id")
    assert (p["p1"].times_ordered, p["p1"].total_revenue) == (3, D("45.00"))


def test_customer_dimension(spark):
    wh = warehouse(spark,
                   orders=[order("o1", customer="c1"), order("o2", customer="c1", bought="2017-05-01 00:00:00")],
                   items=[item("o1", 1, price="100.00", freight="20.00")],
                   reviews=[review("r1", "o1", "4"), review("r2", "o2", "5")],
                   customers=[{"customer_id": "c1", "customer_city": "mogi-guacu", "customer_state": "sp"},
                              {"customer_id": "c2"}])
    c = rows_by(wh.gld_dim_customers, "customer_id")
    assert (c["c1"].total_orders, c["c1"].lifetime_value, c["c1"].avg_order_value) == (2, D("120.00"), D("60.00"))
    assert (c["c1"].customer_segment, c["c1"].avg_review_score) == ("Repeat", D("4.50"))
    assert (c["c1"].customer_city, c["c1"].customer_state) == ("Mogi-Guacu", "SP")
    assert c["c1"].first_order_date == dt.datetime(2017, 3, 1, 10)
    assert (c["c2"].total_orders, c["c2"].lifetime_value, c["c2"].customer_segment) == (0, D("0.00"), "No Orders")


def test_translation_fallbacks(spark):
    wh = warehouse(spark, products=[{"product_id": "p1", "product_category_name": "beleza"},
                                    {"product_id": "p2", "product_category_name": "novo"},
                                    {"product_id": "p3", "product_category_name": None}],
                   lookup=[{"product_category_name": "beleza", "product_category_name_english": "beauty"}])
    got = {r.product_id: r.product_category for r in wh.slv_products_translated.collect()}
    assert got == {"p1": "beauty", "p2": "novo", "p3": "unknown"}


def test_calendar_dimension(spark):
    wh = warehouse(spark)
    d = wh.gld_dim_date
    assert d.count() == 1096
    first = d.where(F.col("date_key") == 20160101).first()
    assert (first.year, first.week, first.day_of_week, first.is_weekend, first.year_quarter, first.year_month) == \
        (2016, 53, 5, False, "2016-1", "2016-01")
    assert d.where(F.col("date_key") == 20181231).first().week == 1


def test_models_on_tables_read_once_have_short_ids_and_the_same_rows(spark, scratch):
    a, b = "a" * 32, "0123456789abcdef" * 2
    wh = warehouse(
        spark, orders=[order(a, customer=b), order("o2", customer=None), order("o3")],
        items=[item(a, 1, b, "s1"), item(a, 2, "p1", a), item("o2", 1, a, a), item("o2", 2, b, b), item("o3", 1, "p1", None)],
        payments=[payment(a, 1)], reviews=[review(a, a), review("r2", "o2", "4")],
        customers=[customer(b, "ann"), customer("c1", "bob")], products=[product(b), product("p1")], sellers=[seller("s1"), seller(a)])
    once = wh.read_once(scratch + "/tables")
    assert once.brz_order_items.where(F.length("product_id") == 16).count() == 3
    for name in ("slv_orders_enriched", "slv_products_translated", *GOLD_MODELS):
        found, wanted = text_ids(once.model(name)), wh.model(name)
        assert found.dtypes == wanted.dtypes and sorted(map(str, found.collect())) == sorted(map(str, wanted.collect()))
