import random
from decimal import Decimal
from fractions import Fraction

import pandas as pd
from pyspark.sql import functions as F

from emporium.operators.ranking import with_position
from emporium.plans import analyses, dashboards, measures
from tests.helpers import item, order, review, warehouse

D = Decimal


def test_delivery_buckets(spark):
    df = spark.createDataFrame([(v,) for v in [-1, 5, 6, 30, 31, None]], "d int")
    got = [r[0] for r in df.select(analyses.delivery_bucket(F.col("d"))).collect()]
    assert got == ["01. 0-5 days", "01. 0-5 days", "02. 6-10 days", "05. 21-30 days", "06. 30+ days", None]


def test_revenue_change_across_an_empty_month(spark):
    orders = [order("o1", bought="2017-01-10 10:00:00"), order("o2", bought="2017-02-10 10:00:00"),
              order("o3", bought="2017-04-10 10:00:00")]
    items = [item("o1", 1, price="100.00"), item("o2", 1, price="150.00"), item("o3", 1, price="80.00")]
    wh = warehouse(spark, orders=orders, items=items)
    out = {r.year_month: r for r in measures.monthly_revenue_change(wh.fact_with_dates(), wh.gld_dim_date).collect()}
    assert len(out) == 36
    assert [out[m].revenue_mom_pct for m in ("2017-01", "2017-02", "2017-03", "2017-04")] == \
        [D("0"), D("0.5"), D("-1"), D("0")]
    assert out["2017-03"].total_revenue is None and out["2017-03"].previous_revenue == D("150.00")
    assert out["2016-01"].previous_revenue is None


def test_late_delivery_review_penalty(spark):
    orders = [order("o1", delivered="2017-03-05 00:00:00", estimate="2017-03-10 00:00:00"),
              order("o2", delivered="2017-03-10 10:00:00", estimate="2017-03-10 00:00:00"),
              order("o3", delivered="2017-03-25 00:00:00", estimate="2017-03-10 00:00:00"),
              order("o4", status="shipped", delivered=None)]
    reviews = [review("r1", "o1", "5"), review("r2", "o2", "4"), review("r3", "o3", "1"), review("r4", "o4", "1")]
    wh = warehouse(spark, orders=orders, reviews=reviews)
    got = {r.lateness_group: r for r in analyses.late_delivery_review_penalty(wh.slv_orders_enriched).collect()}
    assert set(got) == {"on_time", "late_under_10_days", "late_10_plus_days"}
    assert (got["on_time"].orders, got["on_time"].avg_review_score, got["on_time"].review_gap) == (1, D("5.00"), D("0.00"))
    assert got["late_under_10_days"].review_gap == D("-1.00")
    assert got["late_10_plus_days"].review_gap == D("-4.00")


def test_top_decile_share(spark):
    rows = [(f"s{i:02d}", D(v)) for i, v in enumerate(["100", "50", "50", "10", "0", "5", "1", "1", "1", "1", "1", "1"])]
    sellers = spark.createDataFrame(rows, "seller_key string, total_revenue decimal(20,2)")
    r = analyses.top_decile_seller_revenue_share(sellers).first()
    assert (r.seller_count, r.top_seller_count, r.top_revenue, r.total_revenue) == (11, 2, D("150.00"), D("221.00"))
    assert r.top_share_pct == D("67.87")
    empty = analyses.top_decile_seller_revenue_share(sellers.where("false")).first()
    assert (empty.seller_count, empty.top_seller_count, empty.top_revenue, empty.top_share_pct) == (0, 0, None, None)


def test_with_position_matches_sorting(spark):
    random.seed(7)
    data = [(random.randint(0, 50), f"k{i:04d}") for i in range(2000)]
    df = spark.createDataFrame(data, "v int, k string").repartition(7)
    ranked, n = with_position(df, [F.desc("v"), F.asc("k")])
    got = {(r.v, r.k): r.position for r in ranked.collect()}
    expected = {row: i + 1 for i, row in enumerate(sorted(data, key=lambda t: (-t[0], t[1])))}
    assert n == 2000 and got == expected


def _random_fact(spark, n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        oid = f"o{rnd.randint(0, 120)}"
        price = None if rnd.random() < 0.05 else D(rnd.randint(-100, 10000)).scaleb(-2)
        freight = None if rnd.random() < 0.05 else D(rnd.randint(0, 900)).scaleb(-2)
        rows.append({
            "order_id": oid, "customer_key": None if rnd.random() < 0.05 else f"c{rnd.randint(0, 40)}",
            "product_key": f"p{rnd.randint(0, 9)}", "seller_key": f"s{rnd.randint(0, 5)}",
            "date_key": 20170100 + rnd.randint(1, 28), "year_month": rnd.choice(["2017-01", "2017-02"]),
            "price": price, "freight_value": freight,
            "total_item_value": None if price is None or freight is None else price + freight,
            "delivery_days": None if rnd.random() < 0.2 else rnd.randint(-2, 40),
            "is_delivered_on_time": rnd.random() < 0.6,
            "review_score": None if rnd.random() < 0.1 else D(rnd.randint(100, 500)).scaleb(-2),
        })
    schema = ("order_id string, customer_key string, product_key string, seller_key string, date_key int, "
              "year_month string, price decimal(10,2), freight_value decimal(10,2), total_item_value decimal(11,2), "
              "delivery_days int, is_delivered_on_time boolean, review_score decimal(3,2)")
    return spark.createDataFrame([tuple(r.values()) for r in rows], schema), pd.DataFrame(rows)


def _round6(fr):
    if fr is None:
        return None
    q = abs(fr) * 10**6
    i = q.numerator // q.denominator + (1 if (q - q.numerator // q.denominator) * 2 >= 1 else 0)
    return D(i if fr >= 0 else -i).scaleb(-6)


def _brute_measures(pdf):
    def total(col):
        vals = [v for v in pdf[col] if v is not None and not pd.isna(v)]
        return sum(vals, D(0)) if vals else None

    def mean(values):
        vals = [Fraction(v) for v in values if v is not None and not pd.isna(v)]
        return _round6(sum(vals, Fraction(0)) / len(vals)) if vals else None

    orders = pdf["order_id"].nunique()
    revenue = total("price")
    on_time_orders = pdf.loc[pdf["is_delivered_on_time"], "order_id"].nunique()
    return {
        "total_revenue": revenue, "total_freight": total("freight_value"),
        "total_order_value": total("total_item_value"),
        "average_order_value": (_round6(Fraction(revenue) / orders) if revenue is not None else None) if orders else D(0),
        "total_orders": orders, "total_items_sold": len(pdf),
        "total_customers": pdf["customer_key"].dropna().nunique(),
        "average_delivery_days": mean(list(pdf["delivery_days"])),
        "on_time_delivery_rate": _round6(Fraction(on_time_orders, orders)) if orders else D(0),
        "average_review_score": mean(list(pdf["review_score"])),
        "late_delivery_avg_review": mean(list(pdf.loc[~pdf["is_delivered_on_time"], "review_score"])),
        "on_time_delivery_avg_review": mean(list(pdf.loc[pdf["is_delivered_on_time"], "review_score"])),
    }


def test_measures_match_brute_force(spark):
    fact, pdf = _random_fact(spark)
    got = measures.evaluate(fact).first().asDict()
    assert got == _brute_measures(pdf)
    by_month = {r.year_month: r.asDict() for r in measures.evaluate(fact, ["year_month"]).collect()}
    for ym, part in pdf.groupby("year_month"):
        expected = _brute_measures(part)
        assert {k: by_month[ym][k] for k in expected} == expected


def test_measures_on_empty_input(spark):
    fact, _ = _random_fact(spark, n=10)
    r = measures.evaluate(fact.where("false")).first()
    assert (r.total_orders, r.total_items_sold, r.total_revenue, r.average_order_value,
            r.on_time_delivery_rate, r.average_review_score) == (0, 0, None, D(0), D(0), None)


def test_slicers_or_within_and_across(spark):
    fact = spark.createDataFrame(
        [("o1", "p1", "s1", 20170101, D("10.00")), ("o2", "p2", "s1", 20170101, D("20.00")),
         ("o3", "p3", "s2", 20170101, D("40.00")), ("o4", "p9", "s1", 20170101, D("80.00"))],
        "order_id string, product_key string, seller_key string, date_key int, price decimal(10,2)")
    products = spark.createDataFrame([("p1", "a"), ("p2", "b"), ("p3", "a"), ("p3", "c")],
                                     "product_key string, product_category string")
    sellers = spark.createDataFrame([("s1", "Gold", "SP"), ("s2", "Bronze", "RJ"), ("s2", "Gold", "MG")],
                                    "seller_key string, seller_tier string, seller_state string")
    dims = {"gld_dim_products": products, "gld_dim_sellers": sellers}

    def kept(filters):
        return sorted(r.order_id for r in measures.slice_fact(fact, dims, filters).collect())

    assert kept({}) == ["o1", "o2", "o3", "o4"]
    assert kept({"product_category": ["a", "b"]}) == ["o1", "o2", "o3"]
    assert kept({"product_category": ["a"], "seller_tier": ["Gold"]}) == ["o1", "o3"]
    assert kept({"seller_state": ["RJ"], "seller_tier": ["Gold"]}) == ["o3"]
    assert kept({"product_category": ["zzz"]}) == []


def test_dimension_visuals_ignore_fact_filters(spark):
    sellers = spark.createDataFrame([("s1", "Gold", "SP"), ("s2", "Inactive", "RJ"), ("s3", "Gold", "RJ")],
                                    "seller_key string, seller_tier string, seller_state string")
    got = {r.seller_tier: r.sellers for r in dashboards.sellers_by_tier(sellers).collect()}
    assert got == {"Gold": 2, "Inactive": 1}
    got = {r.seller_tier: r.sellers for r in dashboards.sellers_by_tier(sellers, states=["RJ"]).collect()}
    assert got == {"Gold": 1, "Inactive": 1}


def test_delivery_histogram_bins(spark):
    fact = spark.createDataFrame([("o1", -1), ("o2", 7), ("o3", 4), ("o3", 4), ("o4", None)],
                                 "order_id string, delivery_days int")
    got = [tuple(r) for r in dashboards.delivery_histogram(fact, 5).collect()]
    assert got == [(-5, 1), (0, 1), (5, 1)]


def test_seller_delivery_performance(spark):
    fact = spark.createDataFrame(
        [("s1", "o1", "delivered", 3, True, D("5.00")), ("s1", "o1", "delivered", 3, True, D("5.00")),
         ("s1", "o2", "delivered", 10, False, D("2.00")), ("s1", "o3", "shipped", None, False, None),
         (None, "o4", "delivered", None, False, None)],
        "seller_key string, order_id string, order_status string, delivery_days int, "
        "is_delivered_on_time boolean, review_score decimal(3,2)")
    got = {r.seller_key: r for r in analyses.seller_delivery_performance(fact).collect()}
    assert set(got) == {"s1", None}
    s1 = got["s1"]
    assert (s1.delivered_orders, s1.on_time_orders, s1.on_time_rate_pct) == (2, 1, D("50.00"))
    assert (s1.avg_delivery_days, s1.avg_review_score) == (D("5.3"), D("4.00"))
    assert (got[None].delivered_orders, got[None].avg_delivery_days) == (1, None)


def test_payment_mix_by_month(spark):
    orders = spark.createDataFrame(
        [("2017-01", "o1", "boleto", D("30.00")), ("2017-01", "o2", "credit_card", D("70.00")),
         ("2017-01", "o2", "credit_card", D("70.00")), ("2017-02", "o3", None, D("0.00")),
         ("2017-02", "o4", "voucher", D("-5.00")), ("2017-02", "o5", "voucher", D("10.00"))],
        "year_month string, order_id string, primary_payment_type string, total_payment_value decimal(20,2)")
    got = [tuple(r) for r in analyses.payment_mix_by_month(orders).collect()]
    assert got == [("2017-01", "boleto", 1, D("30.00"), D("17.65")),
                   ("2017-01", "credit_card", 1, D("140.00"), D("82.35")),
                   ("2017-02", "voucher", 2, D("5.00"), D("100.00")),
                   ("2017-02", None, 1, D("0.00"), D("0.00"))]


def test_revenue_change_under_slicers(spark):
    orders = [order("o1", bought="2016-12-10 10:00:00"), order("o2", bought="2017-01-10 10:00:00"),
              order("o3", bought="2017-01-11 10:00:00")]
    items = [item("o1", 1, price="100.00", product="p1"), item("o2", 1, price="150.00", product="p1"),
             item("o3", 1, price="999.00", product="p2")]
    products = [{"product_id": "p1", "product_category_name": "a"}, {"product_id": "p2", "product_category_name": "b"}]
    wh = warehouse(spark, orders=orders, items=items, products=products)
    dims = {"gld_dim_products": wh.gld_dim_products}
    fact = measures.slice_fact(wh.gld_fact_orders, dims, {"product_category": ["a"]})
    out = measures.monthly_revenue_change(wh.fact_with_dates(fact), wh.gld_dim_date, {"year": [2017], "quarter": [1]})
    got = {r.year_month: (r.total_revenue, r.previous_revenue, r.revenue_mom_pct) for r in out.collect()}
    assert set(got) == {"2017-01", "2017-02", "2017-03"}
    assert got["2017-01"] == (D("150.00"), D("100.00"), D("0.5"))
