"""Hand-worked cases of the jobs that report on orders, customers and payments.
All values are made up."""

import datetime as dt
import math
from decimal import Decimal as D

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from emporium.operators.rejects import rejected_cells
from emporium.plans import baskets, cohorts, lanes, measures, reconciliation, risk
from tests.helpers import customer, item, order, payment, raw, seller, warehouse


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_products_bought_together(spark):
    orders = [order(o) for o in ("o1", "o2", "o3", "o4", "")]
    items = [item("o1", 1, "a"), item("o1", 2, "a"), item("o1", 3, "b"), item("o2", 1, "b"), item("o2", 2, "a"),
             item("o2", 3, "B"), item("o3", 1, "a"), item("o4", 1, "c"),
             item("gone", 1, "a"), item("gone", 2, "c"), item("  ", 1, "a"), item("  ", 2, "c")]
    wh = warehouse(spark, orders=orders + [order("o1", status="shipped")], items=items)
    found = baskets.products_bought_together(wh.brz_order_items, wh.brz_orders)
    assert _rows(found) == [("a", "b", 2, 3, 2, 2 * 4 / (3 * 2))]
    assert found.count() == 1 and baskets.products_bought_together(wh.brz_order_items, wh.brz_orders, 1).count() == 3


def test_pairs_of_a_large_order_are_complete_in_blocks(spark):
    items = [item(o, n, f"p{n:02d}") for o in ("o1", "o2") for n in range(40)]
    wh = warehouse(spark, orders=[order("o1"), order("o2")], items=items)
    whole = _rows(baskets.products_bought_together(wh.brz_order_items, wh.brz_orders))
    assert len(whole) == 40 * 39 // 2
    assert _rows(baskets.products_bought_together(wh.brz_order_items, wh.brz_orders, together=7)) == whole


def test_customer_cohorts(spark):
    customers = [customer("c1", "ann"), customer("c2", "ann"), customer("c3", "bob"), customer("c3", "bob"),
                 customer("c4", ""), customer("c5", " ")]
    orders = [order("o1", customer="c1", bought="2017-01-31 23:00:00"), order("o2", customer="c2", bought="2017-02-01 00:00:00"),
              order("o3", customer="c2", bought="2017-02-05 00:00:00", status="canceled"),
              order("o4", customer="c3", bought="2017-01-01 00:00:00"), order("o4", customer="c3", bought="2017-01-02 00:00:00"),
              order("o5", customer="c3", bought="2018-01-01 00:00:00"), order("o6", customer="c3", bought=None),
              order("o7", customer="c5"), order("o8", customer="nobody")]
    wh = warehouse(spark, orders=orders, customers=customers)
    assert _rows(cohorts.customer_cohorts(wh.brz_customers, wh.brz_orders)) == [
        ("2017-01", 0, 2, 2, 2, D("1.000000")), ("2017-01", 1, 1, 2, 2, D("0.500000")),
        ("2017-01", 12, 1, 1, 2, D("0.500000"))]


def test_shipping_lanes(spark):
    places = [(1000, -23.5, -46.6), (20000, -22.9, -43.2), (30000, 95.0, 0.0), (40000, math.nan, 0.0)]
    geolocation = spark.createDataFrame(places, "geolocation_zip_code_prefix long, geolocation_lat double, geolocation_lng double")
    sellers = [seller("s1", "SP", "01000"), seller("s2", "sp", "30000")]
    customers = [customer("c1", "ann", "RJ", "20000"), customer("c2", "bob", "SP", "1000"), customer("c3", "eve", "SP", "40000")]
    orders = [order("o1", customer="c1"), order("o2", customer="c2", delivered="2017-03-12 10:00:00"), order("o3", customer="c3"),
              order("o4", customer="nobody")]
    items = [item("o1", 1, seller="s1", freight="1.00"), item("o1", 2, seller="s1", freight="2.00"), item("o1", 3, seller="s2", freight="3.00"),
             item("o2", 1, seller="s1", freight=None), item("o3", 1, seller="s1"), item("o4", 1, seller="s1", freight="0.01")]
    wh = warehouse(spark, orders=orders, items=items, customers=customers, sellers=sellers)
    found = {(r.seller_state, r.customer_state): tuple(r)[2:] for r in lanes.shipping_lanes(
        wh.brz_order_items, wh.brz_orders, wh.brz_sellers, wh.brz_customers, geolocation).collect()}
    a, b = map(math.radians, (-23.5, -22.9))
    km = 6371 * math.acos(math.sin(a) * math.sin(b) + math.cos(a) * math.cos(b) * math.cos(math.radians(3.4)))
    assert set(found) == {("SP", "RJ"), ("SP", "SP"), ("SP", None)}
    assert found["SP", "RJ"] == (1, 3, pytest.approx(km), D("2.000000"), D("4.000000"), D("1.000000"))
    assert found["SP", "SP"] == (2, 2, 0.0, D("1.000000"), D("7.500000"), D("0.500000"))
    assert found["SP", None] == (1, 1, None, D("0.010000"), D("4.000000"), D("1.000000"))


def test_payment_reconciliation(spark):
    orders = [order(o) for o in ("even", "even", "less", "more", "unpaid", "empty")]
    items = [item("even", 1), item("less", 1), item("more", 1), item("unpaid", 1), item("gone", 1)]
    payments = [payment("even", 1, value="5.50"), payment("even", 2, value="5.50"), payment("less", 1, value="10.99"), payment("more", 1, value="11.01"),
                payment("empty", 1, value=None), payment("lost", 1, value="1.00")]
    wh = warehouse(spark, orders=orders, items=items, payments=payments)
    found = reconciliation.payment_reconciliation(wh.order_item_rollup, wh.order_payment_rollup, wh.brz_orders)
    assert {r.order_id: (r.difference, r.status) for r in found.collect()} == {
        "even": (D("0.00"), "matched"), "less": (D("-0.01"), "underpaid"), "more": (D("0.01"), "overpaid"),
        "unpaid": (D("-11.00"), "no_payment"), "empty": (D("0.00"), "no_items"), "gone": (D("-11.00"), "unknown_order"),
        "lost": (D("1.00"), "unknown_order")}
    assert found.count() == 7


def test_rejected_values(spark):
    items = [item("o1", 1, price="12,50"), item("o1", 1, price="12,50"), item("o1", 2, price=" 12.50 "), item("o1", 3, price="NA"),
             item("o1", 4, price=" NA "), item("o1", 5, price="  "), item("o1", 6, freight="abc "), item("o1", 7, price=None)]
    assert _rows(rejected_cells(raw(spark, "raw_order_items", items), "raw_order_items")) == [
        ("raw_order_items", "freight_value", "abc ", 1), ("raw_order_items", "price", " NA ", 1),
        ("raw_order_items", "price", "12,50", 2)]
    orders = [order("o1", bought="2017-02-30 10:15:00"), order("o2", bought="0000-00-00 00:00:00", estimate="")]
    found = _rows(rejected_cells(raw(spark, "raw_orders", orders), "raw_orders"))
    assert [r[1:] for r in found if r[1] == "order_purchase_timestamp"] == [
        ("order_purchase_timestamp", "0000-00-00 00:00:00", 1), ("order_purchase_timestamp", "2017-02-30 10:15:00", 1)]
    zips = [customer("c1", "ann", zip="1037"), customer("c2", "bob", zip="1037-1"), customer("c3", "eve", zip="9" * 30)]
    assert [r[2] for r in _rows(rejected_cells(raw(spark, "raw_customers", zips), "raw_customers"))] == ["1037-1", "9" * 30]


def test_measures_by_attribute_count_a_row_once_per_value(spark):
    # Seller s1 has two rows with one state and two cities; s3 has no row.
    sellers = [seller("s1", "SP", city="santos"), seller("s1", "SP", city="campinas"), seller("s2", None, city="santos")]
    items = [item("o1", 1, seller="s1", price="10.00"), item("o1", 2, seller="s2", price="5.00"), item("o2", 1, seller="s3", price="1.00")]
    wh = warehouse(spark, orders=[order("o1"), order("o2", bought="2030-01-01 00:00:00")], items=items, sellers=sellers)
    dims = {n: wh.model(n) for n in measures.ATTRIBUTES}
    found = measures.measures_by_attribute(wh.gld_fact_orders, dims, ["seller_city", "seller_state", "is_weekend"])
    assert {(r.attribute, r.attribute_value): (r.total_revenue, r.total_orders, r.total_items_sold) for r in found.collect()} == {
        ("seller_city", "Santos"): (D("15.00"), 1, 2), ("seller_city", "Campinas"): (D("10.00"), 1, 1),
        ("seller_city", None): (D("1.00"), 1, 1), ("seller_state", "SP"): (D("10.00"), 1, 1),
        ("seller_state", None): (D("6.00"), 2, 2), ("is_weekend", "false"): (D("15.00"), 1, 2), ("is_weekend", None): (D("1.00"), 1, 1)}
    with pytest.raises(ValueError):
        measures.measures_by_attribute(wh.gld_fact_orders, dims, ["colour"])


def _deliveries(n, year, late_if):
    """Orders that are promised in 3 to 30 days; `late_if(days, number)` says which are late."""
    out = []
    for i in range(n):
        bought = dt.datetime(year, 1 + i % 6, 1 + i % 28, 10)
        estimate = (bought + dt.timedelta(days=3 + i % 28)).replace(hour=0)
        delivered = estimate + dt.timedelta(days=2 if late_if(3 + i % 28, i) else -1)
        out.append(order(f"{year}-{i}", bought=str(bought), estimate=str(estimate), delivered=str(delivered)))
    return out


def _risks(spark, orders, cutoff):
    wh = warehouse(spark, orders=orders)
    found = risk.late_delivery_risk(wh.brz_orders, wh.brz_order_items, wh.brz_customers, wh.brz_sellers, cutoff)
    return {r.order_id: (r.was_late, r.late_probability) for r in found.collect()}


def test_late_delivery_risk_learns_from_the_past_only(spark):
    rule = lambda days, i: i % 10 < (8 if days < 8 else 1)
    past, new = _deliveries(1200, 2017, rule), _deliveries(400, 2018, rule)
    cutoff = dt.datetime(2018, 1, 1)
    found = _risks(spark, past + new, cutoff)
    assert set(found) == {o["order_id"] for o in new}
    late = [p for was, p in found.values() if was]
    punctual = [p for was, p in found.values() if not was]
    above = sum((a > b) + (a == b) / 2 for a in late for b in punctual) / len(late) / len(punctual)
    days = {o["order_id"]: dt.datetime.fromisoformat(o["order_estimated_delivery_date"])
            - dt.datetime.fromisoformat(o["order_purchase_timestamp"]) for o in new}
    short = [(days[i], was) for i, (was, _) in found.items()]
    by_time = sum((a < b) + (a == b) / 2 for a, x in short if x for b, y in short if not y) / len(late) / len(punctual)
    assert above >= by_time - 0.03
    share = sum(rule(3 + i % 28, i) for i in range(1200)) / 1200
    error = lambda answer: sum((answer(p) - was) ** 2 for was, p in found.values())
    assert error(lambda p: p) < error(lambda p: share)
    # What happens after the purchase of the new orders says nothing about them.
    later = [o | {"order_status": "shipped", "order_approved_at": None, "order_delivered_customer_date": None} for o in new]
    changed = _risks(spark, past + later, cutoff)
    assert {i: p for i, (_, p) in changed.items()} == {i: p for i, (_, p) in found.items()}
    assert all(was is None for was, _ in changed.values())


def test_late_delivery_risk_without_both_outcomes(spark):
    new = _deliveries(3, 2018, lambda days, i: True)
    assert {p for _, p in _risks(spark, new, dt.datetime(2018, 1, 1)).values()} == {0.5}
    past = _deliveries(8, 2017, lambda days, i: False)
    assert {p for _, p in _risks(spark, past + new, dt.datetime(2018, 1, 1)).values()} == {0.1}


def test_late_delivery_risk_in_a_session_that_observed_a_query(spark):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    past = _deliveries(20, 2017, lambda days, i: i % 2 == 0)
    new = _deliveries(3, 2018, lambda days, i: True)
    assert all(0 < p < 1 for _, p in _risks(spark, past + new, dt.datetime(2018, 1, 1)).values())
