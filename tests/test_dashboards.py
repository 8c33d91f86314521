"""Hand-worked dashboards over one small shop.  All values are made up."""

from decimal import Decimal as D

import pytest

from emporium.plans import dashboards as d
from emporium.plans.extract import dashboard_extract
from emporium.sources.seed import load_category_lookup
from tests.helpers import customer, item, order, product, review, seller, warehouse


@pytest.fixture(scope="module")
def shop(spark):
    """Ann in SP buys toys and books in March and again in May, late; Bob in RJ buys
    a book that is not delivered; Eve never buys.  One book is of an unknown product."""
    orders = [order("o1", customer="ann"),
              order("o2", customer="ann", bought="2017-05-01 09:00:00", delivered="2017-05-21 09:00:00", estimate="2017-05-11 00:00:00"),
              order("o3", customer="bob", status="shipped", delivered=None)]
    items = [item("o1", 1, "toy", "s1", "10.00"), item("o1", 2, "book", "s2", "20.00"), item("o2", 1, "book", "s2", "1500.00"),
             item("o3", 1, "book", "s2", "30.00"), item("o3", 2, "lost", "s9", "5.00")]
    reviews = [review("r1", "o1", "5"), review("r2", "o2", "2")]
    customers = [customer("ann", "a"), customer("bob", "b", "RJ"), customer("eve", "e")]
    wh = warehouse(spark, orders=orders, items=items, reviews=reviews, customers=customers,
                   products=[product("toy", "toys"), product("book", "books")],
                   sellers=[seller("s1"), seller("s2", "RJ", city="niteroi"), seller("s3")])
    return wh.checkpointed("gld_fact_orders", "gld_dim_customers", "gld_dim_products", "gld_dim_sellers")


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_revenue_over_time_and_by_status(shop):
    dated = shop.fact_with_dates()
    assert _rows(d.revenue_trend(dated)) == [("2017-03", D("65.00")), ("2017-05", D("1500.00"))]
    assert sorted(_rows(d.orders_by_status(shop.gld_fact_orders))) == [("delivered", 2), ("shipped", 1)]
    assert _rows(d.on_time_vs_late_by_month(dated)) == [("2017-03", 1, 1), ("2017-05", 0, 1)]


def test_categories(shop):
    fact, products = shop.gld_fact_orders, shop.gld_dim_products
    assert _rows(d.top_categories(fact, products)) == [("books", D("1550.00")), ("toys", D("10.00")), (None, D("5.00"))]
    assert _rows(d.top_categories(fact, products, 1)) == [("books", D("1550.00"))]
    assert sorted(_rows(d.category_revenue_vs_volume(fact, products)), key=str) == [
        ("books", D("1550.00"), 3), ("toys", D("10.00"), 1), (None, D("5.00"), 1)]
    assert {r[0]: r[3] for r in _rows(d.category_details(fact, products))} == {
        "books": D("3.500000"), "toys": D("5.000000"), None: None}


def test_customers(shop):
    fact, customers = shop.gld_fact_orders, shop.gld_dim_customers
    assert sorted(_rows(d.customers_by_state(customers))) == [("RJ", 1), ("SP", 2)]
    assert sorted(_rows(d.customers_by_segment(customers))) == [("No Orders", 1), ("One-Time", 1), ("Repeat", 1)]
    assert sorted(_rows(d.order_value_by_state(fact, customers))) == [
        ("RJ", D("35.00"), 1, D("35.000000")), ("SP", D("1530.00"), 2, D("765.000000"))]
    assert _rows(d.customer_kpis(fact, customers)) == [(2, 1, D("0.500000"))]


def test_delivery(shop):
    assert _rows(d.delivery_histogram(shop.gld_fact_orders, 5)) == [(0, 1), (20, 1)]
    assert [r[1:] for r in _rows(d.delivery_bucket_scores(shop.gld_fact_orders))] == [
        (D("4.000000"), D("5.000000")), (D("20.000000"), D("2.000000"))]


def test_sellers(shop):
    fact = shop.gld_fact_orders
    assert _rows(d.top_sellers_by_revenue(fact, 2)) == [("s2", D("1550.00")), ("s1", D("10.00"))]
    assert sorted(_rows(d.seller_revenue_vs_review(fact))) == [
        ("s1", D("10.00"), D("5.000000")), ("s2", D("1550.00"), D("3.500000")), ("s9", D("5.00"), None)]
    assert sorted(_rows(d.seller_scorecard(shop.gld_dim_sellers))) == [
        ("s1", "Santos", "SP", 1, D("10.00"), D("5.00"), "Bronze"), ("s2", "Niteroi", "RJ", 3, D("1550.00"), D("3.50"), "Silver"),
        ("s3", "Santos", "SP", 0, D("0.00"), None, "Inactive")]


def test_extract_of_all_visuals(shop):
    found = {}
    for r in dashboard_extract(shop).collect():
        found.setdefault((r.page, r.visual, r.slicer, r.slicer_value), {})[r.row_label, r.measure] = r.value
    assert len({visual for _, visual, _, _ in found}) == 18
    assert found[1, "executive_kpis", None, None] == {
        (None, "total_revenue"): "1565.00", (None, "total_orders"): "3", (None, "average_order_value"): "521.666667",
        (None, "average_review_score"): "4.000000"}
    assert found[1, "revenue_trend", "quarter", "2"] == {("2017-05", "total_revenue"): "1500.00"}
    # A year without sales keeps its cards, and a segment without orders its customers.
    assert found[1, "executive_kpis", "year", "2016"][None, "total_orders"] == "0"
    assert found[1, "executive_kpis", "year", "2016"][None, "total_revenue"] is None
    assert (1, "revenue_trend", "year", "2016") not in found
    assert found[3, "customers_by_state", "customer_segment", "No Orders"] == {("SP", "customers"): "1"}
    assert found[3, "customer_kpis", "customer_segment", "Repeat"][None, "repeat_customer_rate"] == "1.000000"
    assert found[2, "top_categories", "product_category", "toys"] == {("toys", "total_revenue"): "10.00"}
    assert (None, "total_revenue") in found[2, "top_categories", None, None]
    assert found[4, "delivery_kpis", "year_month", "2017-05"][None, "on_time_delivery_rate"] == "0.000000"
    assert found[5, "top_sellers_by_revenue", "seller_state", "RJ"] == {("s2", "total_revenue"): "1550.00"}
    assert found[5, "sellers_by_tier", "seller_state", "SP"] == {("Bronze", "sellers"): "1", ("Inactive", "sellers"): "1"}


def test_category_lookup_is_read_as_it_is(spark, scratch):
    rows = [("brinquedos", "toys"), (" NA ", "n/a")]
    path = f"{scratch}/lookup.parquet"
    spark.createDataFrame(rows, "product_category_name string, product_category_name_english string").write.parquet(path)
    assert sorted(_rows(load_category_lookup(spark, path))) == sorted(rows)
