"""Hand-worked cases of the jobs on delays, complaints, addresses, freight and
expected sales.  All values are made up."""

import datetime as dt
from decimal import Decimal as D

from emporium.plans import addresses, complaints, delays, freight
from tests.helpers import customer, item, order, product, review, seller, warehouse

PLACE = "geolocation_zip_code_prefix long, geolocation_lat double, geolocation_lng double, geolocation_city string, geolocation_state string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_late_delivery_causes(spark):
    late = lambda oid, delivered, handed, **kw: order(oid, delivered=delivered, order_delivered_carrier_date=handed, **kw)
    # All items are to be handed over by 2017-03-02, and all orders expected by 2017-03-10.
    orders = [late("carrier", "2017-03-10 10:00:00", "2017-03-02 00:00:00"),
              late("seller", "2017-03-12 00:00:00", "2017-03-04 00:00:00"),
              late("both", "2017-03-12 00:00:01", "2017-03-04 00:00:00"),
              late("no handover", "2017-03-12 00:00:00", None), late("no limit", "2017-03-12 00:00:00", "2017-03-01 00:00:00"),
              late("early handover", "2017-03-11 00:00:00", "2017-02-28 12:00:00"),
              late("on time", "2017-03-10 00:00:00", "2017-03-04 00:00:00"), late("no items", "2017-03-12 00:00:00", None),
              late("not delivered", "2017-03-12 00:00:00", "2017-03-04 00:00:00", status="shipped")]
    items = [item(o["order_id"], 1) for o in orders if o["order_id"] not in ("no items", "no limit")]
    items += [item("seller", 2) | {"shipping_limit_date": "2017-03-09 00:00:00"}, item("no limit", 1) | {"shipping_limit_date": "soon"},
              item("both", 2, seller=None) | {"shipping_limit_date": "2017-03-05 00:00:00"}]
    wh = warehouse(spark, orders=orders, items=items)
    assert _rows(delays.late_delivery_causes(wh.brz_orders, wh.brz_order_items)) == sorted([
        ("carrier", "s1", 0, 0, "carrier"), ("seller", "s1", 2, 2, "seller"), ("both", "s1", 2, 2, "both"),
        ("both", None, 2, -1, "carrier"), ("no handover", "s1", 2, None, "unknown"), ("no limit", "s1", 2, None, "unknown"),
        ("early handover", "s1", 1, -1, "carrier")], key=str)


def test_complaint_terms(spark):
    said = lambda rid, oid, score, title, text: review(rid, oid, score) | {"review_comment_title": title, "review_comment_message": text}
    reviews = [said("r1", "o1", "1", "NÃO", "não chegou, não!"), said("r2", "o2", "5", None, "chegou bem"),
               said("r3", "o3", "2", None, None), said("r4", "o3", "4", "nao", None), said("r5", "o4", "1", "x", "x"),
               said("r6", "o1", "NA", "chegou", None)]
    items = [item("o1", 1, "p1"), item("o1", 2, "p1"), item("o1", 3, "p3"), item("o2", 1, "p2"), item("o3", 1, "p1"), item("o4", 1, "gone")]
    wh = warehouse(spark, reviews=reviews, items=items, products=[product("p1"), product("p2"), product("p3", "books")])
    found = complaints.complaint_terms(wh.brz_order_reviews, wh.brz_order_items, wh.slv_products_translated)
    # Two of the four reviews of toys are unhappy.
    assert _rows(found) == [("books", "chegou", 1, 1, 1.0), ("books", "nao", 1, 1, 1.0),
                            ("toys", "chegou", 2, 1, 1.0), ("toys", "nao", 2, 1, 1.0)]


def test_standard_addresses(spark):
    place = lambda zip, city, state="SP": (zip, 0.0, 0.0, city, state)
    places = [place(1, "são paulo"), place(1, "sao paulo"), place(1, "santos"), place(2, "sao paulo"), place(2, "São Paulo", "sp"),
              place(2, "SÃO PAULO"), place(3, "b"), place(3, "a"), place(3, "a", "RJ"), place(4, None), place(None, "x")]
    customers = [customer("c1", "p", "SP", "1", "são paulo"), customer("c2", "p", "SP", "00002", "sao-paulo"),
                 customer("c3", "p", "MG", "1", "são paulo"), customer("c4", "p", "SP", "4", "here"), customer("c5", "p", "SP", "x", None),
                 customer("c6", "p", "SP", "1", None)]
    wh = warehouse(spark, customers=customers, sellers=[seller("s1", "sp", "3", "b")])
    found = addresses.standard_addresses(wh.brz_customers, wh.brz_sellers, spark.createDataFrame(places, PLACE))
    assert _rows(found) == [
        ("customer", "c1", 1, "São Paulo", "SP", "none"), ("customer", "c2", 2, "São Paulo", "SP", "spelling"),
        ("customer", "c3", 1, "São Paulo", "SP", "place"), ("customer", "c4", 4, "Here", "SP", "unlisted"),
        ("customer", "c5", None, None, "SP", "unlisted"), ("customer", "c6", 1, "São Paulo", "SP", "place"),
        ("seller", "s1", 3, "A", "RJ", "place")]


def _freight(spark, later="9.00", weights=range(1, 41), status="delivered"):
    """Freight is 5 and 2 for each kilogram; one charge is wrong."""
    orders = [order(f"o{w}", customer="c1") for w in weights]
    items = [item(f"o{w}", 1, f"p{w}", freight="900.00" if w == 7 else f"{5 + 2 * w}.00") for w in weights]
    orders += [order("new", bought="2017-04-01 00:00:00", status=status), order("odd", bought="2017-04-02 00:00:00", customer=None)]
    items += [item("new", 1, "p10", freight=later), item("odd", 1, "gone", seller=None, price="x", freight=None)]
    products = [product(f"p{w}") | {"product_weight_g": f"{w * 1000}"} for w in weights]
    wh = warehouse(spark, orders=orders, items=items, customers=[customer("c1", "a")], sellers=[seller("s1")], products=products)
    found = freight.expected_freight(wh.brz_order_items, wh.brz_orders, wh.brz_customers, wh.brz_sellers, wh.brz_products,
                                     spark.createDataFrame([], PLACE), dt.datetime(2017, 4, 1))
    return {r.freight_value: r.expected_freight for r in found.collect()}


def test_expected_freight_follows_weight_and_ignores_later_values(spark):
    found = _freight(spark)
    assert abs(found[D("9.00")] - 25) < 2 and found[None] >= 0 and len(found) == 2
    assert _freight(spark, later="1.00", status="canceled") == {D("1.00"): found[D("9.00")], None: found[None]}


def test_expected_freight_without_past_items(spark):
    assert _freight(spark, weights=()) == {D("9.00"): 0.0, None: 0.0}
