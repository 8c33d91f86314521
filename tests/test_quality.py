from decimal import Decimal

from emporium.operators import quality as q
from emporium.plans import quality_suite
from tests.helpers import item, order, payment, review, warehouse


def test_checks_catch_injected_faults(spark):
    wh = warehouse(
        spark,
        orders=[order("o1"), order("o1", status="shipped", delivered=None), order("o2", status="lost"),
                order("o3", bought="2017-03-05 12:00:00", delivered="2017-03-04 00:00:00"),
                order("o4", bought="2017-03-05 12:00:00", delivered="2017-03-05 02:00:00")],
        items=[item("o1", 1), item("o2", 1, product="p_orphan", price="-0.01"), item("o3", 1, price="0"),
               item("o4", 1)],
        payments=[payment("o1", 1, "pix")],
        reviews=[review("r1", "o2", "6"), review("r2", "o3", "6"), review("r3", "o3", "4")],
        customers=[{"customer_id": "c1", "customer_city": "a"}, {"customer_id": "c1", "customer_city": "b"}],
        products=[{"product_id": "p1"}],
        sellers=[{"seller_id": "s1"}])
    unique = {(r.model, r.key_value): r.occurrences for r in quality_suite.unique_key_violations(wh).collect()}
    assert unique[("brz_orders", "o1")] == 2 and unique[("raw_customers", "c1")] == 2
    accepted = {(r.column_name, r.value) for r in quality_suite.accepted_value_violations(wh).collect()}
    assert accepted == {("order_status", "lost"), ("payment_type", "pix")}
    rel = {(r.column_name, r.missing_value) for r in quality_suite.relationship_violations(wh).collect()}
    assert ("product_key", "p_orphan") in rel
    fact = wh.gld_fact_orders
    assert [r.price for r in q.check_non_negative_amounts(fact).collect()] == [Decimal("-0.01")]
    assert [r.order_id for r in q.check_review_range(fact).collect()] == ["o2"]
    assert [r.order_id for r in q.check_delivery_days(fact).collect()] == ["o3"]


def test_rows_are_counted_by_value_before_parents_are_sought(spark):
    child = spark.createDataFrame([("gone",)] * 3 + [("here",), (None,)], "k string")
    found = q.check_relationship(child, "k", spark.createDataFrame([("here",)], "id string"), "id")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftAnti") < plan.index("Aggregate")
    assert [tuple(r) for r in found.collect()] == [("k", "gone", 3)]


def test_the_suite_compares_short_keys(spark):
    a, b = "a" * 32, "b" * 32
    wh = warehouse(spark, orders=[order(a, customer=b)], items=[item(a, 1, a, b), item(a, 1, a, b, price="2.00")],
                   customers=[{"customer_id": b}], products=[{"product_id": a}], sellers=[{"seller_id": a}])
    report = quality_suite.check_results(wh)
    assert "unhex" in report._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.check_type, r.model, r.column_name, r.failures) for r in report.collect() if r.failures} == {
        ("unique", "gld_fact_orders", "order_item_key", 1), ("relationships", "gld_fact_orders", "seller_key", 1)}


def test_not_null_counts_and_report(spark):
    wh = warehouse(spark, orders=[order("o1", customer=None)], items=[item("o1", 1, price=None)],
                   reviews=[review("r1", "o1", "x")],
                   customers=[{"customer_id": "c1"}], products=[{"product_id": "p1"}], sellers=[{"seller_id": "s1"}])
    nn = {(r.model, r.column_name): r.null_rows for r in quality_suite.not_null_counts(wh).collect()}
    assert len(nn) == 27
    assert nn[("brz_orders", "customer_id")] == 1
    assert nn[("gld_fact_orders", "price")] == 1 and nn[("brz_order_reviews", "review_score")] == 1
    report = quality_suite.quality_report(wh).collect()
    assert len(report) == 51
    by = {(r.check_type, r.model, r.column_name): (r.failures, r.status) for r in report}
    assert by[("not_null", "gld_fact_orders", "price")] == (1, "fail")
    assert by[("unique", "gld_dim_date", "date_key")] == (0, "pass")
    assert by[("delivery_days", "gld_fact_orders", None)] == (0, "pass")
