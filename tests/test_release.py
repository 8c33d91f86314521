"""Releasing gold tables: what is held back, and what readers see meanwhile."""

import os

import pytest

from emporium import __main__ as command_line
from emporium import jobs
from emporium.plans.release import release_warehouse
from emporium.plans.warehouse import GOLD_MODELS, lineage
from emporium.sources.files import TableStore
from tests.helpers import customer, item, order, payment, product, review, seller, warehouse


def _warehouse(spark, **changed):
    tables = {"orders": [order("o1"), order("o2")], "items": [item("o1", 1), item("o2", 1)], "payments": [payment("o1", 1)],
              "reviews": [review("r1", "o1")], "customers": [customer("c1", "ann")], "products": [product("p1")],
              "sellers": [seller("s1")]}
    return warehouse(spark, **(tables | changed))


def _released(report):
    return {r.table_name: (r.row_count, r.checks, r.failed_checks, r.released) for r in report.collect()}


def test_a_failed_check_holds_back_what_depends_on_it(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "wh"), "release_test")
    days = 1096
    assert _released(release_warehouse(_warehouse(spark), store)) == {
        "gld_fact_orders": (2, 51, 0, True), "gld_dim_customers": (1, 20, 0, True), "gld_dim_products": (1, 10, 0, True),
        "gld_dim_sellers": (1, 10, 0, True), "gld_dim_date": (days, 2, 0, True)}
    before = {name: store.published("gold", name) for name in GOLD_MODELS}
    # A seller twice: its raw, bronze and gold keys repeat.
    twice = _warehouse(spark, sellers=[seller("s1"), seller("s1", "RJ")], items=[item("o1", 1)])
    for _ in range(2):
        assert _released(release_warehouse(twice, store)) == {
            "gld_fact_orders": (1, 51, 3, False), "gld_dim_customers": (1, 20, 0, True), "gld_dim_products": (1, 10, 0, True),
            "gld_dim_sellers": (2, 10, 3, False), "gld_dim_date": (days, 2, 0, True)}
        after = {name: store.published("gold", name) for name in GOLD_MODELS}
        assert {name for name in GOLD_MODELS if after[name] == before[name]} == {"gld_fact_orders", "gld_dim_sellers"}
        assert store.read("gold", "gld_fact_orders").count() == 2 == spark.table("release_test_gold.gld_fact_orders").count()
        assert store.read("gold", "gld_dim_products").first().times_ordered == 1


def test_lineage_goes_back_to_raw_tables():
    assert lineage("gld_dim_date") == {"gld_dim_date"}
    assert {"raw_sellers", "raw_order_items", "raw_order_reviews"} < lineage("gld_dim_sellers")
    assert "raw_orders" not in lineage("gld_dim_products")


def test_a_table_changes_in_one_step(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "wh"), "switch_test")
    with pytest.raises(FileNotFoundError):
        store.read("gold", "numbers")
    store.write(spark.range(3), "gold", "numbers")
    reader = store.read("gold", "numbers")
    staged = store.stage(spark.range(5), "gold", "numbers")
    assert store.read("gold", "numbers").count() == 3 == spark.table("switch_test_gold.numbers").count()
    store.publish("gold", "numbers", staged)
    assert store.read("gold", "numbers").count() == 5 == spark.table("switch_test_gold.numbers").count()
    assert reader.count() == 3 and len(store.older_versions("gold", "numbers")) == 1
    store.write(spark.createDataFrame([("a",)], "letter string"), "gold", "numbers")
    assert spark.table("switch_test_gold.numbers").columns == ["letter"]


def test_the_command_fails_when_a_table_is_held(spark):
    held = spark.createDataFrame([("a", True), ("b", False)], "table_name string, released boolean")
    assert command_line.exit_status(held) == 1 and command_line.exit_status(held.where("released")) == 0


def test_stored_tables_cannot_be_rebuilt_from_themselves(capsys, monkeypatch):
    for job in ("release_warehouse", "gld_fact_orders", "ingest_raw_layer"):
        with pytest.raises(SystemExit):
            command_line.main([job, "/raw", "--stored"])
        assert "starts from raw exports" in capsys.readouterr().err


def test_answers_come_from_stored_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    answers = [tuple(r) for r in jobs.answer_business_questions(spark, folder).collect()]
    again = jobs.answer_business_questions(spark, jobs.stored_warehouse(spark, folder))
    assert sorted(answers, key=str) == sorted((tuple(r) for r in again.collect()), key=str)
    first = jobs.category_revenue(spark, folder).first()
    assert {c: v for q, place, c, v in answers if (q, place) == ("category_revenue", 1)} == {
        c: None if first[c] is None else str(first[c]) for c in first.asDict()}
    with pytest.raises(FileNotFoundError):
        jobs.stored_warehouse(spark, os.path.join(data_dir, "never-stored"))
