import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from emporium import jobs
from emporium.plans.warehouse import Warehouse


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_results_do_not_depend_on_partitions_or_time_zone(spark, sf001):
    names = ["category_revenue", "measures_by_month", "delivery_vs_review", "order_payment_rollup",
             "delivery_metrics"]
    base = {n: _rows(getattr(jobs, n)(spark, sf001)) for n in names}
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for parts, zone in (("3", "America/Sao_Paulo"), ("17", "Asia/Kolkata")):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("spark.sql.session.timeZone", zone)
            for n in names:
                assert _rows(getattr(jobs, n)(spark, sf001)) == base[n], (n, parts, zone)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_zone)


def test_enriched_orders_keep_one_row_per_bronze_row(spark, sf001):
    wh = Warehouse.from_raw_files(spark, sf001)
    assert wh.slv_orders_enriched.count() == wh.brz_orders.count()


def test_approximate_distinct_customers_within_bound(spark, sf001):
    wh = Warehouse.from_raw_files(spark, sf001)
    fd = wh.fact_with_dates()
    exact = {r.year_month: r.n for r in fd.groupBy("year_month").agg(F.count_distinct("customer_key").alias("n")).collect()}
    items = {r.year_month: r.n for r in fd.groupBy("year_month").count().withColumnRenamed("count", "n").collect()}
    got = jobs.approx_distinct_customers_by_month(spark, sf001).collect()
    assert {r.year_month for r in got} == set(exact)
    for r in got:
        e = exact[r.year_month]
        assert r.total_items_sold == items[r.year_month]
        assert abs(r.approx_customers - e) <= (2 if e < 40 else 0.05 * e)


def test_delivery_quantiles_within_rank_bound(spark, sf001):
    wh = Warehouse.from_raw_files(spark, sf001)
    rows = (wh.slv_orders_enriched.where((F.col("order_status") == "delivered") & F.col("delivery_days").isNotNull())
            .join(wh.brz_customers.select("customer_id", "customer_state"), "customer_id", "left")
            .select("customer_state", "delivery_days").collect())
    by_state = {}
    for r in rows:
        by_state.setdefault(r.customer_state, []).append(r.delivery_days)
    got = {r.customer_state: r for r in jobs.delivery_days_quantiles_by_state(spark, sf001).collect()}
    assert set(got) == set(by_state)
    for state, values in by_state.items():
        n = len(values)
        assert got[state].orders == n
        for q, v in ((0.5, got[state].p50_delivery_days), (0.9, got[state].p90_delivery_days)):
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            # the exact q-quantile has ceil(q * n) inside its rank range
            target = -(-q * n // 1)
            assert below + 1 - 0.01 * n <= target <= at_or_below + 0.01 * n
