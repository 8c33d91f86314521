"""Runnable jobs: one function per query, taking (spark, raw_dir).

`raw_dir` is a folder of raw marketplace exports, one file (or folder of
files) per table named after it: raw_orders, raw_order_items,
raw_order_payments, raw_order_reviews, raw_customers, raw_products,
raw_sellers, raw_geolocation and product_category_translation, as Parquet or
CSV.  Each job cleans what it reads, builds the models it needs, and returns
its result as a lazy DataFrame.  Jobs that store tables write them under the
session's warehouse folder (spark.sql.warehouse.dir), in a folder for each
raw_dir, as <layer>/<table>.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from emporium.plans import (addresses, analyses, approximate, baskets, cohorts, complaints, dashboards, delays, extract, forecast,
                            freight, lanes, measures, quality_suite, reconciliation, risk, snapshots)
from emporium.plans.build import build_warehouse as _build_warehouse
from emporium.plans.build import GOLD_LAYER
from emporium.plans.release import release_warehouse as _release
from emporium.plans.warehouse import Warehouse
from emporium.functions.report import answer_rows
from emporium.operators import quality, rejects
from emporium.operators.cleaning import clean_table
from emporium.session import table_root, temporary_folder
from emporium.schemas import CLEANING_RULES
from emporium.sources.files import TableStore, raw_path, read_raw
from emporium.sources.ingest import basename, default_manifest
from emporium.sources.ingest import ingest_raw_layer as _ingest
from emporium.sources.seed import load_category_lookup as _load_lookup


#: Jobs that need raw exports: they store tables, or look at what cleaning changes.
RAW_JOBS = ("ingest_raw_layer", "build_warehouse", "release_warehouse", "rejected_values", "load_category_lookup",
                "snapshot_orders", "standard_addresses",
                "gld_fact_orders", "gld_dim_customers", "gld_dim_products", "gld_dim_sellers", "gld_dim_date")


def warehouse(spark: SparkSession, raw_dir: str | Warehouse) -> Warehouse:
    """The models over a folder of raw exports, or those given."""
    return raw_dir if isinstance(raw_dir, Warehouse) else Warehouse.from_raw_files(spark, raw_dir)


def table_store(spark: SparkSession, raw_dir: str) -> TableStore:
    """Where jobs over `raw_dir` store their tables.  Each folder has a store
    and databases of its own, also when the last parts of two paths are equal."""
    path = raw_dir.rstrip("/") if "://" in raw_dir else os.path.abspath(raw_dir)
    dataset = re.sub(r"\W+", "_", basename(path)) + "_" + hashlib.sha256(path.encode()).hexdigest()[:8]
    return TableStore(spark, f"{table_root(spark)}/emporium/{dataset}", dataset)


def stored_warehouse(spark: SparkSession, raw_dir: str) -> Warehouse:
    """The models as `ingest_raw_layer` and `build_warehouse` stored them for
    `raw_dir`.  Jobs take it in place of a folder, and then read gold tables
    instead of computing them from raw exports."""
    return Warehouse.from_store(table_store(spark, raw_dir))


# cleaning -----------------------------------------------------------------

def _clean(spark, raw_dir, table):
    return warehouse(spark, raw_dir).clean[table]


def clean_raw_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _clean(spark, raw_dir, "raw_orders")


def clean_raw_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _clean(spark, raw_dir, "raw_order_items")


def clean_raw_order_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _clean(spark, raw_dir, "raw_order_payments")


def clean_raw_order_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _clean(spark, raw_dir, "raw_order_reviews")


def clean_raw_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _clean(spark, raw_dir, "raw_customers")


def clean_raw_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _clean(spark, raw_dir, "raw_products")


def clean_raw_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _clean(spark, raw_dir, "raw_sellers")


def clean_geolocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _clean(spark, raw_dir, "raw_geolocation")


def load_category_lookup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _load_lookup(spark, raw_path(raw_dir, "product_category_translation", spark))


def ingest_raw_layer(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _ingest(spark, default_manifest(raw_dir, spark), table_store(spark, raw_dir))


# bronze and silver ----------------------------------------------------------

def _model(spark, raw_dir, name):
    return warehouse(spark, raw_dir).model(name)


def brz_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _model(spark, raw_dir, "brz_orders")


def brz_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _model(spark, raw_dir, "brz_customers")


def brz_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _model(spark, raw_dir, "brz_products")


def brz_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _model(spark, raw_dir, "brz_sellers")


def brz_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _model(spark, raw_dir, "brz_order_items")


def brz_order_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _model(spark, raw_dir, "brz_order_payments")


def brz_order_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _model(spark, raw_dir, "brz_order_reviews")


def order_item_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _model(spark, raw_dir, "order_item_rollup")


def order_payment_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _model(spark, raw_dir, "order_payment_rollup")


def order_review_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _model(spark, raw_dir, "order_review_rollup")


def delivery_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _model(spark, raw_dir, "delivery_metrics")


def slv_orders_enriched(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _model(spark, raw_dir, "slv_orders_enriched")


def slv_products_translated(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _model(spark, raw_dir, "slv_products_translated")


# gold ----------------------------------------------------------------------

def _stored_gold(spark, raw_dir, name):
    wh = warehouse(spark, raw_dir)
    return table_store(spark, raw_dir).write(wh.model(name), GOLD_LAYER, name)


def gld_fact_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored_gold(spark, raw_dir, "gld_fact_orders")


def gld_dim_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored_gold(spark, raw_dir, "gld_dim_customers")


def gld_dim_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored_gold(spark, raw_dir, "gld_dim_products")


def gld_dim_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored_gold(spark, raw_dir, "gld_dim_sellers")


def gld_dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored_gold(spark, raw_dir, "gld_dim_date")


def build_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _build_warehouse(spark, warehouse(spark, raw_dir), table_store(spark, raw_dir))


def release_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and check the gold tables, and publish those that pass."""
    return _release(warehouse(spark, raw_dir), table_store(spark, raw_dir))


# business questions ----------------------------------------------------------

def category_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return analyses.category_revenue(wh.gld_fact_orders, wh.gld_dim_products)


def monthly_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.monthly_sales(warehouse(spark, raw_dir).fact_with_dates())


def segment_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.segment_value(warehouse(spark, raw_dir).gld_dim_customers)


def delivery_vs_review(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.delivery_vs_review(warehouse(spark, raw_dir).gld_fact_orders)


def top_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.top_sellers(warehouse(spark, raw_dir).gld_dim_sellers)


def monthly_on_time_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.monthly_on_time_rate(warehouse(spark, raw_dir).fact_with_dates())


def top_decile_seller_revenue_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.top_decile_seller_revenue_share(warehouse(spark, raw_dir).gld_dim_sellers)


def late_delivery_review_penalty(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.late_delivery_review_penalty(warehouse(spark, raw_dir).slv_orders_enriched)


def repeat_customer_order_value_uplift(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.repeat_customer_order_value_uplift(warehouse(spark, raw_dir).gld_dim_customers)


def delivery_satisfaction_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return analyses.delivery_satisfaction_by_state(wh.gld_fact_orders, wh.gld_dim_customers)


def answer_business_questions(spark: SparkSession, raw_dir: str | Warehouse) -> DataFrame:
    """Store the gold tables, then answer the six questions from them alone.
    Given a stored warehouse, answer from its tables and read no raw export."""
    if not isinstance(raw_dir, Warehouse):
        build_warehouse(spark, raw_dir)
        raw_dir = stored_warehouse(spark, raw_dir)
    # These tables' ids are counted and joined, but not part of any answer.
    raw_dir = raw_dir.compact("gld_fact_orders", "gld_dim_customers", "gld_dim_products")
    questions = (category_revenue, monthly_sales, segment_value, delivery_vs_review, top_sellers, monthly_on_time_rate)
    return answer_rows(spark, {question.__name__: question(spark, raw_dir) for question in questions})


def approx_distinct_customers_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approximate.approx_distinct_customers_by_month(warehouse(spark, raw_dir).fact_with_dates())


def delivery_days_quantiles_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return approximate.delivery_days_quantiles_by_state(wh.slv_orders_enriched, wh.brz_customers)


# measures --------------------------------------------------------------------

def measures_overall(spark: SparkSession, raw_dir: str) -> DataFrame:
    return measures.evaluate(warehouse(spark, raw_dir).gld_fact_orders)


def measures_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return measures.evaluate(warehouse(spark, raw_dir).fact_with_dates(), by=["year_month"])


def revenue_mom_pct(spark: SparkSession, raw_dir: str, filters: dict | None = None) -> DataFrame:
    """Month-over-month revenue change; non-date slicers in `filters` apply to
    the fact before the shift, date slicers to the months after it."""
    wh = warehouse(spark, raw_dir)
    filters = filters or {}
    date_part = {k: v for k, v in filters.items() if k in measures.DATE_SLICERS}
    other = {k: v for k, v in filters.items() if k not in measures.DATE_SLICERS}
    fact = _sliced_fact(wh, other)
    return measures.monthly_revenue_change(wh.fact_with_dates(fact), wh.gld_dim_date, date_part)


def sliced_measures(spark: SparkSession, raw_dir: str, filters: dict | None = None) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    dims = {n: wh.model(n) for n in ("gld_dim_date", "gld_dim_products", "gld_dim_customers", "gld_dim_sellers")}
    kept = measures.slice_fact(wh.gld_fact_orders, dims, filters)
    return measures.evaluate(kept)


def measures_by_attribute(spark: SparkSession, raw_dir: str, attributes=measures.ALL_ATTRIBUTES) -> DataFrame:
    """The measures for each value of the dimensions' attributes."""
    with temporary_folder(spark, "measures") as folder:
        wh = warehouse(spark, raw_dir).staged(("brz_order_items", "order_review_rollup", "slv_orders_enriched"), folder)
        return measures.measures_by_attribute(wh.gld_fact_orders, {n: wh.model(n) for n in measures.ATTRIBUTES}, attributes)


# dashboards --------------------------------------------------------------------

def _sliced_fact(wh: Warehouse, filters: dict | None):
    if not filters:
        return wh.gld_fact_orders
    dims = {n: wh.model(n) for n in ("gld_dim_date", "gld_dim_products", "gld_dim_customers", "gld_dim_sellers")}
    return measures.slice_fact(wh.gld_fact_orders, dims, filters)


def executive_kpis(spark: SparkSession, raw_dir: str, years=None, quarters=None) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return dashboards.executive_kpis(_sliced_fact(wh, {"year": years, "quarter": quarters}))


def revenue_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboards.revenue_trend(warehouse(spark, raw_dir).fact_with_dates())


def orders_by_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboards.orders_by_status(warehouse(spark, raw_dir).gld_fact_orders)


def top_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return dashboards.top_categories(wh.gld_fact_orders, wh.gld_dim_products)


def category_revenue_vs_volume(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return dashboards.category_revenue_vs_volume(wh.gld_fact_orders, wh.gld_dim_products)


def category_details(spark: SparkSession, raw_dir: str, categories=None) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return dashboards.category_details(_sliced_fact(wh, {"product_category": categories}), wh.gld_dim_products)


def customers_by_state(spark: SparkSession, raw_dir: str, segments=None) -> DataFrame:
    return dashboards.customers_by_state(warehouse(spark, raw_dir).gld_dim_customers, segments)


def customers_by_segment(spark: SparkSession, raw_dir: str, segments=None) -> DataFrame:
    return dashboards.customers_by_segment(warehouse(spark, raw_dir).gld_dim_customers, segments)


def order_value_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return dashboards.order_value_by_state(wh.gld_fact_orders, wh.gld_dim_customers)


def customer_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return dashboards.customer_kpis(wh.gld_fact_orders, wh.gld_dim_customers)


def delivery_histogram(spark: SparkSession, raw_dir: str, width: int = 1) -> DataFrame:
    return dashboards.delivery_histogram(warehouse(spark, raw_dir).gld_fact_orders, width)


def delivery_bucket_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboards.delivery_bucket_scores(warehouse(spark, raw_dir).gld_fact_orders)


def delivery_kpis(spark: SparkSession, raw_dir: str, year_months=None) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return dashboards.delivery_kpis(_sliced_fact(wh, {"year_month": year_months}))


def on_time_vs_late_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboards.on_time_vs_late_by_month(warehouse(spark, raw_dir).fact_with_dates())


def top_sellers_by_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboards.top_sellers_by_revenue(warehouse(spark, raw_dir).gld_fact_orders)


def sellers_by_tier(spark: SparkSession, raw_dir: str, tiers=None, states=None) -> DataFrame:
    return dashboards.sellers_by_tier(warehouse(spark, raw_dir).gld_dim_sellers, tiers, states)


def seller_revenue_vs_review(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboards.seller_revenue_vs_review(warehouse(spark, raw_dir).gld_fact_orders)


def seller_scorecard(spark: SparkSession, raw_dir: str, tiers=None, states=None) -> DataFrame:
    return dashboards.seller_scorecard(warehouse(spark, raw_dir).gld_dim_sellers, tiers, states)


def dashboard_extract(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The data of every dashboard visual, unsliced and for each slicer value."""
    return extract.dashboard_extract(warehouse(spark, raw_dir))


# data quality --------------------------------------------------------------------

def check_unique_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality_suite.unique_key_violations(warehouse(spark, raw_dir))


def check_not_null_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality_suite.not_null_counts(warehouse(spark, raw_dir))


def check_accepted_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality_suite.accepted_value_violations(warehouse(spark, raw_dir))


def check_relationships(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality_suite.relationship_violations(warehouse(spark, raw_dir))


def check_non_negative_amounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.check_non_negative_amounts(warehouse(spark, raw_dir).gld_fact_orders)


def check_review_range(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.check_review_range(warehouse(spark, raw_dir).gld_fact_orders)


def check_delivery_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.check_delivery_days(warehouse(spark, raw_dir).gld_fact_orders)


def quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality_suite.quality_report(warehouse(spark, raw_dir))


def seller_delivery_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.seller_delivery_performance(warehouse(spark, raw_dir).gld_fact_orders)


def payment_mix_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.payment_mix_by_month(warehouse(spark, raw_dir).orders_with_dates())


def products_bought_together(spark: SparkSession, raw_dir: str, min_orders: int = 2) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return baskets.products_bought_together(wh.brz_order_items, wh.brz_orders, min_orders)


def customer_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return cohorts.customer_cohorts(wh.brz_customers, wh.brz_orders)


def shipping_lanes(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return lanes.shipping_lanes(wh.brz_order_items, wh.brz_orders, wh.brz_sellers, wh.brz_customers,
                                wh.clean["raw_geolocation"])


def late_delivery_risk(spark: SparkSession, raw_dir: str, cutoff: dt.datetime = risk.CUTOFF) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return risk.late_delivery_risk(wh.brz_orders, wh.brz_order_items, wh.brz_customers, wh.brz_sellers, cutoff)


def payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return reconciliation.payment_reconciliation(wh.order_item_rollup, wh.order_payment_rollup, wh.brz_orders)


def rejected_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw values that cleaning turns into NULL because they do not parse."""
    parsed = [t for t, rule in CLEANING_RULES.items() if rule.timestamps or rule.numbers or rule.whole_numbers]
    return rejects.rejected_values(
        {t: read_raw(spark, raw_path(raw_dir, t, spark), t, with_file_order=False) for t in parsed})


def late_delivery_causes(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return delays.late_delivery_causes(wh.brz_orders, wh.brz_order_items)


def complaint_terms(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return complaints.complaint_terms(wh.brz_order_reviews, wh.brz_order_items, wh.slv_products_translated)


def standard_addresses(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    table = "raw_geolocation"
    # Cleaning keeps one place for each zip code; here all of them count.
    places = clean_table(read_raw(spark, raw_path(raw_dir, table, spark), table, with_file_order=False),
                         replace(CLEANING_RULES[table], keep_first_by=()))
    return addresses.standard_addresses(wh.brz_customers, wh.brz_sellers, places)


def expected_freight(spark: SparkSession, raw_dir: str, cutoff: dt.datetime = freight.CUTOFF) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return freight.expected_freight(wh.brz_order_items, wh.brz_orders, wh.brz_customers, wh.brz_sellers, wh.brz_products,
                                    wh.clean["raw_geolocation"], cutoff)


def sales_forecast(spark: SparkSession, raw_dir: str, cutoff: dt.date = forecast.CUTOFF) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return forecast.sales_forecast(wh.brz_order_items, wh.brz_orders, wh.slv_products_translated, cutoff)


def snapshot_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Take the orders now in `raw_dir` into its stored history, and return that."""
    export = read_raw(spark, raw_path(raw_dir, "raw_orders", spark), "raw_orders", with_file_order=True)
    return snapshots.take_in_orders(table_store(spark, raw_dir), export)


# single measures -----------------------------------------------------------

def _measure(spark, raw_dir, name):
    return measures.evaluate(warehouse(spark, raw_dir).gld_fact_orders).select(name)


def total_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sum of item prices, freight excluded."""
    return _measure(spark, raw_dir, "total_revenue")


def total_freight(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sum of freight values."""
    return _measure(spark, raw_dir, "total_freight")


def total_order_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sum of price plus freight per item."""
    return _measure(spark, raw_dir, "total_order_value")


def average_order_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue per distinct order; 0 without orders."""
    return _measure(spark, raw_dir, "average_order_value")


def total_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct orders."""
    return _measure(spark, raw_dir, "total_orders")


def total_items_sold(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact rows."""
    return _measure(spark, raw_dir, "total_items_sold")


def total_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct non-null customers."""
    return _measure(spark, raw_dir, "total_customers")


def average_delivery_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Item-weighted mean delivery days."""
    return _measure(spark, raw_dir, "average_delivery_days")


def on_time_delivery_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct on-time orders over distinct orders, any status, 0-1 scale."""
    return _measure(spark, raw_dir, "on_time_delivery_rate")


def average_review_score(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Item-weighted mean review score."""
    return _measure(spark, raw_dir, "average_review_score")


def late_delivery_avg_review(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean review of rows not delivered on time."""
    return _measure(spark, raw_dir, "late_delivery_avg_review")


def on_time_delivery_avg_review(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean review of rows delivered on time."""
    return _measure(spark, raw_dir, "on_time_delivery_avg_review")
