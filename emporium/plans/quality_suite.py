"""The warehouse's 51-check data-quality suite."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.keys import compact_ids
from emporium.operators import quality as q
from emporium.plans.warehouse import GOLD_MODELS, Warehouse
from emporium.schemas import ORDER_STATUSES, PAYMENT_TYPES
from emporium.session import temporary_folder

# Models that several others are built from, in order of dependence.
SHARED_MODELS = ("order_review_rollup", "slv_orders_enriched")

# (reported model name, warehouse model, key column): the fifteen uniqueness checks.
UNIQUE_KEYS = (
    ("raw_orders", "raw_orders", "order_id"),
    ("brz_orders", "brz_orders", "order_id"),
    ("slv_orders_enriched", "slv_orders_enriched", "order_id"),
    ("raw_customers", "raw_customers", "customer_id"),
    ("brz_customers", "brz_customers", "customer_id"),
    ("raw_products", "raw_products", "product_id"),
    ("brz_products", "brz_products", "product_id"),
    ("slv_products_translated", "slv_products_translated", "product_id"),
    ("raw_sellers", "raw_sellers", "seller_id"),
    ("brz_sellers", "brz_sellers", "seller_id"),
    ("gld_fact_orders", "gld_fact_orders", "order_item_key"),
    ("gld_dim_customers", "gld_dim_customers", "customer_key"),
    ("gld_dim_products", "gld_dim_products", "product_key"),
    ("gld_dim_sellers", "gld_dim_sellers", "seller_key"),
    ("gld_dim_date", "gld_dim_date", "date_key"),
)

# Not-null checks beyond the uniqueness keys, which are checked for NULLs too.
EXTRA_NOT_NULL = (
    ("brz_orders", "customer_id"),
    ("brz_order_items", "order_id"), ("brz_order_items", "product_id"),
    ("brz_order_payments", "order_id"),
    ("brz_order_reviews", "review_id"), ("brz_order_reviews", "review_score"),
    ("gld_fact_orders", "order_id"), ("gld_fact_orders", "customer_key"),
    ("gld_fact_orders", "product_key"), ("gld_fact_orders", "seller_key"),
    ("gld_fact_orders", "date_key"), ("gld_fact_orders", "price"),
)

ACCEPTED_VALUES = (
    ("brz_orders", "order_status", ORDER_STATUSES),
    ("brz_order_payments", "payment_type", PAYMENT_TYPES),
)

# (fact column, dimension, dimension key)
RELATIONSHIPS = (
    ("customer_key", "gld_dim_customers", "customer_key"),
    ("product_key", "gld_dim_products", "product_key"),
    ("seller_key", "gld_dim_sellers", "seller_key"),
    ("date_key", "gld_dim_date", "date_key"),
)


def _model(wh: Warehouse, name: str) -> DataFrame:
    return wh.clean[name] if name.startswith("raw_") else wh.model(name)


def unique_key_violations(wh: Warehouse) -> DataFrame:
    return q._union([q.check_unique(_model(wh, m), col, label) for label, m, col in UNIQUE_KEYS])


def not_null_counts(wh: Warehouse) -> DataFrame:
    """The 27 not-null checks, grouped into one aggregate per model."""
    by_model: dict[str, list[tuple[str, str]]] = {}
    for label, m, col in UNIQUE_KEYS:
        by_model.setdefault(label, []).append((m, col))
    for m, col in EXTRA_NOT_NULL:
        by_model.setdefault(m, []).append((m, col))
    parts = [q.null_counts(_model(wh, cols[0][0]), [c for _, c in cols], label)
             for label, cols in by_model.items()]
    return q._union(parts)


def accepted_value_violations(wh: Warehouse) -> DataFrame:
    return q._union([q.check_accepted_values(wh.model(m), col, vals, m) for m, col, vals in ACCEPTED_VALUES])


def relationship_violations(wh: Warehouse) -> DataFrame:
    fact = wh.gld_fact_orders
    return q._union([q.check_relationship(fact, col, wh.model(dim), key) for col, dim, key in RELATIONSHIPS])


def check_results(wh: Warehouse) -> DataFrame:
    """One row per check (51): check_type, model, column_name, failures, status.
    Models are read several times, so they should be stored.  Only failures are
    counted, so keys are compared as compact ids."""
    keys = {label: (m, col) for label, m, col in UNIQUE_KEYS}
    conditions: dict[str, dict] = {label: {} for label in keys}
    for m, col in EXTRA_NOT_NULL:
        conditions.setdefault(m, {})["not_null", col] = F.col(col).isNull()
    conditions["gld_fact_orders"] |= {
        ("non_negative_amounts", None): q.negative_amount(), ("review_range", None): q.review_out_of_range(),
        ("delivery_days", None): q.delivered_before_purchase()}
    parts = [q.failure_counts(compact_ids(_model(wh, m)), m, keys.get(m, (m, None))[1], checks) for m, checks in conditions.items()]

    def distinct_values(check_type, model, column, violations):
        return violations.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(check_type).alias("check_type"), F.lit(model).alias("model"), F.lit(column).alias("column_name"), "failures")

    for m, col, vals in ACCEPTED_VALUES:
        parts.append(distinct_values("accepted_values", m, col, q.check_accepted_values(wh.model(m), col, vals, m)))
    fact = compact_ids(wh.gld_fact_orders)
    for col, dim, key in RELATIONSHIPS:
        parts.append(distinct_values("relationships", "gld_fact_orders", col,
                                     q.check_relationship(fact, col, compact_ids(wh.model(dim)), key)))
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def quality_report(wh: Warehouse) -> DataFrame:
    """The results of the whole suite.

    The checked tables and models are computed once, into a folder of the shared
    scratch space that is deleted in the end, so each raw table is scanned once.
    The report is one row per check, so it may pass through the driver.
    """
    with temporary_folder(wh.spark, "quality") as folder:
        models = wh.read_once(folder).staged((*SHARED_MODELS, *GOLD_MODELS), folder)
        report = check_results(models)
        return wh.spark.createDataFrame(report.collect(), report.schema)
