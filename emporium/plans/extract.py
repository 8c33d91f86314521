"""The data of all dashboard visuals, unsliced and for each slicer value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.report import cells
from emporium.plans import dashboards as d
from emporium.plans.measures import SLICERS
from emporium.plans.warehouse import Warehouse
from emporium.session import new_shared_folder, stored, temporary_folder

#: What tells slices apart; both are '' in the unsliced one.
SLICE = ["slicer", "slicer_value"]

#: Page -> the slicers on it, all of one dimension.
PAGES = {1: ("year", "quarter"), 2: ("product_category",), 3: ("customer_segment",), 4: ("year_month",),
         5: ("seller_tier", "seller_state")}

#: One-row visuals show these as 0 where a slice has no rows; the others are NULL.
ZERO_WITHOUT_ROWS = ("total_orders", "average_order_value", "on_time_delivery_rate", "total_customers",
                     "repeat_customers", "repeat_customer_rate")


def _slices(dim: DataFrame, slicers: tuple[str, ...]) -> DataFrame:
    """The rows of a dimension, once unsliced and once under each slicer value."""
    pair = lambda name, value: F.struct(F.lit(name).alias("slicer"), value.cast("string").alias("slicer_value"))
    own = F.filter(F.array(*[pair(SLICERS[s][2], F.col(SLICERS[s][2])) for s in slicers]), lambda x: x.slicer_value.isNotNull())
    return dim.select("*", F.inline(F.concat(F.array(pair("", F.lit(""))), own)))


def _sliced(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """The fact rows of each slice, each once; all rows are in the unsliced one."""
    lists = (dim.where("slicer <> ''").groupBy(key).agg(F.collect_set(F.struct(*SLICE)).alias("slices")))
    whole = F.array(F.struct(F.lit("").alias("slicer"), F.lit("").alias("slicer_value")))
    none = F.array().cast("array<struct<slicer string, slicer_value string>>")
    return fact.join(lists, key, "left").select(
        *fact.columns, F.inline(F.concat(whole, F.coalesce("slices", none))))


def dashboard_extract(wh: Warehouse) -> DataFrame:
    """One row per page, slice, visual, row and measure: page, slicer,
    slicer_value, visual, row_label, measure, value (as text).

    A selected value keeps the fact rows that have a dimension row with it, and
    that dimension's rows with it.  All slices of a page are computed together,
    grouped by value.  The fact and the dimensions are computed once.
    """
    with temporary_folder(wh.spark, "dashboards") as folder:
        models = wh.staged(("brz_order_items", "order_review_rollup", "slv_orders_enriched", "gld_fact_orders",
                            "gld_dim_customers", "gld_dim_products", "gld_dim_sellers"), folder)
        return stored(_extract(models), new_shared_folder(wh.spark, "dashboard-extract"))


def _extract(wh: Warehouse) -> DataFrame:
    parts = []
    for page, slicers in PAGES.items():
        name, key, _ = SLICERS[slicers[0]]
        dim = _slices(wh.model(name), slicers)
        fact = _sliced(wh.gld_fact_orders, dim, key)
        dated = lambda: fact.join(dim, [*SLICE, "date_key"])
        # Visual -> its rows and their label; None for visuals of one row.
        visuals = {
            1: lambda: {"executive_kpis": (d.executive_kpis(fact, SLICE), None),
                        "revenue_trend": (d.revenue_trend(dated(), SLICE), "year_month"),
                        "orders_by_status": (d.orders_by_status(fact, SLICE), "order_status")},
            2: lambda: {"top_categories": (d.top_categories(fact, dim, by=SLICE), "product_category"),
                        "category_revenue_vs_volume": (d.category_revenue_vs_volume(fact, dim, SLICE), "product_category"),
                        "category_details": (d.category_details(fact, dim, SLICE), "product_category")},
            3: lambda: {"customers_by_state": (d.customers_by_state(dim, by=SLICE), "customer_state"),
                        "customers_by_segment": (d.customers_by_segment(dim, by=SLICE), "customer_segment"),
                        "order_value_by_state": (d.order_value_by_state(fact, dim, SLICE), "customer_state"),
                        "customer_kpis": (d.customer_kpis(fact, dim, SLICE), None)},
            4: lambda: {"delivery_histogram": (d.delivery_histogram(fact, by=SLICE), "bin_start"),
                        "delivery_bucket_scores": (d.delivery_bucket_scores(fact, SLICE), "delivery_bucket"),
                        "delivery_kpis": (d.delivery_kpis(fact, SLICE), None),
                        "on_time_vs_late_by_month": (d.on_time_vs_late_by_month(dated(), SLICE), "year_month")},
            5: lambda: {"top_sellers_by_revenue": (d.top_sellers_by_revenue(fact, by=SLICE), "seller_key"),
                        "sellers_by_tier": (d.sellers_by_tier(dim, by=SLICE), "seller_tier"),
                        "seller_revenue_vs_review": (d.seller_revenue_vs_review(fact, SLICE), "seller_key"),
                        "seller_scorecard": (d.seller_scorecard(dim, by=SLICE), "seller_id")},
        }[page]()
        for visual, (rows, label) in visuals.items():
            if label is None:
                unsliced = wh.spark.range(1).select(F.lit("").alias("slicer"), F.lit("").alias("slicer_value"))
                rows = unsliced.union(dim.select(*SLICE)).distinct().join(rows, SLICE, "left")
                rows = rows.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(rows.schema[c].dataType))
                                         for c in ZERO_WITHOUT_ROWS if c in rows.columns})
            measures = [c for c in rows.columns if c not in (*SLICE, label)]
            parts.append(rows.select(
                F.lit(page).alias("page"), *[F.when(F.col("slicer") != "", F.col(c)).alias(c) for c in SLICE],
                F.lit(visual).alias("visual"), (F.col(label) if label else F.lit(None)).cast("string").alias("row_label"),
                F.inline(cells(measures, "measure"))))
    return reduce(DataFrame.unionByName, parts)
