"""Dashboard measures over the fact, evaluated under grouping and slicers.

A measure is re-evaluated at each grain from fact rows: distinct counts and
means do not add up across groups.  `evaluate` runs in two aggregations: the
first reduces fact rows to one row per (group, order, customer) with partial
sums and counts, the second combines them and counts distinct orders and
customers over that much smaller set.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.exact import exact_ratio, ratio_or_zero
from emporium.session import new_shared_folder, stored, temporary_folder

SUM_MONEY = "decimal(20,2)"

MEASURES = (
    "total_revenue", "total_freight", "total_order_value", "average_order_value", "total_orders",
    "total_items_sold", "total_customers", "average_delivery_days", "on_time_delivery_rate",
    "average_review_score", "late_delivery_avg_review", "on_time_delivery_avg_review",
)


def evaluate(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The twelve measures per group of `by` columns (one row when empty).

    total_revenue, total_freight, total_order_value: sums (NULL without values).
    total_orders: distinct orders; total_items_sold: rows; total_customers:
    distinct non-NULL customers.  average_order_value: revenue / orders, 0
    without orders.  on_time_delivery_rate: distinct on-time orders / orders,
    any status.  Means are item-weighted over non-NULL values; means and ratios
    are exact, rounded half away from zero to 6 places.
    """
    by = list(by)
    per_order = fact.groupBy(*by, "order_id", "customer_key").agg(*_sums())
    return _report(per_order.groupBy(*by).agg(
        *_totals(), F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.count_distinct(F.when(F.col("on_time"), F.col("order_id"))).alias("on_time_orders")), by)


#: Sums and counts that add up across fact rows.
MONEY_SUMS = {"s_price": "total_revenue", "s_freight": "total_freight", "s_total": "total_order_value"}
COUNTS = ("n_rows", "s_days", "n_days", "s_rev", "n_rev", "s_late", "n_late", "s_on", "n_on")


def _sums() -> list[Column]:
    flag = F.col("is_delivered_on_time")
    review = F.col("review_score")
    late_review = F.when(~flag, review)
    on_time_review = F.when(flag, review)
    return [
        F.sum("price").alias("s_price"), F.sum("freight_value").alias("s_freight"),
        F.sum("total_item_value").alias("s_total"), F.count(F.lit(1)).alias("n_rows"),
        F.sum("delivery_days").alias("s_days"), F.count("delivery_days").alias("n_days"),
        F.sum(review).alias("s_rev"), F.count(review).alias("n_rev"),
        F.sum(late_review).alias("s_late"), F.count(late_review).alias("n_late"),
        F.sum(on_time_review).alias("s_on"), F.count(on_time_review).alias("n_on"),
        F.bool_or(flag).alias("on_time")]


def _totals() -> list[Column]:
    return [*[F.sum(c).cast(SUM_MONEY).alias(name) for c, name in MONEY_SUMS.items()], *[F.sum(c).alias(c) for c in COUNTS]]


def _report(g: DataFrame, by: Sequence[str]) -> DataFrame:
    """The measures from the totals and distinct counts of each group."""
    def mean(s, n):
        return exact_ratio(F.col(s), F.col(n), 20, 6)

    return g.select(
        *by, "total_revenue", "total_freight", "total_order_value",
        ratio_or_zero(F.col("total_revenue"), F.col("total_orders")).alias("average_order_value"),
        "total_orders", F.coalesce("n_rows", F.lit(0).cast("long")).alias("total_items_sold"),
        "total_customers",
        mean("s_days", "n_days").alias("average_delivery_days"),
        ratio_or_zero(F.col("on_time_orders"), F.col("total_orders")).alias("on_time_delivery_rate"),
        mean("s_rev", "n_rev").alias("average_review_score"),
        mean("s_late", "n_late").alias("late_delivery_avg_review"),
        mean("s_on", "n_on").alias("on_time_delivery_avg_review"))


# Slicer name -> (dimension, key column shared with the fact, attribute).
SLICERS = {
    "year": ("gld_dim_date", "date_key", "year"),
    "quarter": ("gld_dim_date", "date_key", "quarter"),
    "year_month": ("gld_dim_date", "date_key", "year_month"),
    "product_category": ("gld_dim_products", "product_key", "product_category"),
    "customer_segment": ("gld_dim_customers", "customer_key", "customer_segment"),
    "seller_tier": ("gld_dim_sellers", "seller_key", "seller_tier"),
    "seller_state": ("gld_dim_sellers", "seller_key", "seller_state"),
}


def slice_fact(fact: DataFrame, dims: dict[str, DataFrame], filters: dict[str, Iterable] | None = None) -> DataFrame:
    """Fact rows kept by the slicer selections `filters` (slicer -> values).

    For each non-empty list the row needs some row of that dimension with its
    key whose attribute is in the list: OR within a list, AND across lists.
    Each list is a left-semi join with the filtered dimension, so a kept row
    counts once and dimension rows never change.  The calendar's lists are
    applied together, since its key is unique.
    """
    out = fact
    filters = {k: list(v) for k, v in (filters or {}).items() if v is not None}
    filters = {k: v for k, v in filters.items() if v}
    unknown = set(filters) - set(SLICERS)
    if unknown:
        raise ValueError(f"unknown slicers: {sorted(unknown)}")
    date_conds = [F.col(SLICERS[k][2]).isin(v) for k, v in filters.items() if SLICERS[k][0] == "gld_dim_date"]
    if date_conds:
        cond = date_conds[0]
        for c in date_conds[1:]:
            cond = cond & c
        keys = dims["gld_dim_date"].where(cond).select("date_key")
        out = out.join(keys, "date_key", "left_semi")
    for name, values in filters.items():
        dim, key, attr = SLICERS[name]
        if dim == "gld_dim_date":
            continue
        keys = dims[dim].where(F.col(attr).isin(values)).select(key)
        out = out.join(keys, key, "left_semi")
    return out


#: Dimension -> (key column shared with the fact, attributes to group by).
ATTRIBUTES = {
    "gld_dim_date": ("date_key", ("year", "quarter", "month", "day_of_week", "is_weekend", "year_quarter", "year_month")),
    "gld_dim_customers": ("customer_key", ("customer_city", "customer_state", "customer_segment")),
    "gld_dim_products": ("product_key", ("product_category",)),
    "gld_dim_sellers": ("seller_key", ("seller_city", "seller_state", "seller_tier")),
}
ALL_ATTRIBUTES = tuple(a for _, names in ATTRIBUTES.values() for a in names)


def attribute_values(dim: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """One row per `key` of a dimension: `values` has each attribute and value
    (as text) that some row with the key has, once."""
    pairs = [F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("attribute_value")) for a in attributes]
    return dim.select(key, F.explode(F.array(*pairs)).alias("pair")).groupBy(key).agg(F.collect_set("pair").alias("values"))


def measures_by_attribute(fact: DataFrame, dims: dict[str, DataFrame],
                          attributes: Sequence[str] = ALL_ATTRIBUTES) -> DataFrame:
    """The measures for each value of each of `attributes`: attribute,
    attribute_value (as text), and the columns of `evaluate`.

    A fact row counts once under each value that dimension rows with its key
    have, and under NULL if there is no such row.

    The rows are dealt out by order to count orders, and by customer to count
    customers.  Only then is a row repeated for each of its values, so the
    repeated rows are reduced where they are made and never move.
    """
    if unknown := set(attributes) - set(ALL_ATTRIBUTES):
        raise ValueError(f"unknown attributes: {sorted(unknown)}")
    lists = []
    for dim, (key, names) in ATTRIBUTES.items():
        if own := [a for a in names if a in attributes]:
            fact = fact.join(attribute_values(dims[dim], key, own).withColumnRenamed("values", dim), key, "left")
            none = F.array(*[F.struct(F.lit(a).alias("attribute"), F.lit(None).cast("string").alias("attribute_value"))
                             for a in own])
            lists.append(F.coalesce(F.col(dim), none))
    by = ["attribute", "attribute_value"]
    used = ("price", "freight_value", "total_item_value", "delivery_days", "review_score", "is_delivered_on_time")
    spark = fact.sparkSession
    with temporary_folder(spark, "attributes") as folder:
        rows = stored(fact.select("order_id", "customer_key", *used, F.concat(*lists).alias("values")), f"{folder}/rows")
        orders = (rows.drop("customer_key").repartition("order_id").select("order_id", *used, F.inline("values"))
                  .groupBy(*by, "order_id").agg(*_sums()).groupBy(*by)
                  .agg(*_totals(), F.count("order_id").alias("total_orders"),
                       F.count(F.when(F.col("on_time"), F.col("order_id"))).alias("on_time_orders")))
        customers = (rows.select("customer_key", "values").repartition("customer_key")
                     .select("customer_key", F.inline("values")).distinct()
                     .groupBy(*by).agg(F.count("customer_key").alias("total_customers")))
        orders, customers = stored(orders, f"{folder}/orders").alias("o"), stored(customers, f"{folder}/customers").alias("c")
        same = [F.col(f"o.{c}").eqNullSafe(F.col(f"c.{c}")) for c in by]
        return stored(_report(orders.join(customers, same).select("o.*", "total_customers"), by),
                      new_shared_folder(spark, "measures-by-attribute"))


DATE_SLICERS = ("year", "quarter", "year_month")


def monthly_revenue_change(fact_with_dates: DataFrame, dates: DataFrame,
                           date_filters: dict[str, Iterable] | None = None) -> DataFrame:
    """Revenue per calendar month and its change against the preceding
    calendar month, months without sales included.

    The month grid comes from the calendar; the preceding month is found by an
    equi-join on a month number shifted by one, so a gap in sales is still
    compared with the right month and no ordered window is needed.  Slicers on
    other dimensions belong on the fact before this call; `date_filters`
    (year, quarter, year_month lists) select output months after the shift,
    so a selected January is still compared with December.
    """
    month_no = F.year("order_date") * 12 + F.month("order_date")
    grid = dates.select("year_month", "year", "quarter", month_no.alias("month_no")).distinct()
    revenue = fact_with_dates.groupBy("year_month").agg(F.sum("price").cast(SUM_MONEY).alias("total_revenue"))
    cur = grid.join(revenue, "year_month", "left")
    prev = cur.select((F.col("month_no") + 1).alias("month_no"), F.col("total_revenue").alias("previous_revenue"))
    out = cur.join(prev, "month_no", "left")
    for name, values in (date_filters or {}).items():
        if name not in DATE_SLICERS:
            raise ValueError(f"not a date slicer: {name}")
        values = list(values) if values is not None else []
        if values:
            out = out.where(F.col(name).isin(values))
    change = F.coalesce(F.col("total_revenue"), F.lit(0)) - F.col("previous_revenue")
    return out.select(
        "year_month", "total_revenue", "previous_revenue",
        F.when(F.col("previous_revenue").isNull() | (F.col("previous_revenue") == 0),
               F.lit(0).cast("decimal(20,6)"))
        .otherwise(exact_ratio(change, F.col("previous_revenue"), 20, 6)).alias("revenue_mom_pct"))
