"""The tables behind each dashboard visual.

Fact-based visuals evaluate measures from fact rows, after the slicers; visuals
of a dimension (customers by state, sellers by tier, the seller table) count
or copy dimension rows and respond only to filters on that dimension, so their
values are lifetime figures.

Each function also computes its visual for many slices at once: `by` names the
columns that tell the slices apart, in the fact and in the dimension, and they come
first in the result.  They hold no NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.exact import exact_avg, ratio_or_zero
from emporium.plans.analyses import delivery_bucket
from emporium.plans.measures import evaluate

SUM_MONEY = "decimal(20,2)"


def _left_match(fact: DataFrame, dim: DataFrame, key: str, attr: str, by: Sequence[str] = ()) -> DataFrame:
    """Fact rows with the dimension attribute of each matching dimension row;
    a row without a match gets NULL."""
    return fact.join(dim.select(*by, key, attr), [*by, key], "left")


def _top(df: DataFrame, value: str, key: str, k: int, by: Sequence[str] = ()) -> DataFrame:
    order = [F.desc_nulls_last(value), F.asc_nulls_last(key)]
    if not by:
        return df.orderBy(*order).limit(k)
    place = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", place).where(F.col("place") <= k).drop("place")


def executive_kpis(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total revenue, total orders, average order value and average review."""
    return evaluate(fact, by).select(*by, "total_revenue", "total_orders", "average_order_value", "average_review_score")


def revenue_trend(fact_with_dates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue per purchase month with fact rows, in order."""
    return (fact_with_dates.groupBy(*by, "year_month")
            .agg(F.sum("price").cast(SUM_MONEY).alias("total_revenue")).orderBy(*by, "year_month"))


def orders_by_status(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct orders per order status (NULL is a group)."""
    return fact.groupBy(*by, "order_status").agg(F.count_distinct("order_id").alias("total_orders"))


def top_categories(fact: DataFrame, products: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Top `k` categories by revenue; unmatched fact rows form the NULL category."""
    g = (_left_match(fact, products, "product_key", "product_category", by)
         .groupBy(*by, "product_category").agg(F.sum("price").cast(SUM_MONEY).alias("total_revenue")))
    return _top(g, "total_revenue", "product_category", k, by)


def category_revenue_vs_volume(fact: DataFrame, products: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue and distinct orders per category."""
    return (_left_match(fact, products, "product_key", "product_category", by)
            .groupBy(*by, "product_category").agg(
                F.sum("price").cast(SUM_MONEY).alias("total_revenue"),
                F.count_distinct("order_id").alias("total_orders")))


def category_details(fact: DataFrame, products: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue, distinct orders and item-weighted mean review per category."""
    return (_left_match(fact, products, "product_key", "product_category", by)
            .groupBy(*by, "product_category").agg(
                F.sum("price").cast(SUM_MONEY).alias("total_revenue"),
                F.count_distinct("order_id").alias("total_orders"),
                exact_avg(F.col("review_score"), 20, 6).alias("average_review_score")))


def _where_in(df: DataFrame, **lists: Iterable | None) -> DataFrame:
    for col, values in lists.items():
        values = list(values) if values is not None else []
        if values:
            df = df.where(F.col(col).isin(values))
    return df


def customers_by_state(customers: DataFrame, segments: Iterable[str] | None = None,
                       by: Sequence[str] = ()) -> DataFrame:
    """Customer dimension rows per state, customers without orders included."""
    return (_where_in(customers, customer_segment=segments)
            .groupBy(*by, "customer_state").agg(F.count(F.lit(1)).alias("customers")))


def customers_by_segment(customers: DataFrame, segments: Iterable[str] | None = None,
                         by: Sequence[str] = ()) -> DataFrame:
    """Customer dimension rows per segment, 'No Orders' included."""
    return (_where_in(customers, customer_segment=segments)
            .groupBy(*by, "customer_segment").agg(F.count(F.lit(1)).alias("customers")))


def order_value_by_state(fact: DataFrame, customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Average order value measure (revenue / distinct orders, freight and
    itemless orders excluded) per customer state."""
    g = (_left_match(fact, customers, "customer_key", "customer_state", by)
         .groupBy(*by, "customer_state").agg(
             F.sum("price").cast(SUM_MONEY).alias("total_revenue"),
             F.count_distinct("order_id").alias("total_orders")))
    return g.withColumn("average_order_value", ratio_or_zero(F.col("total_revenue"), F.col("total_orders")))


def customer_kpis(fact: DataFrame, customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct customers in the fact and the share of them that are repeat or
    loyal in the customer dimension, on a 0-1 scale."""
    keys = fact.where(F.col("customer_key").isNotNull()).select(*by, "customer_key").distinct()
    repeat = (customers.where(F.col("customer_segment").isin("Repeat", "Loyal"))
              .select(*by, "customer_key").distinct().withColumn("repeat", F.lit(True)))
    t = keys.join(repeat, [*by, "customer_key"], "left").groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_customers"), F.count("repeat").alias("repeat_customers"))
    return t.withColumn("repeat_customer_rate",
                        ratio_or_zero(F.col("repeat_customers"), F.col("total_customers")))


def delivery_histogram(fact: DataFrame, width: int = 1, by: Sequence[str] = ()) -> DataFrame:
    """Distinct orders per delivery-day bin of `width` days (bin_start =
    floor(days / width) * width), NULL days left out."""
    if int(width) != width or width <= 0:
        raise ValueError("width must be a positive whole number of days")
    days = F.col("delivery_days")
    bin_start = (F.floor(days / F.lit(int(width))) * F.lit(int(width))).cast("int")
    return (fact.where(days.isNotNull()).groupBy(*by, bin_start.alias("bin_start"))
            .agg(F.count_distinct("order_id").alias("total_orders")).orderBy(*by, "bin_start"))


def delivery_bucket_scores(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean delivery days and mean review per delivery bucket, any status."""
    return (fact.where(F.col("delivery_days").isNotNull())
            .withColumn("delivery_bucket", delivery_bucket(F.col("delivery_days")))
            .groupBy(*by, "delivery_bucket").agg(
                exact_avg(F.col("delivery_days"), 20, 6).alias("average_delivery_days"),
                exact_avg(F.col("review_score"), 20, 6).alias("average_review_score"))
            .orderBy(*by, "delivery_bucket"))


def delivery_kpis(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """On-time rate, mean delivery days, and mean review of late and of
    on-time deliveries; undelivered orders count as late."""
    return evaluate(fact, by).select(*by, "on_time_delivery_rate", "average_delivery_days",
                                 "late_delivery_avg_review", "on_time_delivery_avg_review")


def on_time_vs_late_by_month(fact_with_dates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per purchase month, distinct orders on time and distinct orders not."""
    flag = F.col("is_delivered_on_time")
    per_order = fact_with_dates.groupBy(*by, "year_month", "order_id").agg(
        F.bool_or(flag).alias("any_on_time"), F.bool_or(~flag).alias("any_late"))
    return (per_order.groupBy(*by, "year_month").agg(
        F.count_if(F.col("any_on_time")).alias("on_time_orders"),
        F.count_if(F.col("any_late")).alias("late_orders")).orderBy(*by, "year_month"))


def top_sellers_by_revenue(fact: DataFrame, k: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """Top `k` seller keys by fact revenue (items of existing orders only)."""
    g = fact.groupBy(*by, "seller_key").agg(F.sum("price").cast(SUM_MONEY).alias("total_revenue"))
    return _top(g, "total_revenue", "seller_key", k, by)


def sellers_by_tier(sellers: DataFrame, tiers: Iterable[str] | None = None,
                    states: Iterable[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Seller dimension rows per tier, 'Inactive' included."""
    return (_where_in(sellers, seller_tier=tiers, seller_state=states)
            .groupBy(*by, "seller_tier").agg(F.count(F.lit(1)).alias("sellers")))


def seller_revenue_vs_review(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fact revenue and item-weighted mean review per seller key."""
    return fact.groupBy(*by, "seller_key").agg(
        F.sum("price").cast(SUM_MONEY).alias("total_revenue"),
        exact_avg(F.col("review_score"), 20, 6).alias("average_review_score"))


def seller_scorecard(sellers: DataFrame, tiers: Iterable[str] | None = None,
                     states: Iterable[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """The seller table, copied from the seller dimension (lifetime figures)."""
    return (_where_in(sellers, seller_tier=tiers, seller_state=states)
            .select(*by, "seller_id", "seller_city", "seller_state", "total_orders", "total_revenue",
                    "avg_review_score", "seller_tier"))
