"""Approximate aggregates for very large fact tables: mergeable sketches that
Spark combines map-side, so their cost does not grow with group size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 1% keeps each
# estimate within 5% of the exact count with a wide margin.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month(fact_with_dates: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per purchase month: exact fact rows and an estimate of distinct customers."""
    return fact_with_dates.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("total_items_sold"),
        F.approx_count_distinct("customer_key", rsd).cast("double").alias("approx_customers"))


def delivery_days_quantiles_by_state(orders_enriched: DataFrame, customers: DataFrame,
                                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per customer state, delivered orders with delivery days: their number
    and approximate median and 90th percentile of delivery days."""
    rows = (orders_enriched.where((F.col("order_status") == "delivered") & F.col("delivery_days").isNotNull())
            .select("customer_id", "delivery_days")
            .join(customers.select("customer_id", "customer_state"), "customer_id", "left"))
    q = F.percentile_approx("delivery_days", [0.5, 0.9], accuracy)
    return (rows.groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("customer_state", "orders", F.col("_q")[0].cast("int").alias("p50_delivery_days"),
                    F.col("_q")[1].cast("int").alias("p90_delivery_days")))
