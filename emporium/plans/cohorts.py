"""Customers who come back, by the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.exact import exact_ratio


def customer_cohorts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: persons who bought then,
    their orders, all persons of the first month, and the share that came back.

    A person is a customer_unique_id, whatever customer ids they used; NULL and
    '' are nobody.  Orders of any status count; those without a purchase time
    do not.
    """
    persons = (customers.where(F.col("customer_unique_id") != "")
               .select("customer_id", F.col("customer_unique_id").alias("person")).distinct())
    bought_at = F.col("order_purchase_timestamp")
    bought = (orders.where(bought_at.isNotNull())
              .select("customer_id", "order_id", (F.year(bought_at) * 12 + F.month(bought_at) - 1).alias("month"))
              .join(persons, "customer_id").select("person", "order_id", "month").distinct())
    first = bought.groupBy("person").agg(F.min("month").alias("first"))
    sizes = first.groupBy("first").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = bought.join(first, "person").groupBy("first", "month").agg(
        F.count_distinct("person").alias("customers"), F.count_distinct("order_id").alias("orders"))
    year, month = F.floor(F.col("first") / 12), F.col("first") % 12 + 1
    return active.join(sizes, "first").select(
        F.format_string("%04d-%02d", year, month).alias("cohort_month"),
        (F.col("month") - F.col("first")).cast("int").alias("months_since"), "customers", "orders", "cohort_size",
        exact_ratio(F.col("customers"), F.col("cohort_size"), 20, 6).alias("retention_rate"))
