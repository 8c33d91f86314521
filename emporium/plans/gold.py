"""Gold models: the order-item fact, the customer, product, seller and date
dimensions, and the segment and tier rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.calendar import (date_key, day_name, iso_weekday, month_name,
                                         year_month, year_quarter)
from emporium.functions.exact import exact_avg
from emporium.functions.keys import surrogate_key, text_of

SUM_MONEY = "decimal(20,2)"

# Default calendar bounds, both ends included.
CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2018, 12, 31)


def customer_segment(total_orders: Column) -> Column:
    """0 or NULL orders 'No Orders', 1 'One-Time', 2-3 'Repeat', more 'Loyal'."""
    return (F.when(total_orders.isNull() | (total_orders == 0), "No Orders")
            .when(total_orders == 1, "One-Time")
            .when(total_orders.between(2, 3), "Repeat")
            .otherwise("Loyal"))


def seller_tier(total_revenue: Column) -> Column:
    """0 or NULL revenue 'Inactive'; >= 50000 'Platinum'; >= 10000 'Gold';
    >= 1000 'Silver'; anything else, negatives included, 'Bronze'."""
    return (F.when(total_revenue.isNull() | (total_revenue == 0), "Inactive")
            .when(total_revenue >= 50000, "Platinum")
            .when(total_revenue >= 10000, "Gold")
            .when(total_revenue >= 1000, "Silver")
            .otherwise("Bronze"))


FACT_COLUMNS = (
    "order_item_key", "order_id", "order_item_id", "customer_key", "product_key", "seller_key",
    "date_key", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_customer_date", "order_estimated_delivery_date", "price", "freight_value",
    "total_item_value", "delivery_days", "delivery_vs_estimate_days", "is_delivered_on_time",
    "review_score", "primary_payment_type", "max_installments",
)


def gld_fact_orders(items: DataFrame, orders_enriched: DataFrame) -> DataFrame:
    """One row per (item, enriched order) pair with equal order_id: items of a
    missing order drop out and a repeated order multiplies its items.

    Both sides are large and keyed on order_id, so this is a shuffle join on
    order_id; the enriched orders come out of their rollup joins already
    partitioned that way.
    """
    o = orders_enriched.select(
        "order_id", F.col("customer_id").alias("customer_key"), "order_status",
        "order_purchase_timestamp", "order_approved_at", "order_delivered_customer_date",
        "order_estimated_delivery_date", "delivery_days", "delivery_vs_estimate_days",
        "is_delivered_on_time", F.col("avg_review_score").alias("review_score"),
        "primary_payment_type", "max_installments")
    i = items.select("order_id", "order_item_id", F.col("product_id").alias("product_key"),
                     F.col("seller_id").alias("seller_key"), "price", "freight_value")
    return i.join(o, "order_id", "inner").withColumns({
        "order_item_key": surrogate_key(text_of(items, "order_id"), F.col("order_item_id")),
        "date_key": date_key(F.col("order_purchase_timestamp")),
        "total_item_value": (F.col("price") + F.col("freight_value")).cast("decimal(11,2)"),
    }).select(*FACT_COLUMNS)


def gld_dim_customers(customers: DataFrame, orders_enriched: DataFrame) -> DataFrame:
    """Every bronze customer with order count, lifetime and mean order value,
    first and last purchase, mean of the orders' review means, and segment."""
    per_customer = (orders_enriched.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(
                        F.count_distinct("order_id").alias("total_orders"),
                        F.sum("total_order_value").cast(SUM_MONEY).alias("lifetime_value"),
                        exact_avg(F.col("total_order_value"), 10, 2).alias("avg_order_value"),
                        F.min("order_purchase_timestamp").alias("first_order_date"),
                        F.max("order_purchase_timestamp").alias("last_order_date"),
                        exact_avg(F.col("avg_review_score"), 3, 2).alias("avg_review_score")))
    joined = customers.join(per_customer, "customer_id", "left")
    total_orders = F.coalesce("total_orders", F.lit(0).cast("long"))
    return joined.select(
        F.col("customer_id").alias("customer_key"), "customer_id", "customer_unique_id",
        "customer_city", "customer_state", "customer_zip",
        total_orders.alias("total_orders"),
        F.coalesce("lifetime_value", F.lit(0).cast(SUM_MONEY)).alias("lifetime_value"),
        F.coalesce("avg_order_value", F.lit(0).cast("decimal(10,2)")).alias("avg_order_value"),
        "first_order_date", "last_order_date", "avg_review_score",
        customer_segment(total_orders).alias("customer_segment"))


def gld_dim_products(products_translated: DataFrame, items: DataFrame) -> DataFrame:
    """Every translated product with distinct orders, revenue and mean price
    over all its items, whether or not their order exists."""
    per_product = items.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("times_ordered"),
        F.sum("price").cast(SUM_MONEY).alias("total_revenue"),
        exact_avg(F.col("price"), 10, 2).alias("avg_price"))
    joined = products_translated.join(per_product, "product_id", "left")
    return joined.select(
        F.col("product_id").alias("product_key"), "product_id", "product_category",
        "product_category_portuguese", "product_name_length", "product_description_length",
        "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
        "product_width_cm",
        F.coalesce("times_ordered", F.lit(0).cast("long")).alias("times_ordered"),
        F.coalesce("total_revenue", F.lit(0).cast(SUM_MONEY)).alias("total_revenue"),
        F.coalesce("avg_price", F.lit(0).cast("decimal(10,2)")).alias("avg_price"))


def gld_dim_sellers(sellers: DataFrame, items: DataFrame, review_rollup: DataFrame) -> DataFrame:
    """Every bronze seller with distinct orders, items, revenue, mean price,
    item-weighted mean of the orders' review means, and revenue tier.

    Items carry their order's review mean through a join on order_id, then
    aggregate by seller; a seller holding a large share of the items is
    reduced map-side before the shuffle on seller_id.
    """
    scored = (items.where(F.col("seller_id").isNotNull())
              .join(review_rollup.select("order_id", "avg_review_score"), "order_id", "left"))
    per_seller = scored.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_items_sold"),
        F.sum("price").cast(SUM_MONEY).alias("total_revenue"),
        exact_avg(F.col("price"), 10, 2).alias("avg_item_price"),
        exact_avg(F.col("avg_review_score"), 3, 2).alias("avg_review_score"))
    joined = sellers.join(per_seller, "seller_id", "left")
    revenue = F.coalesce("total_revenue", F.lit(0).cast(SUM_MONEY))
    return joined.select(
        F.col("seller_id").alias("seller_key"), "seller_id", "seller_city", "seller_state", "seller_zip",
        F.coalesce("total_orders", F.lit(0).cast("long")).alias("total_orders"),
        F.coalesce("total_items_sold", F.lit(0).cast("long")).alias("total_items_sold"),
        revenue.alias("total_revenue"),
        F.coalesce("avg_item_price", F.lit(0).cast("decimal(10,2)")).alias("avg_item_price"),
        "avg_review_score",
        seller_tier(revenue).alias("seller_tier"))


def date_spine(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from `start` to `end`, both included, as column order_date."""
    days = (end - start).days + 1
    if days < 0:
        raise ValueError("calendar end precedes its start")
    return spark.range(0, days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("order_date"))


def gld_dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Twelve calendar attributes per day.  The week is the ISO week while the
    year is the calendar year, so 2016-01-01 is year 2016, week 53."""
    d = F.col("order_date")
    return date_spine(spark, start, end).select(
        date_key(d).alias("date_key"), d,
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        month_name(d).alias("month_name"), F.weekofyear(d).alias("week"),
        day_name(d).alias("day_name"), iso_weekday(d).alias("day_of_week"),
        iso_weekday(d).isin(6, 7).alias("is_weekend"),
        year_quarter(d).alias("year_quarter"), year_month(d).alias("year_month"))


def with_calendar(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Inner join of fact rows with calendar rows on date_key; rows outside
    the calendar drop out."""
    return fact.join(dates, "date_key", "inner")
