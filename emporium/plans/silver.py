"""Silver models: per-order rollups of items, payments and reviews joined onto
the orders, and products with translated categories.

All three rollups group by order_id and the enriched orders join them on
order_id, so the rollup shuffles already partition the data the way the joins
need it.  Each rollup is a single aggregation with map-side partial results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.calendar import elapsed_days
from emporium.functions.exact import exact_avg
from emporium.functions.keys import smallest_id

SUM_MONEY = "decimal(20,2)"


def order_item_rollup(items: DataFrame) -> DataFrame:
    """Per order: item rows, sums of price and freight, their total (NULL if
    either sum is NULL), and the smallest seller and product ids, which may
    come from different items."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("price").cast(SUM_MONEY).alias("total_price"),
        F.sum("freight_value").cast(SUM_MONEY).alias("total_freight"),
        smallest_id(items, "seller_id").alias("primary_seller_id"),
        smallest_id(items, "product_id").alias("primary_product_id"),
    ).select(
        "order_id", "item_count", "total_price", "total_freight",
        (F.col("total_price") + F.col("total_freight")).cast(SUM_MONEY).alias("total_order_value"),
        "primary_seller_id", "primary_product_id")


def largest_payment_first():
    """Ordering under which the first payment of an order is its largest one:
    a NULL value ranks above every number, then larger values, then the
    smaller sequence number, then the smaller type."""
    v = F.col("payment_value")
    return F.struct(v.isNotNull().alias("has_value"), (-v).alias("neg_value"),
                    F.col("payment_sequential").alias("seq"), F.col("payment_type").alias("type"))


def order_payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: total paid, distinct payment types (case-sensitive), most
    instalments, and the type of the largest single payment."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").cast(SUM_MONEY).alias("total_payment_value"),
        F.count_distinct("payment_type").alias("payment_type_count"),
        F.max("payment_installments").alias("max_installments"),
        F.min_by("payment_type", largest_payment_first()).alias("primary_payment_type"),
    )


def order_review_rollup(reviews: DataFrame) -> DataFrame:
    """Per order: exact mean score at two places (NULL without scores) and the
    number of review rows, scored or not."""
    return reviews.groupBy("order_id").agg(
        exact_avg(F.col("review_score"), 3, 2).alias("avg_review_score"),
        F.count(F.lit(1)).alias("review_count"),
    )


def delivery_metrics(orders: DataFrame) -> DataFrame:
    """Per order row: whole days from purchase to delivery, whole days the
    delivery came ahead of the estimate, and whether it came by the estimate
    (false, never NULL, when either time is missing)."""
    delivered = F.col("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    return orders.withColumns({
        "delivery_days": elapsed_days(F.col("order_purchase_timestamp"), delivered),
        "delivery_vs_estimate_days": elapsed_days(delivered, estimate),
        "is_delivered_on_time": F.coalesce(delivered <= estimate, F.lit(False)),
    })


ORDERS_ENRICHED_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
    "delivery_days", "delivery_vs_estimate_days", "is_delivered_on_time", "item_count",
    "total_price", "total_freight", "total_order_value", "primary_seller_id", "primary_product_id",
    "total_payment_value", "payment_type_count", "max_installments", "primary_payment_type",
    "avg_review_score", "review_count",
)


def slv_orders_enriched(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame,
                        review_rollup: DataFrame | None = None) -> DataFrame:
    """Every bronze order with its delivery metrics and its item, payment and
    review rollups; counts and money totals default to 0, the rest stays NULL."""
    rr = review_rollup if review_rollup is not None else order_review_rollup(reviews)
    joined = (delivery_metrics(orders)
              .join(order_item_rollup(items), "order_id", "left")
              .join(order_payment_rollup(payments), "order_id", "left")
              .join(rr, "order_id", "left"))
    zero_money = F.lit(0).cast(SUM_MONEY)
    return joined.withColumns({
        "item_count": F.coalesce("item_count", F.lit(0).cast("long")),
        "total_price": F.coalesce("total_price", zero_money),
        "total_freight": F.coalesce("total_freight", zero_money),
        "total_order_value": F.coalesce("total_order_value", zero_money),
        "total_payment_value": F.coalesce("total_payment_value", zero_money),
        "review_count": F.coalesce("review_count", F.lit(0).cast("long")),
    }).select(*ORDERS_ENRICHED_COLUMNS)


def slv_products_translated(products: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every bronze product with its English category: the lookup's name for
    the exact key, else the original name, else 'unknown'.

    The lookup is left to Spark's size-checked broadcast: it is joined without
    a hint, so Spark broadcasts it when its measured size is under the
    broadcast threshold and shuffles otherwise.
    """
    lk = lookup.select(F.col("product_category_name").alias("_key"),
                       F.col("product_category_name_english").alias("_english"))
    joined = products.join(lk, products["product_category_name"] == lk["_key"], "left")
    return joined.select(
        "product_id",
        F.col("product_category_name").alias("product_category_portuguese"),
        F.coalesce("_english", "product_category_name", F.lit("unknown")).alias("product_category"),
        "product_name_length", "product_description_length", "product_photos_qty",
        "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")
