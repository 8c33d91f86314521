"""Bronze models: typed copies of the cleaned raw tables, rows without their
required keys removed.  Each is a projection and a filter, so Spark pushes the
key filters and the column pruning down to the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.exact import money
from emporium.functions.text import title_case


def brz_orders(clean_orders: DataFrame) -> DataFrame:
    """Orders with an order id; rows sharing an id all stay."""
    return clean_orders.where(F.col("order_id").isNotNull()).select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date")


def brz_customers(clean_customers: DataFrame) -> DataFrame:
    """Customers with an id; zip renamed, city title-cased, state upper-cased."""
    return clean_customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "customer_unique_id",
        F.col("customer_zip_code_prefix").alias("customer_zip"),
        title_case(F.col("customer_city")).alias("customer_city"),
        F.upper("customer_state").alias("customer_state"))


def brz_products(clean_products: DataFrame) -> DataFrame:
    """Products with an id; the two misspelt length columns renamed."""
    return clean_products.where(F.col("product_id").isNotNull()).select(
        "product_id", "product_category_name",
        F.col("product_name_lenght").alias("product_name_length"),
        F.col("product_description_lenght").alias("product_description_length"),
        "product_photos_qty", "product_weight_g", "product_length_cm",
        "product_height_cm", "product_width_cm")


def brz_sellers(clean_sellers: DataFrame) -> DataFrame:
    """Sellers with an id; zip renamed, city title-cased, state upper-cased."""
    return clean_sellers.where(F.col("seller_id").isNotNull()).select(
        "seller_id",
        F.col("seller_zip_code_prefix").alias("seller_zip"),
        title_case(F.col("seller_city")).alias("seller_city"),
        F.upper("seller_state").alias("seller_state"))


def brz_order_items(clean_items: DataFrame) -> DataFrame:
    """Items with order and product ids (a NULL seller stays); money as
    decimal(10,2), and an amount that does not fit fails the job."""
    return clean_items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
        money(F.col("price")).alias("price"),
        money(F.col("freight_value")).alias("freight_value"))


def brz_order_payments(clean_payments: DataFrame) -> DataFrame:
    """Payments with an order id; instalments as int (a half rounds to the
    even neighbour) and value as decimal(10,2)."""
    return clean_payments.where(F.col("order_id").isNotNull()).select(
        "order_id", "payment_sequential", "payment_type",
        F.bround("payment_installments", 0).cast("int").alias("payment_installments"),
        money(F.col("payment_value")).alias("payment_value"))


def brz_order_reviews(clean_reviews: DataFrame) -> DataFrame:
    """Reviews with review and order ids; score as int (a half rounds to the
    even neighbour), out-of-range scores kept."""
    return clean_reviews.where(F.col("review_id").isNotNull() & F.col("order_id").isNotNull()).select(
        "review_id", "order_id",
        F.bround("review_score", 0).cast("int").alias("review_score"),
        "review_comment_title", "review_comment_message",
        "review_creation_date", "review_answer_timestamp")
