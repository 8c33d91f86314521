"""Raw table layouts and the cleaning rule of each table.

Raw files arrive as text exports: every column is a string except the few that
the export writes as numbers (item and payment sequence numbers, coordinates).
The cleaning rule says which columns are parsed, and how, once whitespace and
exact duplicates are gone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S),
    ),
    "raw_order_items": _schema(
        ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", S), ("freight_value", S),
    ),
    "raw_order_payments": _schema(
        ("order_id", S), ("payment_sequential", L), ("payment_type", S),
        ("payment_installments", S), ("payment_value", S),
    ),
    "raw_order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", S),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", S), ("review_answer_timestamp", S),
    ),
    "raw_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S),
    ),
    "raw_products": _schema(
        ("product_id", S), ("product_category_name", S),
        ("product_name_lenght", S), ("product_description_lenght", S),
        ("product_photos_qty", S), ("product_weight_g", S), ("product_length_cm", S),
        ("product_height_cm", S), ("product_width_cm", S),
    ),
    "raw_sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S),
    ),
    "raw_geolocation": _schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S),
    ),
    "product_category_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S),
    ),
}

# The seven product measures, with the source's spelling of the two lengths.
PRODUCT_MEASURES = (
    "product_name_lenght", "product_description_lenght", "product_photos_qty",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
)


@dataclass(frozen=True)
class CleaningRule:
    """How one raw table is cleaned after missing tokens and whitespace.

    whole_numbers are read as longs before duplicates are compared; timestamps
    and numbers are parsed after; keep_first_by keeps only the first row in file
    order for each value of the named columns (and then replaces the exact
    duplicate step, which it subsumes); unchanged tables skip all cleaning.
    """

    timestamps: tuple[str, ...] = ()
    numbers: tuple[str, ...] = ()
    whole_numbers: tuple[str, ...] = ()
    keep_first_by: tuple[str, ...] = ()
    unchanged: bool = False
    text_may_span_lines: bool = False


CLEANING_RULES: dict[str, CleaningRule] = {
    "raw_orders": CleaningRule(timestamps=(
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    )),
    "raw_order_items": CleaningRule(timestamps=("shipping_limit_date",),
                                    numbers=("price", "freight_value")),
    "raw_order_payments": CleaningRule(numbers=("payment_installments", "payment_value")),
    "raw_order_reviews": CleaningRule(
        timestamps=("review_creation_date", "review_answer_timestamp"),
        numbers=("review_score",),
        text_may_span_lines=True,
    ),
    "raw_customers": CleaningRule(whole_numbers=("customer_zip_code_prefix",)),
    "raw_products": CleaningRule(numbers=PRODUCT_MEASURES),
    "raw_sellers": CleaningRule(whole_numbers=("seller_zip_code_prefix",)),
    "raw_geolocation": CleaningRule(whole_numbers=("geolocation_zip_code_prefix",),
                                    keep_first_by=("geolocation_zip_code_prefix",)),
    "product_category_translation": CleaningRule(unchanged=True),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# Accepted values of the two enumerated bronze columns.
ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced",
                  "processing", "created", "approved")
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")

# Columns of long free text, by table.
FREE_TEXT = {"raw_order_reviews": ("review_comment_title", "review_comment_message")}
