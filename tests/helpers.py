"""Builders of small raw tables for tests (all values are made up)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.operators.cleaning import clean_raw
from emporium.plans.warehouse import Warehouse
from emporium.schemas import RAW_SCHEMAS

ORDER_COLS = [f.name for f in RAW_SCHEMAS["raw_orders"].fields]


def raw(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A raw table from dicts; missing columns are NULL."""
    schema = RAW_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def order(oid, status="delivered", bought="2017-03-01 10:00:00", delivered="2017-03-05 10:00:00",
          estimate="2017-03-10 00:00:00", customer="c1", **kw):
    return {"order_id": oid, "customer_id": customer, "order_status": status,
            "order_purchase_timestamp": bought, "order_approved_at": bought,
            "order_delivered_carrier_date": None, "order_delivered_customer_date": delivered,
            "order_estimated_delivery_date": estimate, **kw}


def item(oid, n, product="p1", seller="s1", price="10.00", freight="1.00"):
    return {"order_id": oid, "order_item_id": n, "product_id": product, "seller_id": seller,
            "shipping_limit_date": "2017-03-02 00:00:00", "price": price, "freight_value": freight}


def payment(oid, seq, ptype="credit_card", value="10.00", inst="1"):
    return {"order_id": oid, "payment_sequential": seq, "payment_type": ptype,
            "payment_installments": inst, "payment_value": value}


def review(rid, oid, score="5"):
    return {"review_id": rid, "order_id": oid, "review_score": score,
            "review_creation_date": "2017-03-06", "review_answer_timestamp": "2017-03-07 10:00:00"}


def warehouse(spark, orders=(), items=(), payments=(), reviews=(), customers=(), products=(), sellers=(),
              lookup=()) -> Warehouse:
    tables = {
        "raw_orders": raw(spark, "raw_orders", list(orders)),
        "raw_order_items": raw(spark, "raw_order_items", list(items)),
        "raw_order_payments": raw(spark, "raw_order_payments", list(payments)),
        "raw_order_reviews": raw(spark, "raw_order_reviews", list(reviews)),
        "raw_customers": raw(spark, "raw_customers", list(customers)),
        "raw_products": raw(spark, "raw_products", list(products)),
        "raw_sellers": raw(spark, "raw_sellers", list(sellers)),
        "product_category_translation": raw(spark, "product_category_translation", list(lookup)),
    }
    return Warehouse(spark, {t: clean_raw(df, t) for t, df in tables.items()})


def customer(cid, person, state="SP", zip="01000", city="santos"):
    return {"customer_id": cid, "customer_unique_id": person, "customer_zip_code_prefix": zip,
            "customer_city": city, "customer_state": state}


def seller(sid, state="SP", zip="01000", city="santos"):
    return {"seller_id": sid, "seller_zip_code_prefix": zip, "seller_city": city, "seller_state": state}


def product(pid, category="toys"):
    return {"product_id": pid, "product_category_name": category}
