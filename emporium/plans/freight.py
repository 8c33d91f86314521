"""What freight an order item should cost, learnt from past items."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.keys import surrogate_key
from emporium.plans.lanes import great_circle_km
from emporium.session import shared_dir

CUTOFF = dt.datetime(2018, 7, 1)

#: What is known of an item at purchase: numbers, scaled to about one, the largest
#: that is believed (in the unit of the source), and traits that each get a weight.
SCALES = {"weight": (1_000.0, 1e5), "volume": (50_000.0, 1e7), "price": (100.0, 1e5), "km": (1_000.0, 2.1e4)}
TRAITS = ("seller_state", "customer_state", "route", "category", "unknown")
#: Weights of the model; rare traits may share one.
WEIGHTS = 1 << 13
#: A trait needs about this many items before its own record counts much.
PRIOR = 20.0


def _features(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, products: DataFrame,
              geolocation: DataFrame) -> DataFrame:
    """Each item of an existing order with what is known at its purchase.  Of
    repeated keys one row is taken, so that no item is repeated."""
    one = lambda rows, key, *values: rows.groupBy(key).agg(F.min(F.struct(*values)).alias("one")).select(key, "one.*")
    places = geolocation.where((F.abs("geolocation_lat") <= 90) & (F.abs("geolocation_lng") <= 180))
    place = lambda side: places.select(F.col("geolocation_zip_code_prefix").alias(f"{side}_zip"),
                                       F.col("geolocation_lat").alias(f"{side}_lat"), F.col("geolocation_lng").alias(f"{side}_lng"))
    measured = products.select(
        "product_id", F.col("product_category_name").alias("category"), F.col("product_weight_g").alias("weight"),
        (F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")).alias("volume"))
    rows = (items.join(orders.select("order_id", "customer_id", "order_purchase_timestamp"), "order_id")
            .join(one(measured, "product_id", "category", "weight", "volume"), "product_id", "left")
            .join(one(sellers, "seller_id", "seller_state", "seller_zip"), "seller_id", "left")
            .join(one(customers, "customer_id", "customer_state", "customer_zip"), "customer_id", "left")
            .join(place("seller"), "seller_zip", "left").join(place("customer"), "customer_zip", "left")
            .withColumn("km", great_circle_km(*map(F.col, ("seller_lat", "seller_lng", "customer_lat", "customer_lng")))))
    number = lambda c, scale, most: F.least(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)), F.lit(most)) / scale
    return rows.select(
        surrogate_key(F.col("order_id"), F.col("order_item_id")).alias("order_item_key"), "freight_value",
        F.col("order_purchase_timestamp").alias("bought"),
        *[number(c, *bounds).alias(c) for c, bounds in SCALES.items()],
        "seller_state", "customer_state", F.concat_ws(">", "seller_state", "customer_state").alias("route"), "category",
        F.concat_ws(",", *[F.when(F.col(c).isNull(), c) for c in SCALES]).alias("unknown"))


def expected_freight(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, products: DataFrame,
                     geolocation: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Per item bought at or after `cutoff`: its freight, and what it should cost.

    A linear model is fitted across the cluster on all items bought before that
    have a freight value.  It sees weight, volume, price, distance, both states and
    the category; nothing that happens after a purchase.  Its Huber loss keeps
    wrong charges from bending it.  What is not known of an item counts as a trait.
    With too little to learn from (no two different freights) all items get the
    same value: the one that was charged, or 0.
    """
    shared_dir(items.sparkSession)
    # Both the fit and the result read the joined rows, so they are stored once.
    rows = _features(items, orders, customers, sellers, products, geolocation).checkpoint()
    start = F.lit(cutoff).cast("timestamp_ntz")
    past = rows.where((F.col("bought") < start) & F.col("freight_value").isNotNull())
    new = rows.where(F.col("bought") >= start)
    n, low, high = past.agg(F.count(F.lit(1)), F.min("freight_value"), F.max("freight_value")).first()
    if low == high:
        return new.select("order_item_key", "freight_value", F.lit(float(max(low or 0, 0))).alias("expected_freight"))
    hasher = FeatureHasher(inputCols=[*SCALES, *TRAITS], outputCol="features", numFeatures=WEIGHTS)
    model = LinearRegression(labelCol="label", loss="huber", regParam=PRIOR / n, standardization=False, maxIter=100).fit(
        hasher.transform(past).select("features", F.col("freight_value").cast("double").alias("label")))
    expected = F.round(F.greatest(F.col("prediction"), F.lit(0.0)), 2)
    return model.transform(hasher.transform(new)).select("order_item_key", "freight_value", expected.alias("expected_freight"))
