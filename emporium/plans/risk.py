"""How likely new orders are to arrive late, learnt from past deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.plans.silver import delivery_metrics, order_item_rollup
from emporium.session import new_shared_folder, stored, temporary_folder

CUTOFF = dt.datetime(2018, 7, 1)

#: Numbers about an order, scaled to about one, and traits that each get a weight.
NUMBERS = ("promised", "promised_squared", "items", "value", "freight", "handling")
TRAITS = ("seller", "seller_state", "customer_state", "route", "month", "no_estimate")
#: Weights of the model; rare traits may share one.
WEIGHTS = 1 << 14
#: A trait needs about this many deliveries before its own record counts as
#: much as what holds for all.
PRIOR = 50.0


def _features(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Each order row with what is known at its purchase."""
    one_state = lambda rows, who: rows.groupBy(f"{who}_id").agg(F.min(f"{who}_state").alias(f"{who}_state"))
    days = lambda end: F.extract(F.lit("DAY"), end - F.col("order_purchase_timestamp")) + F.extract(
        F.lit("HOUR"), end - F.col("order_purchase_timestamp")) / 24 + F.extract(
        F.lit("MINUTE"), end - F.col("order_purchase_timestamp")) / 1440
    limits = items.groupBy("order_id").agg(F.max("shipping_limit_date").alias("limit"))
    size = lambda c: F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))) / 5
    # Times far from the purchase are errors; they say no more than very long ones.
    near = lambda c, most: F.least(F.greatest(c.cast("double"), F.lit(-float(most))), F.lit(float(most)))
    promised = near(days(F.col("order_estimated_delivery_date")), 90) / 30
    return (orders.join(order_item_rollup(items), "order_id", "left").join(limits, "order_id", "left")
            .withColumnRenamed("primary_seller_id", "seller_id")
            .join(one_state(sellers, "seller"), "seller_id", "left").join(one_state(customers, "customer"), "customer_id", "left")
            .withColumns({
                "promised": promised, "promised_squared": promised * promised, "items": size("item_count"),
                "value": size("total_price"), "freight": size("total_freight"), "handling": near(days(F.col("limit")), 30) / 10,
                "seller": F.col("seller_id"), "route": F.concat_ws(">", "seller_state", "customer_state"),
                "month": F.month("order_purchase_timestamp").cast("string"),
                "no_estimate": F.when(F.col("order_estimated_delivery_date").isNull(), "yes")}))


def late_delivery_risk(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame,
                       cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Per order row bought at or after `cutoff`: whether it was late (NULL if not
    delivered yet), and how likely that was when it was bought.

    A logistic regression is fitted across the cluster on all deliveries of orders
    bought before.  It sees the promised time, the order's size, value and
    freight, the seller's time to hand over, the seller, both states and the
    month; nothing that happens after a purchase.  Weights are held back by a
    fixed prior, so that few deliveries of a seller say little.  Without both
    late and punctual deliveries to learn from, all orders get the share of late
    ones, with one of each added.
    """
    bought, was = F.col("order_purchase_timestamp"), F.col("order_status") == "delivered"
    labelled = was & F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull()
    late = F.when(labelled, ~F.col("is_delivered_on_time"))
    rows = _features(delivery_metrics(orders), items, customers, sellers).select(
        "order_id", bought.alias("bought"), late.alias("was_late"), *NUMBERS, *TRAITS)
    hasher = FeatureHasher(inputCols=[*NUMBERS, *TRAITS], outputCol="features", numFeatures=WEIGHTS)
    start = F.lit(cutoff).cast("timestamp_ntz")
    with temporary_folder(orders.sparkSession, "late-risk") as folder:
        # Counting, fitting and scoring read the features, which take several joins.
        rows = stored(rows, f"{folder}/features")
        past = rows.where((bought_before := F.col("bought") < start) & F.col("was_late").isNotNull())
        n, n_late = past.agg(F.count(F.lit(1)), F.count_if("was_late")).first()
        new = hasher.transform(rows.where(~bought_before))
        if n_late in (0, n):
            chance = F.lit((n_late + 1) / (n + 2))
        else:
            fitted = LogisticRegression(labelCol="label", regParam=PRIOR / n, standardization=False, maxIter=200).fit(
                hasher.transform(past).select("features", F.col("was_late").cast("double").alias("label")))
            # A fitted model refers to the session by its training summary, and a session that
            # has observed a query can't be sent to tasks.  A stored model has no summary.
            fitted.save(f"{folder}/model")
            new = LogisticRegressionModel.load(f"{folder}/model").transform(new)
            chance = F.round(vector_to_array("probability")[1], 6)
        return stored(new.select("order_id", "was_late", chance.alias("late_probability")),
                      new_shared_folder(orders.sparkSession, "late-delivery-risk"))
