"""Shipping between states: distance, freight, time and punctuality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.exact import exact_ratio, ratio_or_zero
from emporium.plans.silver import delivery_metrics

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Distance between two places on a sphere, by the haversine formula, which
    keeps its precision for near places."""
    square = lambda x: F.pow(F.sin(x / 2), 2)
    lat_a, lng_a, lat_b, lng_b = map(F.radians, (lat_a, lng_a, lat_b, lng_b))
    h = square(lat_b - lat_a) + F.cos(lat_a) * F.cos(lat_b) * square(lng_b - lng_a)
    # Rounding may bring h above 1 for opposite places.
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def _places(geolocation: DataFrame, side: str) -> DataFrame:
    """The place of each zip prefix; coordinates that are on no map are left out.
    NaN and infinity are beyond every bound."""
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    return geolocation.where((F.abs(lat) <= 90) & (F.abs(lng) <= 180)).select(
        F.col("geolocation_zip_code_prefix").alias(f"{side}_zip"), lat.alias(f"{side}_lat"), lng.alias(f"{side}_lng"))


def shipping_lanes(items: DataFrame, orders: DataFrame, sellers: DataFrame, customers: DataFrame,
                   geolocation: DataFrame) -> DataFrame:
    """Per seller state and customer state: orders, items, mean distance of
    seller and customer, mean freight and delivery days, and the share of orders
    that came on time.

    Each item of an existing order counts for every seller and customer row with
    its key; without one the state is NULL.  The means are over items that have
    the value.
    """
    bought = delivery_metrics(orders).select("order_id", "customer_id", "delivery_days", "is_delivered_on_time")
    rows = (items.select("order_id", "seller_id", "freight_value").join(bought, "order_id")
            .join(sellers.select("seller_id", "seller_state", "seller_zip"), "seller_id", "left")
            .join(customers.select("customer_id", "customer_state", "customer_zip"), "customer_id", "left")
            .join(_places(geolocation, "seller"), "seller_zip", "left")
            .join(_places(geolocation, "customer"), "customer_zip", "left")
            .withColumn("km", great_circle_km(*map(F.col, ("seller_lat", "seller_lng", "customer_lat", "customer_lng")))))
    lane = ["seller_state", "customer_state"]
    means = {"km": "km", "freight": "freight_value", "days": "delivery_days"}
    # One row for each order of a lane, so orders are counted without distinct counts.
    per_order = rows.groupBy(*lane, "order_id").agg(
        F.count(F.lit(1)).alias("items"), F.bool_or("is_delivered_on_time").alias("on_time"),
        *[F.sum(c).alias(f"sum_{m}") for m, c in means.items()], *[F.count(c).alias(f"n_{m}") for m, c in means.items()])
    total = per_order.groupBy(*lane).agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("items").alias("total_items_sold"),
        F.count_if("on_time").alias("on_time"),
        *[F.sum(f"{x}_{m}").alias(f"{x}_{m}") for m in means for x in ("sum", "n")])
    return total.select(
        *lane, "total_orders", "total_items_sold",
        F.when(F.col("n_km") > 0, F.col("sum_km") / F.col("n_km")).alias("average_distance_km"),
        exact_ratio(F.col("sum_freight"), F.col("n_freight"), 20, 6).alias("average_freight"),
        exact_ratio(F.col("sum_days"), F.col("n_days"), 20, 6).alias("average_delivery_days"),
        ratio_or_zero(F.col("on_time"), F.col("total_orders")).alias("on_time_delivery_rate"))
