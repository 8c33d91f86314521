"""Who caused late deliveries: the seller, the carrier, or both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.calendar import elapsed_days


def late_delivery_causes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order row delivered after its estimate and seller of its items: days
    late, days the seller handed over late, and the cause.

    A seller must hand over by the earliest limit of its items in the order.
    Handed over in time, the delay is the carrier's; handed over at least as late as
    the order arrived, it is the seller's; else both took too long.  Without a limit
    or a handover time the cause is unknown.  Orders without items are left out.
    """
    estimate, delivered = F.col("order_estimated_delivery_date"), F.col("order_delivered_customer_date")
    handover, limit = F.col("order_delivered_carrier_date"), F.col("limit")
    late = orders.where((F.col("order_status") == "delivered") & (delivered > estimate))
    sellers = items.groupBy("order_id", "seller_id").agg(F.min("shipping_limit_date").alias("limit"))
    cause = (F.when(limit.isNull() | handover.isNull(), "unknown")
             .when(handover <= limit, "carrier")
             .when(delivered - estimate <= handover - limit, "seller")
             .otherwise("both"))
    return late.join(sellers, "order_id").select(
        "order_id", "seller_id", elapsed_days(estimate, delivered).alias("days_late"),
        elapsed_days(limit, handover).alias("handover_days_late"), cause.alias("cause"))
