"""What was paid for orders against the value of their items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUM_MONEY = "decimal(20,2)"


def payment_reconciliation(item_rollup: DataFrame, payment_rollup: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order id that has items or payments: their values, what was paid
    above the value, and the first of these that fits: 'unknown_order',
    'no_items', 'no_payment', 'underpaid', 'overpaid', 'matched'.

    The rollups are joined in full, so that payments without items show up.
    Missing and NULL amounts count as 0.
    """
    zero = F.lit(0).cast(SUM_MONEY)
    known = orders.select("order_id").distinct().withColumn("known", F.lit(True))
    items = item_rollup.select("order_id", F.col("total_order_value").alias("value"), F.lit(True).alias("has_items"))
    payments = payment_rollup.select("order_id", F.col("total_payment_value").alias("paid"), F.lit(True).alias("has_payment"))
    both = (items.join(payments, "order_id", "full").join(known, "order_id", "left")
            .withColumns({"order_value": F.coalesce("value", zero), "paid_value": F.coalesce("paid", zero)})
            .withColumn("difference", (F.col("paid_value") - F.col("order_value")).cast(SUM_MONEY)))
    status = (F.when(F.col("known").isNull(), "unknown_order").when(F.col("has_items").isNull(), "no_items")
              .when(F.col("has_payment").isNull(), "no_payment").when(F.col("difference") < 0, "underpaid")
              .when(F.col("difference") > 0, "overpaid").otherwise("matched"))
    return both.select("order_id", "order_value", "paid_value", "difference", status.alias("status"))
