"""Products that sell together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products of one order that are paired in one task; larger orders are spread.
PRODUCTS_TOGETHER = 512


def products_bought_together(items: DataFrame, orders: DataFrame, min_orders: int = 2,
                             together: int = PRODUCTS_TOGETHER) -> DataFrame:
    """Pairs of products that at least `min_orders` orders contain, with the
    orders that contain both and each, and the lift: how many times more orders
    contain both than if products were chosen independently.

    An order counts when it is in `orders` and its id is not ''.  Products in
    fewer than `min_orders` orders can be in no such pair, so they go before
    pairs are made.  The products of a large order are dealt into blocks, and
    each pair of blocks meets under a key of its own, so that no task pairs all
    products of one order.
    """
    contents = (items.where(F.col("order_id") != "").select("order_id", F.col("product_id").alias("product"))
                .join(orders.select("order_id"), "order_id", "left_semi").distinct())
    n = contents.agg(F.count_distinct("order_id").cast("double")).scalar()
    sold = contents.groupBy("product").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
    frequent = contents.join(sold.select("product"), "product", "left_semi")
    blocks = frequent.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / together).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("product"), F.col("blocks")).cast("int")
    dealt = (frequent.join(blocks, "order_id").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("order_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "own", "product"))
    left = dealt.withColumnsRenamed({"product": "product_a", "own": "own_a"})
    right = dealt.withColumnsRenamed({"product": "product_b", "own": "own_b"})
    # Products of one block meet under the block's own key alone.
    once = (F.col("low") == F.col("high")) | (F.col("own_a") != F.col("own_b"))
    pairs = (left.join(right, ["order_id", "low", "high"]).where((F.col("product_a") < F.col("product_b")) & once)
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
             .where(F.col("orders_together") >= min_orders))
    for side in ("a", "b"):
        pairs = pairs.join(sold.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")),
                           f"product_{side}")
    number = lambda name: F.col(name).cast("double")
    lift = number("orders_together") * n / (number("orders_a") * number("orders_b"))
    return pairs.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
