"""Connected components of a table of links."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """(node, label) for each node of the links (a, b): the smallest node that
    it is linked with, directly or not.

    In each round a node takes the smallest label next to it and then the label
    of that label, so long chains shorten by half.  Labels stay in tables; only
    the number of changes reaches the driver.
    """
    both = scratch.store(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                         .distinct(), f"{name}-links")
    labels = scratch.store(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")),
                           f"{name}-0")
    for step in count(1):
        near = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
                .withColumnRenamed("a", "node"))
        near = labels.join(near, "node").select("node", F.col("label").alias("was"),
                                                F.least("label", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("label").alias("further"))
        new = scratch.store(near.join(jump, "next").select("node", "was", F.least("next", "further").alias("label")),
                            f"{name}-{step}")
        labels = new.select("node", "label")
        if new.where("label <> was").isEmpty():
            return labels
