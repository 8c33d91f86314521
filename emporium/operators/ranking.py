"""Global positions in a total order, computed without gathering the rows.

`with_position` numbers every row 1..n by the order `order_by`: Spark range-
partitions and sorts the rows, the sorted partitions are checkpointed to the
shared folder (so their contents and boundaries are fixed), and each row's
position is its partition's offset plus its index inside the partition.  Only
one count per partition reaches the driver; no task ever holds more than its
own range.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.session import shared_dir


def with_position(df: DataFrame, order_by: list[Column], name: str = "position") -> tuple[DataFrame, int]:
    """`df` with a long column `name`, the row's 1-based position under
    `order_by` (a total order, for positions to be unique), and the row count."""
    spark = df.sparkSession
    shared_dir(spark)
    ranged = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).checkpoint(eager=True)
    sizes = dict(ranged.groupBy(F.spark_partition_id().alias("pid")).count().collect())
    n_parts = ranged.rdd.getNumPartitions()
    counts = [sizes.get(p, 0) for p in range(n_parts)]
    offsets = [0, *accumulate(counts)][:-1]
    pid = F.spark_partition_id()
    if offsets:
        offset = F.create_map(*[F.lit(x) for p, off in enumerate(offsets) for x in (p, off)])[pid]
    else:
        offset = F.lit(0)
    index_in_part = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    return ranged.withColumn(name, (offset + index_in_part + 1).cast("long")), sum(counts)
