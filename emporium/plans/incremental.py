"""Incremental refresh of the stored gold fact after new raw order files.

Every model behind the fact is keyed by order: cleaning keeps or drops whole
rows, the rollups group by order_id and the fact joins on it.  So the fact
rows of an order depend only on that order's raw rows, and the refresh can
rebuild just the orders that occur in the new files:

1. changed orders: the distinct cleaned order ids of the new files;
2. recomputed rows: the fact built from all raw rows (old and new) of the
   changed orders only, each raw table narrowed by a semi-join first;
3. the stored fact is partitioned by purchase month; only the months that the
   changed orders are in, or were in, are rewritten, with their unchanged rows
   plus the recomputed ones, and no other file is touched.

The rewritten months are checkpointed to the shared folder before the
overwrite, because they are computed from the files being replaced.  Running
the same refresh again rewrites the same months with the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.text import clean_text
from emporium.plans.gold import FACT_COLUMNS
from emporium.plans.warehouse import Warehouse
from emporium.session import shared_dir
from emporium.sources.files import path_exists

MONTH = "purchase_month"
#: Tasks, and so files, that a month is written by.
FILES_PER_MONTH = 8
ORDER_TABLES = ("raw_orders", "raw_order_items", "raw_order_payments", "raw_order_reviews")


def with_month(fact: DataFrame) -> DataFrame:
    """Adds the month of purchase as yyyymm, 0 where the time is unknown."""
    return fact.withColumn(MONTH, F.coalesce(F.floor(F.col("date_key") / 100), F.lit(0)).cast("int"))


def _write_months(fact: DataFrame, path: str, files_per_month: int, replaced: str) -> None:
    part = F.pmod(F.xxhash64("order_id"), F.lit(files_per_month))
    (fact.repartition(F.col(MONTH), part).write.mode("overwrite").option("partitionOverwriteMode", replaced)
     .partitionBy(MONTH).parquet(path))


def store_fact(fact: DataFrame, path: str, files_per_month: int = FILES_PER_MONTH) -> None:
    """Write the whole fact, partitioned by purchase month, replacing the table."""
    _write_months(with_month(fact), path, files_per_month, "static")


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact in its column order, without the month column."""
    return spark.read.parquet(path).select(*FACT_COLUMNS)


def changed_orders(new_raw: dict[str, DataFrame]) -> DataFrame:
    """Distinct cleaned order ids occurring in the new raw files."""
    ids = [df.select(clean_text(F.col("order_id")).alias("order_id")) for t, df in new_raw.items()
           if t in ORDER_TABLES]
    return reduce(lambda a, b: a.unionByName(b), ids).where(F.col("order_id").isNotNull()).distinct()


def narrowed(raw: DataFrame, orders: DataFrame) -> DataFrame:
    """Raw rows whose cleaned order id is among `orders`."""
    keyed = raw.withColumn("_oid", clean_text(F.col("order_id")))
    return keyed.join(orders.withColumnRenamed("order_id", "_oid"), "_oid", "left_semi").drop("_oid")


def refresh_fact(spark: SparkSession, fact_path: str, all_raw: dict[str, DataFrame],
                 new_raw: dict[str, DataFrame], clean, files_per_month: int = FILES_PER_MONTH) -> DataFrame:
    """Merge the orders of `new_raw` into the fact stored at `fact_path`.

    `all_raw` holds the four raw order tables over old and new files together,
    `new_raw` only the new files; `clean(df, table)` is the raw cleaning.
    Returns the stored fact after the merge.  When nothing is stored at
    `fact_path` yet, the whole fact is built from `all_raw` and stored.
    """
    shared_dir(spark)
    if not path_exists(spark, fact_path):
        full = Warehouse(spark, {t: clean(all_raw[t], t) for t in ORDER_TABLES}).gld_fact_orders
        store_fact(full, fact_path, files_per_month)
        return read_fact(spark, fact_path)
    changed = changed_orders(new_raw).checkpoint()
    cleaned = {t: clean(narrowed(all_raw[t], changed), t) for t in ORDER_TABLES}
    recomputed = with_month(Warehouse(spark, cleaned).gld_fact_orders).checkpoint()
    stored = spark.read.parquet(fact_path)
    # One number for each month, so they may come to the driver; the filter on
    # the partition column then reads only those months.
    before = stored.join(changed, "order_id", "left_semi")
    touched = [r[0] for r in before.select(MONTH).union(recomputed.select(MONTH)).distinct().collect()]
    kept = stored.where(F.col(MONTH).isin(touched)).join(changed, "order_id", "left_anti")
    rewritten = kept.unionByName(recomputed).checkpoint()
    left = {r[0] for r in rewritten.select(MONTH).distinct().collect()}
    _write_months(rewritten, fact_path, files_per_month, "dynamic")
    # A dynamic overwrite leaves months alone that have no row any more.
    for month in set(touched) - left:
        rewritten.drop(MONTH).limit(0).write.mode("overwrite").parquet(f"{fact_path}/{MONTH}={month}")
    return read_fact(spark, fact_path)
