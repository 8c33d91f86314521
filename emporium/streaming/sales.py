"""Keep orders and revenue per purchase hour current while files arrive.

Orders and their items come in separate files, in any order and any time apart.
One stream reads both.  Each batch stores its rows, looks up all rows of the orders
it touches, and stores by how much they change each hour; the hours are the sums
of these changes.  So a batch costs what its own orders do, not what all do, and a
batch that is run again after a stop replaces its own rows and changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.exact import money
from emporium.operators.cleaning import clean_strings, parse_columns
from emporium.schemas import CLEANING_RULES, RAW_SCHEMAS
from emporium.sources.files import TableStore

LIVE_LAYER, HOURLY_SALES = "live", "hourly_sales"
#: A row is an order's purchase hour, or an item: its digest and price.
ARRIVALS = "order_id string, purchase_hour timestamp_ntz, item string, price decimal(10,2)"
CHANGES = "purchase_hour timestamp_ntz, orders long, items long, priced long, revenue decimal(20,2)"


def _arriving(spark: SparkSession, folder: str, table: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    reader = reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    rows = clean_strings(reader.parquet(folder)).where(F.col("order_id").isNotNull())
    rows = rows.withColumn("item", F.sha2(F.to_json(F.struct("*")), 256))
    rule = CLEANING_RULES[table]
    return parse_columns(rows, timestamps=rule.timestamps, numbers=rule.numbers)


def _arrivals(spark: SparkSession, orders_dir: str, items_dir: str, max_files: int | None) -> DataFrame:
    bought = F.col("order_purchase_timestamp")
    hour = bought - F.make_dt_interval(mins=F.minute(bought), secs=F.extract(F.lit("SECOND"), bought))
    orders = _arriving(spark, orders_dir, "raw_orders", max_files).where(bought.isNotNull()).select(
        "order_id", hour.alias("purchase_hour"), F.lit(None).cast("string").alias("item"),
        F.lit(None).cast("decimal(10,2)").alias("price"))
    items = _arriving(spark, items_dir, "raw_order_items", max_files).where(F.col("product_id").isNotNull()).select(
        "order_id", F.lit(None).cast("timestamp_ntz").alias("purchase_hour"), "item", money(F.col("price")).alias("price"))
    return orders.unionByName(items)


def hourly_changes(arrivals: DataFrame, batch: int) -> DataFrame:
    """By how much batch number `batch` of `arrivals` changes each hour's sales."""
    touched = arrivals.where(F.col("batch") == batch).select("order_id").distinct()
    rows = arrivals.where(F.col("batch") <= batch).join(touched, "order_id", "left_semi")
    hours = (rows.where(F.col("purchase_hour").isNotNull()).groupBy("order_id", "purchase_hour")
             .agg((F.min("batch") < batch).alias("hour_known")))
    known = F.when(F.col("known"), F.col("price"))
    items = (rows.where(F.col("item").isNotNull()).groupBy("order_id", "item", "price")
             .agg((F.min("batch") < batch).alias("known")).groupBy("order_id").agg(
                 F.count(F.lit(1)).alias("items"), F.count("price").alias("priced"), F.sum("price").alias("revenue"),
                 F.count_if("known").alias("old_items"), F.count(known).alias("old_priced"), F.sum(known).alias("old_revenue")))
    counted = F.col("hour_known") & (F.col("old_items") > 0)
    added = lambda c: F.sum(F.coalesce(F.col(c), F.lit(0)) - F.when(counted, F.coalesce(F.col(f"old_{c}"), F.lit(0))).otherwise(0))
    return hours.join(items, "order_id").groupBy("purchase_hour").agg(
        F.count_if(~counted).alias("orders"), added("items").alias("items"), added("priced").alias("priced"),
        added("revenue").cast("decimal(20,2)").alias("revenue"))


def run_hourly_sales(spark: SparkSession, orders_dir: str, items_dir: str, store: TableStore, progress_dir: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Process every file now in the two folders, and wait until done.

    Progress and the rows seen so far are kept in `progress_dir`, from which a later
    run resumes.  The table is replaced in one step after each batch.
    """
    def add(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        batch.dropDuplicates().write.mode("overwrite").option("compression", "zstd").parquet(f"{progress_dir}/arrivals/batch={number}")
        arrivals = session.read.schema(f"{ARRIVALS}, batch long").parquet(f"{progress_dir}/arrivals")
        # All rows so far are shuffled for each batch, and a digest takes half the bytes when it isn't text.
        arrivals = arrivals.withColumn("item", F.unhex("item"))
        (hourly_changes(arrivals, number).write.mode("overwrite").option("compression", "zstd")
         .parquet(f"{progress_dir}/changes/batch={number}"))
        changes = session.read.schema(f"{CHANGES}, batch long").parquet(f"{progress_dir}/changes")
        store.write(changes.where(F.col("batch") <= number).groupBy("purchase_hour").agg(
            F.sum("orders").alias("total_orders"), F.sum("items").alias("total_items_sold"),
            F.when(F.sum("priced") > 0, F.sum("revenue")).cast("decimal(20,2)").alias("total_revenue")),
            LIVE_LAYER, HOURLY_SALES)

    query = (_arrivals(spark, orders_dir, items_dir, max_files_per_trigger).writeStream.foreachBatch(add)
             .option("checkpointLocation", f"{progress_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def read_hourly_sales(store: TableStore) -> DataFrame:
    """Orders, items and revenue per purchase hour, as last stored."""
    return store.read(LIVE_LAYER, HOURLY_SALES)
