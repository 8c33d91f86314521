"""Keep the bronze orders table current as raw order files arrive.

The job reads new files of a watched folder with the declared raw schema,
applies the cleaning of raw orders, drops exact duplicates across all files
seen so far (streaming deduplication keeps every distinct row in its state
store), removes rows without an order id, and appends to a Parquet table.
Progress, deduplication state and the sink's commit log live under the
checkpoint location, so a stopped job restarted from it neither loses nor
repeats a row.  For very large states, run it with the RocksDB state store
provider (spark.sql.streaming.stateStore.providerClass).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from emporium.operators.cleaning import clean_strings, parse_columns
from emporium.plans.bronze import brz_orders
from emporium.schemas import CLEANING_RULES, RAW_SCHEMAS


def cleaned_order_stream(spark: SparkSession, source_dir: str, file_format: str = "parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The streaming bronze orders over files arriving in `source_dir`."""
    reader = spark.readStream.format(file_format).schema(RAW_SCHEMAS["raw_orders"])
    if file_format == "csv":
        reader = reader.option("header", True).option("escape", '"')
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(source_dir)
    rule = CLEANING_RULES["raw_orders"]
    deduped = clean_strings(raw).dropDuplicates()
    return brz_orders(parse_columns(deduped, timestamps=rule.timestamps))


def start_orders_to_bronze(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                           file_format: str = "parquet", available_now: bool = True,
                           max_files_per_trigger: int | None = None,
                           processing_time: str | None = None) -> StreamingQuery:
    """Start the stream from `source_dir` into the Parquet table `table_dir`.

    With `available_now` the query processes every file present, in as many
    batches as `max_files_per_trigger` asks, and stops; otherwise it keeps
    running with the given processing-time trigger.
    """
    stream = cleaned_order_stream(spark, source_dir, file_format, max_files_per_trigger)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", table_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_orders_to_bronze(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                         **kw) -> None:
    """Process every file now in `source_dir` and wait until done."""
    q = start_orders_to_bronze(spark, source_dir, table_dir, checkpoint_dir, available_now=True, **kw)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_bronze_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored table as committed by the stream (the sink's log decides
    which files belong to it)."""
    return spark.read.parquet(table_dir)
