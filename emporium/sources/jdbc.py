"""Copy gold tables into a SQL database and read them back for reporting.

Spark's JDBC writer inserts each partition in batches of `batchsize` rows
over its own connection, so the copy runs in parallel across executors; the
table is replaced as a whole (mode overwrite).  The read-back check compares
the two sides as multisets with exceptAll, a distributed comparison that never
gathers either table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_ROWS = 5000

EXPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("rows_written", T.LongType()),
    T.StructField("rows_read", T.LongType()), T.StructField("matches", T.BooleanType()),
])


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               batch_rows: int = BATCH_ROWS) -> None:
    """Replace database table `table` by `df`, inserting `batch_rows` rows per batch."""
    (df.write.mode("overwrite").option("batchsize", batch_rows)
     .jdbc(url, table, properties=properties or {}))


def read_jdbc(spark: SparkSession, url: str, table: str, schema: T.StructType,
              properties: dict | None = None) -> DataFrame:
    """Read `table` back, cast to `schema` (zone-less timestamps, decimals at
    their scale) so it compares with what was written."""
    df = (spark.read.option("preferTimestampNTZ", True)
          .jdbc(url, table, properties=properties or {}))
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])


def export_gold_jdbc(spark: SparkSession, gold: dict[str, DataFrame], url: str,
                     properties: dict | None = None) -> DataFrame:
    """Write each gold table to the database under its own name, read it
    back, and report rows written, rows read and whether they match."""
    rows = []
    for name, df in gold.items():
        write_jdbc(df, url, name, properties)
        back = read_jdbc(spark, url, name, df.schema, properties)
        written, read = df.count(), back.count()
        same = written == read and df.exceptAll(back).isEmpty() and back.exceptAll(df).isEmpty()
        rows.append((name, written, read, same))
    return spark.createDataFrame(rows, EXPORT_SCHEMA)
