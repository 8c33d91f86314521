"""Raw file readers and the layered table store."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.operators.cleaning import FILE_ORDER
from emporium.schemas import CLEANING_RULES, RAW_SCHEMAS


def file_format(path: str) -> str:
    """'csv' for .csv and .csv.gz paths, else 'parquet'."""
    p = path.rstrip("/").lower()
    return "csv" if p.endswith(".csv") or p.endswith(".csv.gz") else "parquet"


def read_csv(spark: SparkSession, path: str, *, infer: bool = False, multiline: bool = True) -> DataFrame:
    """Read a headered CSV: quoted fields may hold commas, doubled quotes and,
    with `multiline`, line breaks.  Columns are strings unless `infer`.

    A file read with `multiline` cannot be split, so it becomes one task; turn
    it off for tables without free text.
    """
    return (spark.read.options(header=True, multiLine=multiline, escape='"', quote='"',
                               inferSchema=infer, mode="PERMISSIVE")
            .csv(path))


def conform(df: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select the schema's columns by name, bring each to its declared type
    (numbers written as text in a CSV export), and pass `keep` through."""
    types = dict(df.dtypes)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if types[f.name] != f.dataType.simpleString():
            if isinstance(f.dataType, T.StringType):
                c = c.cast("string")
            else:
                c = F.btrim(c.cast("string")).try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols, *keep)


def read_raw(spark: SparkSession, path: str, table: str, *, with_file_order: bool | None = None) -> DataFrame:
    """Read one raw export (CSV or Parquet) in table `table`'s raw layout.

    With `with_file_order` (default: when the table's cleaning keeps the first
    row per key) a column FILE_ORDER records each row's position in its files:
    file path, then row index (Parquet) or split offset and read order (CSV).
    It is captured at the scan, before any shuffle can reorder rows.
    """
    rule = CLEANING_RULES[table]
    if with_file_order is None:
        with_file_order = bool(rule.keep_first_by)
    if file_format(path) == "csv":
        df = read_csv(spark, path, multiline=rule.text_may_span_lines)
        order = F.struct(F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.file_block_start").alias("block"),
                         F.monotonically_increasing_id().alias("row"))
    else:
        # The raw layout is declared, so Spark need not open file footers to
        # learn the schema before the query runs.
        df = spark.read.schema(RAW_SCHEMAS[table]).parquet(path)
        order = F.struct(F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.row_index").alias("row"))
    if not with_file_order:
        return conform(df, RAW_SCHEMAS[table])
    return conform(df.withColumn(FILE_ORDER, order), RAW_SCHEMAS[table], keep=(FILE_ORDER,))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def raw_path(raw_dir: str, table: str, spark: SparkSession | None = None) -> str:
    """The export of `table` in `raw_dir`: <table>.parquet, else <table>.csv,
    else <table>.csv.gz.  Without `spark` only local folders are searched and
    a remote folder is assumed to hold Parquet."""
    base = raw_dir.rstrip("/")
    for ext in (".parquet", ".csv", ".csv.gz"):
        p = f"{base}/{table}{ext}"
        if (path_exists(spark, p) if spark is not None else os.path.exists(p)):
            return p
    return f"{base}/{table}.parquet"


#: Names the folder of a table's published version.
POINTER = "_current"


class TableStore:
    """Tables stored as Parquet under root/<layer>/<name>, and registered as
    external tables <dataset>_<layer>.<name> in the session catalog (without a
    dataset name, as <layer>.<name>).

    Each write makes a new version in a folder of its own.  Publishing it
    replaces one small file that names the version, in one step: readers see the
    old version or the new one, never a part or none, and a run that is stopped
    before leaves the table as it was.  Older versions stay for those who still
    read them; `older_versions` lists them for a clean-up.
    """

    def __init__(self, spark: SparkSession, root: str, dataset: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.dataset = dataset

    def database(self, layer: str) -> str:
        return f"{self.dataset}_{layer}" if self.dataset else layer

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def ensure_layer(self, layer: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}`")

    def write(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Replace table layer.name by `df` and return the stored table."""
        self.publish(layer, name, self.stage(df, layer, name))
        return self.read(layer, name)

    def stage(self, df: DataFrame, layer: str, name: str) -> str:
        """Store `df` as a version that no reader sees yet, and return its name."""
        version = f"version-{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").parquet(f"{self.path(layer, name)}/{version}")
        return version

    def publish(self, layer: str, name: str, version: str) -> None:
        """Make a stored version the one that readers see."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        fs_classes = jvm.org.apache.hadoop.fs
        pointer = fs_classes.Path(f"{self.path(layer, name)}/{POINTER}")
        new = pointer.suffix(f"-{version}")
        out = pointer.getFileSystem(conf).create(new, True)
        out.write(version.encode())
        out.close()
        # Unlike FileSystem.rename, this replaces an existing file in one step.
        options = self.spark.sparkContext._gateway.new_array(getattr(fs_classes, "Options$Rename"), 1)
        options[0] = getattr(fs_classes, "Options$Rename").OVERWRITE
        fs_classes.FileContext.getFileContext(pointer.getFileSystem(conf).getUri(), conf).rename(new, pointer, options)
        self._register(layer, name, version)

    def _register(self, layer: str, name: str, version: str) -> None:
        self.ensure_layer(layer)
        table, path = f"`{self.database(layer)}`.`{name}`", f"{self.path(layer, name)}/{version}"
        if self.spark.catalog.tableExists(table):
            if self.spark.table(table).schema == self.spark.read.parquet(path).schema:
                location = path.replace("\\", "\\\\").replace("'", "\\'")
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
                return
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.catalog.createTable(table, path=path, source="parquet")

    def published(self, layer: str, name: str) -> str | None:
        """The name of the version that readers see, if there is one."""
        pointer = f"{self.path(layer, name)}/{POINTER}"
        if not path_exists(self.spark, pointer):
            return None
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(pointer)
        stream = path.getFileSystem(conf).open(path)
        try:
            return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def older_versions(self, layer: str, name: str) -> list[str]:
        """Folders of versions that readers no longer see, or do not see yet."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.path(layer, name))
        found = [f.getPath() for f in path.getFileSystem(conf).listStatus(path) if f.isDirectory()]
        return sorted(f.toString() for f in found if f.getName() != self.published(layer, name))

    def read(self, layer: str, name: str, version: str | None = None) -> DataFrame:
        """The published version of a table, or a given one."""
        version = version or self.published(layer, name)
        if version is None:
            raise FileNotFoundError(f"no table {layer}.{name} is stored in {self.root}")
        return self.spark.read.parquet(f"{self.path(layer, name)}/{version}")
