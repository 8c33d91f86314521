"""Intermediate tables in the cluster's shared folder, and row numbers."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.session import shared_dir

ROW = "_corpus_row"
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def keep_rows(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of the numbered `docs` whose number is in column ROW of `rows`."""
    return docs.join(rows.select(ROW), ROW, "left_semi").drop(ROW)


#: Where new Scratch objects are listed, while `listed` is in use.
_lists: list[list["Scratch"]] = []


@contextmanager
def listed(made: list["Scratch"]) -> Iterator[None]:
    """Adds the Scratch objects that are made meanwhile to `made`, so that the
    caller can clear them once the results are stored."""
    _lists.append(made)
    try:
        yield
    finally:
        _lists.pop()


class Scratch:
    """A fresh folder for the intermediate tables of one job.

    A table written here cuts the lineage: when an executor is lost, later
    stages read the stored rows again instead of computing them anew.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{shared_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"
        self._written: set[str] = set()
        if _lists:
            _lists[-1].append(self)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write `df` as table `name` and return the stored rows."""
        path = f"{self.root}/{name}"
        conf = self.spark.conf
        before = conf.get(CLEAN_SHUFFLES)
        # The rows are stored, so nothing reads the shuffle files again; without
        # this the disk would hold those of all steps of a job at once.
        conf.set(CLEAN_SHUFFLES, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            conf.set(CLEAN_SHUFFLES, before)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def number(self, docs: DataFrame, *columns: str) -> DataFrame:
        """`columns` of `docs`, or all, with a number for each row in column ROW.

        Operators join on it instead of a document's own id, so NULL and
        repeated ids need no special care.  The numbers are stored with the
        rows: Spark cuts a table into other parts when executors come or go, so
        numbers made while reading would differ from one read to the next.
        Rows that have numbers keep them and are not stored again.
        """
        if ROW in docs.columns:
            return docs
        rows = docs.select(*dict.fromkeys(columns)) if columns else docs
        return self.store(rows.withColumn(ROW, F.monotonically_increasing_id()), "documents")

    def clear(self) -> None:
        """Delete all tables that this object wrote."""
        self.drop(*list(self._written))

    def drop(self, *names: str) -> None:
        """Delete tables that this object wrote and nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            self._written.remove(name)
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(conf).delete(path, True)
