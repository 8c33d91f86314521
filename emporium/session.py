"""Session-level locations: the shared scratch folder and the table root."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, named by spark.checkpoint.dir.

    Checkpoints and intermediate tables go there so that any executor can read
    them after another one is lost.  In local mode, when the setting is absent,
    a fresh temporary folder is created for the session; on a cluster an absent setting
    is an error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
        return sc.getCheckpointDir() or path
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="emporium-scratch-"))
    return sc.getCheckpointDir()


def new_shared_folder(spark: SparkSession, job: str) -> str:
    """The path of a folder in the shared scratch folder that no other run uses."""
    return f"{shared_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """A new shared folder that is deleted in the end."""
    folder = new_shared_folder(spark, job)
    try:
        yield folder
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def shuffles_cleaned(spark: SparkSession) -> Iterator[None]:
    """Deletes the shuffle files of each query that runs meanwhile once it is
    done.  For queries whose rows are stored, so that nothing reads those files again."""
    before = spark.conf.get(CLEAN_SHUFFLES)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)


def stored(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to the new folder `path` and return the stored rows."""
    with shuffles_cleaned(rows.sparkSession):
        rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def table_root(spark: SparkSession) -> str:
    """Root folder for stored tables: the session's spark.sql.warehouse.dir."""
    return spark.conf.get("spark.sql.warehouse.dir")


def build_session(master: str = "local[*]", app: str = "emporium", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for: adaptive execution
    with partition coalescing and skew-join splitting, no UI."""
    b = (SparkSession.builder.master(master).appName(app)
         .config("spark.ui.enabled", "false")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()
