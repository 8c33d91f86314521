"""Ingest: read each raw export of a manifest, clean it, and replace its
raw-layer table, with a load audit per table.

Read, clean and write form one Spark job per table.  The rows read and the
rows written are counted by observed metrics inside that same job, so the
audit costs no extra pass over the data.
"""

from __future__ import annotations

import logging
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.operators.cleaning import clean_raw
from emporium.sources.files import TableStore, path_exists, read_raw
from emporium.sources.seed import LOOKUP, load_category_lookup

log = logging.getLogger(__name__)

RAW_LAYER = "raw"

AUDIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("rows_in", T.LongType()),
    T.StructField("rows_out", T.LongType()), T.StructField("rows_removed", T.LongType()),
    T.StructField("column_count", T.IntegerType()),
])


def ingest_table(spark: SparkSession, path: str, table: str, store: TableStore) -> tuple:
    """Clean one export into raw.<table>; returns its audit row."""
    obs_in, obs_out = Observation(f"{table}_in"), Observation(f"{table}_out")
    if table == LOOKUP:
        df = load_category_lookup(spark, path).observe(obs_in, F.count(F.lit(1)).alias("n"))
        cleaned = df
    else:
        df = read_raw(spark, path, table).observe(obs_in, F.count(F.lit(1)).alias("n"))
        cleaned = clean_raw(df, table)
    out = cleaned.observe(obs_out, F.count(F.lit(1)).alias("n"))
    store.write(out, RAW_LAYER, table)
    rows_in, rows_out = obs_in.get["n"], obs_out.get["n"]
    return table, rows_in, rows_out, rows_in - rows_out, len(cleaned.columns)


def ingest_raw_layer(spark: SparkSession, manifest: dict[str, str], store: TableStore,
                     parallel_jobs: int = 4) -> DataFrame:
    """Load every file of `manifest` (source path -> table name) into the raw
    layer of `store`, replacing earlier versions.  A missing file is skipped
    with a warning and the others still load.  Returns the audit: table_name,
    rows_in, rows_out, rows_removed, column_count.

    Tables load as independent Spark jobs, up to `parallel_jobs` at a time, so
    small tables do not leave the cluster idle while a large one loads.
    """
    store.ensure_layer(RAW_LAYER)
    present = []
    for path, table in manifest.items():
        if path_exists(spark, path):
            present.append((path, table))
        else:
            log.warning("raw file %s for table %s is missing; skipped", path, table)
    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        audit = list(pool.map(lambda entry: ingest_table(spark, entry[0], entry[1], store), present))
    return spark.createDataFrame(audit, AUDIT_SCHEMA)


def manifest_for(raw_dir: str, tables, locate) -> dict[str, str]:
    """Manifest of `tables` in `raw_dir`, each located by `locate(raw_dir, table)`."""
    return {locate(raw_dir, t): t for t in tables}


def default_manifest(raw_dir: str, spark: SparkSession | None = None) -> dict[str, str]:
    """<raw_dir>/<table>.parquet (or .csv) for each of the nine raw tables."""
    from emporium.schemas import RAW_TABLES
    from emporium.sources.files import raw_path
    return manifest_for(raw_dir, RAW_TABLES, lambda d, t: raw_path(d, t, spark))


def basename(path: str) -> str:
    return os.path.basename(path.rstrip("/"))
