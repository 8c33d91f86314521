"""Releases gold tables that pass their checks, and holds back the others."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from emporium.functions.keys import text_ids
from emporium.plans.quality_suite import SHARED_MODELS, check_results
from emporium.plans.warehouse import GOLD_LAYER, GOLD_MODELS, Warehouse, lineage
from emporium.session import temporary_folder
from emporium.sources.files import TableStore

RELEASE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType()),
    T.StructField("checks", T.LongType()), T.StructField("failed_checks", T.LongType()),
    T.StructField("released", T.BooleanType()),
])


def release_warehouse(wh: Warehouse, store: TableStore, parallel_jobs: int = 4) -> DataFrame:
    """Build the gold tables beside the published ones, check the new build, and
    publish each table that passes.

    A table's checks are those on itself and on all that it is built from.  When
    one fails, the published version stays as it is.  The new version of a held
    table stays in the store, unpublished, to look into.  All checks run, and
    nothing is published before they have.  Returns per gold table the rows of
    the new build, its checks, how many failed, and whether it was released.
    """
    with temporary_folder(wh.spark, "release") as folder:
        models = wh.read_once(folder, parallel_jobs).staged(SHARED_MODELS, folder)
        frames = [text_ids(models.model(name)) for name in GOLD_MODELS]
        with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
            versions = dict(zip(GOLD_MODELS, pool.map(lambda n, df: store.stage(df, GOLD_LAYER, n), GOLD_MODELS, frames)))
        vars(models).update({n: store.read(GOLD_LAYER, n, version) for n, version in versions.items()})
        results = check_results(models).select("model", "failures").collect()
    rows = []
    for name, version in versions.items():
        own = [r.failures > 0 for r in results if r.model in lineage(name)]
        if not any(own):
            store.publish(GOLD_LAYER, name, version)
        rows.append((name, models.model(name).count(), len(own), sum(own), not any(own)))
    return wh.spark.createDataFrame(rows, RELEASE_SCHEMA)
