"""Full warehouse rebuild: seed the lookup, publish bronze and silver models
as views, store the five gold tables, and report rows per model."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.functions.keys import text_ids
from emporium.plans.warehouse import BRONZE_MODELS, GOLD_LAYER, GOLD_MODELS, SILVER_MODELS, Warehouse
from emporium.session import temporary_folder
from emporium.sources.files import TableStore

SEED_LAYER = "seed"

REPORT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("layer", T.StringType()),
    T.StructField("materialization", T.StringType()), T.StructField("row_count", T.LongType()),
])


def publish_views(wh: Warehouse) -> list[str]:
    """Register the bronze and silver models as temporary views by name;
    nothing is stored and each read recomputes the model."""
    names = [*BRONZE_MODELS, *SILVER_MODELS]
    for name in names:
        wh.model(name).createOrReplaceTempView(name)
    return names


def store_gold(wh: Warehouse, store: TableStore, parallel_jobs: int = 4) -> dict[str, DataFrame]:
    """Write each gold table, replacing its previous version, as up to
    `parallel_jobs` concurrent Spark jobs; returns the stored tables."""
    store.ensure_layer(GOLD_LAYER)
    frames = [(name, text_ids(wh.model(name))) for name in GOLD_MODELS]
    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        stored = list(pool.map(lambda nf: store.write(nf[1], GOLD_LAYER, nf[0]), frames))
    return dict(zip(GOLD_MODELS, stored))


# Models read by more than one step of the rebuild, in dependency order.
SHARED_MODELS = ("order_review_rollup", "slv_orders_enriched")


def build_warehouse(spark: SparkSession, wh: Warehouse, store: TableStore, parallel_jobs: int = 4) -> DataFrame:
    """Rebuild everything from the raw layer of `wh`.

    Raw tables are cleaned once, and models that feed several gold tables are computed once, into a folder
    of the shared scratch space that is deleted in the end: a lost executor
    takes none of their rows with it.
    """
    seeded = store.write(wh.category_lookup, SEED_LAYER, "product_category_translation")
    wh.clean["product_category_translation"] = seeded
    wh.__dict__.pop("category_lookup", None)
    views = publish_views(wh)
    with temporary_folder(spark, "rebuild") as folder:
        staged = wh.read_once(folder, parallel_jobs).staged(SHARED_MODELS, folder)
        counts = [staged.model(v).agg(F.count(F.lit(1)).alias("n")).select(F.lit(v).alias("model"), "n")
                  for v in views]
        view_counts = dict(_union(counts).collect())
        stored = store_gold(staged, store, parallel_jobs)
    rows = [(v, "bronze" if v.startswith("brz_") else "silver", "view", view_counts[v]) for v in views]
    rows += [(name, "gold", "table", df.count()) for name, df in stored.items()]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
