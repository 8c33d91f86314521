import logging
import os

from pyspark.sql import functions as F

from emporium.operators.cleaning import clean_raw
from emporium.plans import incremental
from emporium.plans.build import build_warehouse
from emporium.plans.warehouse import Warehouse
from emporium.schemas import RAW_TABLES
from emporium.sources.files import TableStore, raw_path, read_raw
from emporium.sources.ingest import default_manifest, ingest_raw_layer
from emporium.streaming.orders import read_bronze_orders, run_orders_to_bronze


def _multiset(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_skips_missing_file_and_audits(spark, data_dir, scratch, caplog):
    src = os.path.join(data_dir, "sf0.001")
    manifest = default_manifest(src)
    manifest[os.path.join(scratch, "absent.parquet")] = "raw_sellers_extra"
    store = TableStore(spark, os.path.join(scratch, "wh"))
    with caplog.at_level(logging.WARNING):
        audit = {r.table_name: r for r in ingest_raw_layer(spark, manifest, store).collect()}
    assert set(audit) == set(RAW_TABLES)
    assert any("absent.parquet" in m for m in caplog.messages)
    orders = audit["raw_orders"]
    assert orders.rows_in == spark.read.parquet(raw_path(src, "raw_orders")).count()
    assert orders.rows_out == store.read("raw", "raw_orders").count()
    assert orders.rows_removed == orders.rows_in - orders.rows_out and orders.column_count == 8
    assert audit["product_category_translation"].rows_removed == 0
    again = {r.table_name: tuple(r) for r in ingest_raw_layer(spark, manifest, store).collect()}
    assert again == {k: tuple(v) for k, v in audit.items()}
    assert spark.table("raw.raw_orders").count() == orders.rows_out


def test_build_warehouse_reports_and_is_repeatable(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    store = TableStore(spark, os.path.join(scratch, "wh"))
    report = {r.model: r for r in build_warehouse(spark, Warehouse.from_raw_files(spark, src), store).collect()}
    assert len(report) == 14
    assert report["brz_orders"].materialization == "view" and report["gld_fact_orders"].layer == "gold"
    fact1 = _multiset(store.read("gold", "gld_fact_orders"))
    assert report["gld_fact_orders"].row_count == len(fact1)
    assert spark.table("brz_orders").count() == report["brz_orders"].row_count
    again = {r.model: r.row_count for r in build_warehouse(spark, Warehouse.from_raw_files(spark, src), store).collect()}
    assert again == {k: v.row_count for k, v in report.items()}
    assert _multiset(store.read("gold", "gld_fact_orders")) == fact1


def _write_slices(spark, src_path, out_dirs, n_slices):
    df = spark.read.parquet(src_path).withColumn("_row", F.col("_metadata.row_index"))
    n = df.count()
    for k in range(n_slices):
        lo, hi = k * n // n_slices, (k + 1) * n // n_slices
        df.where((F.col("_row") >= lo) & (F.col("_row") < hi)).drop("_row").coalesce(1) \
            .write.parquet(out_dirs[k])


def test_stream_matches_batch_across_restarts(spark, data_dir, scratch):
    src = raw_path(os.path.join(data_dir, "sf0.001"), "raw_orders")
    staging = [os.path.join(scratch, f"stage{k}") for k in range(3)]
    _write_slices(spark, src, staging, 3)
    # the first slice arrives again later, so duplicates span files
    watched, table, ckpt = (os.path.join(scratch, x) for x in ("in", "table", "ckpt"))
    os.makedirs(watched)
    for k, d in enumerate([staging[0], staging[1], staging[2]]):
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                os.link(os.path.join(d, f), os.path.join(watched, f"{k}-{f}"))
        run_orders_to_bronze(spark, watched, table, ckpt, max_files_per_trigger=1)
    for f in os.listdir(staging[0]):
        if f.endswith(".parquet"):
            os.link(os.path.join(staging[0], f), os.path.join(watched, f"again-{f}"))
    run_orders_to_bronze(spark, watched, table, ckpt)
    run_orders_to_bronze(spark, watched, table, ckpt)
    expected = Warehouse.from_raw_files(spark, os.path.join(data_dir, "sf0.001")).brz_orders
    assert _multiset(read_bronze_orders(spark, table)) == _multiset(expected)


def test_incremental_refresh_matches_full_rebuild(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    old, new = {}, {}
    for t in incremental.ORDER_TABLES:
        dirs = [os.path.join(scratch, "old", t), os.path.join(scratch, "new", t)]
        _write_slices(spark, raw_path(src, t), dirs, 2)
        old[t], new[t] = read_raw(spark, dirs[0], t), read_raw(spark, dirs[1], t)
    path = os.path.join(scratch, "fact")
    incremental.store_fact(Warehouse(spark, {t: clean_raw(df, t) for t, df in old.items()}).gld_fact_orders, path)
    before = {r.order_id for r in spark.read.parquet(path).select("order_id").collect()}
    all_raw = {t: old[t].unionByName(new[t]) for t in incremental.ORDER_TABLES}
    out = incremental.refresh_fact(spark, path, all_raw, new, clean_raw)
    full = Warehouse.from_raw_files(spark, src).gld_fact_orders
    assert _multiset(out) == _multiset(full)
    assert before and _multiset(incremental.refresh_fact(spark, path, all_raw, new, clean_raw)) == \
        _multiset(full)


def test_incremental_refresh_without_stored_fact_builds_it(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    all_raw = {t: read_raw(spark, raw_path(src, t), t) for t in incremental.ORDER_TABLES}
    out = incremental.refresh_fact(spark, os.path.join(scratch, "fact"), all_raw, all_raw, clean_raw)
    assert _multiset(out) == _multiset(Warehouse.from_raw_files(spark, src).gld_fact_orders)


def _files_by_month(path):
    return {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith(incremental.MONTH)}


def test_refresh_rewrites_only_the_months_of_changed_orders(spark, data_dir, scratch):
    src, path = os.path.join(data_dir, "sf0.001"), os.path.join(scratch, "fact")
    raw = {t: read_raw(spark, raw_path(src, t), t) for t in incremental.ORDER_TABLES}
    incremental.store_fact(Warehouse(spark, {t: clean_raw(df, t) for t, df in raw.items()}).gld_fact_orders, path)
    months = {r[0]: r[1] for r in spark.read.parquet(path).groupBy(incremental.MONTH).count().collect() if r[0]}
    smallest = min(months, key=lambda m: (months[m], m))
    # All orders of the smallest month turn out to be bought in January 2018.
    moved = F.trim("order_purchase_timestamp").startswith(f"{smallest // 100}-{smallest % 100:02d}")
    time = F.when(moved, F.lit("2018-01-05 10:00:00")).otherwise(F.col("order_purchase_timestamp"))
    corrected = raw["raw_orders"].withColumn("order_purchase_timestamp", time)
    late = {"raw_orders": raw["raw_orders"].where(moved).withColumn("order_purchase_timestamp",
                                                                    F.lit("2018-01-05 10:00:00"))}
    files = _files_by_month(path)
    out = incremental.refresh_fact(spark, path, raw | {"raw_orders": corrected}, late, clean_raw)
    full = Warehouse(spark, {t: clean_raw(df, t) for t, df in (raw | {"raw_orders": corrected}).items()})
    assert _multiset(out) == _multiset(full.gld_fact_orders)
    assert out.where(F.floor(F.col("date_key") / 100) == smallest).count() == 0
    after = _files_by_month(path)
    changed = {f"{incremental.MONTH}={m}" for m in (smallest, 201801)}
    assert {d for d in files if files[d] != after[d]} == changed


def test_csv_exports_ingest_like_parquet(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    manifest = {}
    for t in RAW_TABLES:
        out = os.path.join(scratch, "csv", f"{t}.csv")
        (spark.read.parquet(raw_path(src, t)).coalesce(1).write
         .options(header=True, escape='"', quoteAll=False, ignoreLeadingWhiteSpace=False,
                  ignoreTrailingWhiteSpace=False)
         .csv(out))
        manifest[out] = t
    store = TableStore(spark, os.path.join(scratch, "wh"))
    audit = {r.table_name: r for r in ingest_raw_layer(spark, manifest, store).collect()}
    wh = Warehouse.from_raw_files(spark, src)
    for t in RAW_TABLES:
        expected = wh.clean[t]
        assert audit[t].rows_in == spark.read.parquet(raw_path(src, t)).count(), t
        assert _multiset(store.read("raw", t)) == _multiset(expected), t
