"""A stored history of every state that orders pass through.

Exports of the orders arrive one after another, and a later one may hold new rows
for known orders.  `take_in_orders` adds them as new versions.  A row is known by
the digest of its cleaned text, so an export that is taken in again adds nothing.
Versions are numbered through global positions, not by one task for each order:
rows with a blank order id may be very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.cleaning import FILE_ORDER, clean_strings, parse_columns
from emporium.operators.ranking import with_position
from emporium.plans.bronze import brz_orders
from emporium.schemas import CLEANING_RULES, RAW_SCHEMAS
from emporium.sources.files import TableStore

HISTORY_LAYER, HISTORY = "history", "orders"
DIGEST = "row_sha256"


def _states(export: DataFrame) -> DataFrame:
    """The distinct cleaned rows of an export, with digest and first position."""
    text = RAW_SCHEMAS["raw_orders"].fieldNames()
    rows = clean_strings(export).groupBy(*text).agg(F.min(FILE_ORDER).alias(FILE_ORDER))
    keyed = rows.withColumn(DIGEST, F.sha2(F.to_json(F.struct(*text)), 256))
    parsed = parse_columns(keyed, timestamps=CLEANING_RULES["raw_orders"].timestamps)
    values = brz_orders(parsed).columns
    return parsed.where(F.col("order_id").isNotNull()).select(*values, DIGEST, FILE_ORDER)


def take_in_orders(store: TableStore, export: DataFrame) -> DataFrame:
    """Add the orders of `export`, read with its file order, to the history in
    `store`, and return the history.

    Each order's versions count from 1 in the order in which they came; the last one
    is current.  Stored versions keep all their values but `is_current`.  The new
    history replaces the old one in one step, so a stopped run changes nothing.
    """
    new, stored = _states(export), None
    if store.published(HISTORY_LAYER, HISTORY):
        stored = store.read(HISTORY_LAYER, HISTORY)
        new = new.join(stored.select("order_id", DIGEST), ["order_id", DIGEST], "left_anti")
    new, added = with_position(new, [F.col("order_id"), F.col(FILE_ORDER)])
    if stored is not None and not added:
        return read_history(store)
    orders = new.groupBy("order_id").agg(F.min("position").alias("first"), F.max("position").alias("last"))
    before = F.lit(0)
    if stored is not None:
        known = stored.where("is_current").select("order_id", F.col("version").alias("before"))
        orders, before = orders.join(known, "order_id", "left"), F.coalesce("before", F.lit(0))
    versions = new.join(orders, "order_id").withColumns({
        "version": (before + F.col("position") - F.col("first") + 1).cast("int"),
        "is_current": F.col("position") == F.col("last")})
    values = [c for c in new.columns if c not in ("order_id", FILE_ORDER, "position")]
    history = versions.select("order_id", "version", "is_current", *values)
    if stored is not None:
        changed = orders.select("order_id", F.lit(True).alias("changed"))
        history = stored.join(changed, "order_id", "left").withColumn(
            "is_current", F.col("is_current") & F.col("changed").isNull()).select(*history.columns).unionByName(history)
    store.write(history, HISTORY_LAYER, HISTORY)
    return read_history(store)


def read_history(store: TableStore) -> DataFrame:
    """The stored history: one row per order and version."""
    return store.read(HISTORY_LAYER, HISTORY).drop(DIGEST)
