"""The warehouse as a set of lazily built, named models over one raw layer.

`Warehouse` holds the cleaned raw tables and builds each bronze, silver and
gold model on first use, returning the same DataFrame object afterwards, so a
query that needs several models shares their plans (and Spark reuses the
shared exchanges inside one query).  Nothing is computed until an action.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.keys import compact_ids
from emporium.operators.cleaning import clean_raw, clean_table
from emporium.plans import bronze, gold, silver
from emporium.schemas import CLEANING_RULES, FREE_TEXT, RAW_TABLES
from emporium.session import shared_dir, shuffles_cleaned, stored
from emporium.sources.files import TableStore, raw_path, read_raw

BRONZE_MODELS = ("brz_orders", "brz_customers", "brz_products", "brz_sellers",
                 "brz_order_items", "brz_order_payments", "brz_order_reviews")
SILVER_MODELS = ("slv_orders_enriched", "slv_products_translated")
GOLD_MODELS = ("gld_fact_orders", "gld_dim_customers", "gld_dim_products", "gld_dim_sellers", "gld_dim_date")
RAW_LAYER, GOLD_LAYER = "raw", "gold"
LOOKUP = "product_category_translation"
#: Raw tables that models with checks are built from.
CHECKED_TABLES = ("raw_orders", "raw_order_items", "raw_order_payments", "raw_order_reviews", "raw_customers",
                  "raw_products", "raw_sellers")

#: What each model is built from, directly.  The fact also refers to rows of the
#: four dimensions.
INPUTS = {
    "brz_orders": ("raw_orders",), "brz_customers": ("raw_customers",), "brz_products": ("raw_products",),
    "brz_sellers": ("raw_sellers",), "brz_order_items": ("raw_order_items",),
    "brz_order_payments": ("raw_order_payments",), "brz_order_reviews": ("raw_order_reviews",),
    "slv_orders_enriched": ("brz_orders", "brz_order_items", "brz_order_payments", "brz_order_reviews"),
    "slv_products_translated": ("brz_products", "product_category_translation"),
    "gld_fact_orders": ("brz_order_items", "slv_orders_enriched", "gld_dim_customers", "gld_dim_products",
                        "gld_dim_sellers", "gld_dim_date"),
    "gld_dim_customers": ("brz_customers", "slv_orders_enriched"),
    "gld_dim_products": ("slv_products_translated", "brz_order_items"),
    "gld_dim_sellers": ("brz_sellers", "brz_order_items", "brz_order_reviews"),
}


def lineage(model: str) -> set[str]:
    """`model` and all that it is built from, directly or through others."""
    return {model}.union(*map(lineage, INPUTS.get(model, ())))


class Warehouse:
    """Models over cleaned raw tables `clean` (keyed by raw table name).

    `clean` needs the tables a model reads: the eight raw marketplace tables
    and 'product_category_translation' as the category lookup.
    """

    def __init__(self, spark: SparkSession, clean: dict[str, DataFrame],
                 calendar_start: dt.date = gold.CALENDAR_START, calendar_end: dt.date = gold.CALENDAR_END):
        self.spark = spark
        self.clean = clean
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end
        #: Models that are read from storage, not computed.
        self.stored: tuple[str, ...] = ()

    @classmethod
    def from_raw_files(cls, spark: SparkSession, raw_dir: str, **kw) -> "Warehouse":
        """Read the raw exports in `raw_dir` and clean them on the fly."""
        return cls(spark, LazyCleanTables(spark, raw_dir), **kw)

    @classmethod
    def from_store(cls, store: TableStore, **kw) -> "Warehouse":
        """Gold models as they are stored; all others are built on first use
        from the stored raw layer."""
        wh = cls(store.spark, StoredCleanTables(store), **kw)
        vars(wh).update({name: store.read(GOLD_LAYER, name) for name in GOLD_MODELS})
        wh.stored = GOLD_MODELS
        return wh

    def staged(self, names: tuple[str, ...], folder: str) -> "Warehouse":
        """A warehouse over the same tables in which the models `names`, in
        order of dependence, are computed now and read from `folder`, so that
        the models built on them do not compute them again."""
        wh = type(self)(self.spark, self.clean, self.calendar_start, self.calendar_end)
        vars(wh).update({name: self.model(name) for name in self.stored})
        wh.stored = (*self.stored, *(name for name in names if name not in self.stored))
        for name in names:
            if name not in self.stored:
                vars(wh)[name] = stored(wh.model(name), f"{folder}/{name}")
        return wh

    def checkpointed(self, *names: str) -> "Warehouse":
        """As `staged`, but the rows are checkpoints: Spark deletes them when
        nothing refers to them any more.  For results that are computed later."""
        shared_dir(self.spark)
        wh = type(self)(self.spark, self.clean, self.calendar_start, self.calendar_end)
        vars(wh).update({name: self.model(name) for name in self.stored})
        wh.stored = (*self.stored, *(name for name in names if name not in self.stored))
        for name in names:
            if name not in self.stored:
                vars(wh)[name] = wh.model(name).checkpoint()
        return wh

    def compact(self, *names: str) -> "Warehouse":
        """A warehouse over the same tables in which the models `names` have compact ids."""
        wh = type(self)(self.spark, self.clean, self.calendar_start, self.calendar_end)
        vars(wh).update({name: self.model(name) for name in self.stored})
        vars(wh).update({name: compact_ids(self.model(name)) for name in names})
        wh.stored = tuple(dict.fromkeys((*self.stored, *names)))
        return wh

    def read_once(self, folder: str, parallel_jobs: int = 4) -> "Warehouse":
        """A warehouse over the same tables in which the cleaned tables of the
        checked models are computed now, each in one pass over its raw table,
        and read from `folder`.  Ids are compact, also in the models built on these tables, since most
        of what the models shuffle is ids.  Long review texts, which no check or stored model reads, are NULL."""
        shortened = getattr(self.clean, "shortened", self.clean.__getitem__)
        frames = {t: compact_ids(shortened(t)).withColumns({c: F.lit(None).cast("string") for c in FREE_TEXT.get(t, ())})
                  for t in CHECKED_TABLES}
        with shuffles_cleaned(self.spark), ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
            tables = pool.map(lambda t: stored(frames[t], f"{folder}/{t}"), CHECKED_TABLES)
            clean = dict(zip(CHECKED_TABLES, tables))
        wh = type(self)(self.spark, clean | {LOOKUP: self.clean[LOOKUP]}, self.calendar_start, self.calendar_end)
        vars(wh).update({name: self.model(name) for name in self.stored})
        wh.stored = self.stored
        return wh

    # bronze
    @cached_property
    def brz_orders(self) -> DataFrame:
        return bronze.brz_orders(self.clean["raw_orders"])

    @cached_property
    def brz_customers(self) -> DataFrame:
        return bronze.brz_customers(self.clean["raw_customers"])

    @cached_property
    def brz_products(self) -> DataFrame:
        return bronze.brz_products(self.clean["raw_products"])

    @cached_property
    def brz_sellers(self) -> DataFrame:
        return bronze.brz_sellers(self.clean["raw_sellers"])

    @cached_property
    def brz_order_items(self) -> DataFrame:
        return bronze.brz_order_items(self.clean["raw_order_items"])

    @cached_property
    def brz_order_payments(self) -> DataFrame:
        return bronze.brz_order_payments(self.clean["raw_order_payments"])

    @cached_property
    def brz_order_reviews(self) -> DataFrame:
        return bronze.brz_order_reviews(self.clean["raw_order_reviews"])

    @cached_property
    def category_lookup(self) -> DataFrame:
        return self.clean["product_category_translation"]

    # silver
    @cached_property
    def order_item_rollup(self) -> DataFrame:
        return silver.order_item_rollup(self.brz_order_items)

    @cached_property
    def order_payment_rollup(self) -> DataFrame:
        return silver.order_payment_rollup(self.brz_order_payments)

    @cached_property
    def order_review_rollup(self) -> DataFrame:
        # Only scores are needed, so the texts of reviews stay out of the shuffle.
        digested = getattr(self.clean, "with_digests", self.clean.__getitem__)
        return silver.order_review_rollup(bronze.brz_order_reviews(digested("raw_order_reviews")))

    @cached_property
    def delivery_metrics(self) -> DataFrame:
        return silver.delivery_metrics(self.brz_orders).select(
            "order_id", "delivery_days", "delivery_vs_estimate_days", "is_delivered_on_time")

    @cached_property
    def slv_orders_enriched(self) -> DataFrame:
        return silver.slv_orders_enriched(self.brz_orders, self.brz_order_items, self.brz_order_payments,
                                          self.brz_order_reviews, review_rollup=self.order_review_rollup)

    @cached_property
    def slv_products_translated(self) -> DataFrame:
        return silver.slv_products_translated(self.brz_products, self.category_lookup)

    # gold
    @cached_property
    def gld_fact_orders(self) -> DataFrame:
        return gold.gld_fact_orders(self.brz_order_items, self.slv_orders_enriched)

    @cached_property
    def gld_dim_customers(self) -> DataFrame:
        return gold.gld_dim_customers(self.brz_customers, self.slv_orders_enriched)

    @cached_property
    def gld_dim_products(self) -> DataFrame:
        return gold.gld_dim_products(self.slv_products_translated, self.brz_order_items)

    @cached_property
    def gld_dim_sellers(self) -> DataFrame:
        return gold.gld_dim_sellers(self.brz_sellers, self.brz_order_items, self.order_review_rollup)

    @cached_property
    def gld_dim_date(self) -> DataFrame:
        return gold.gld_dim_date(self.spark, self.calendar_start, self.calendar_end)

    def fact_with_dates(self, fact: DataFrame | None = None) -> DataFrame:
        """Fact rows joined to the calendar on date_key; rows outside drop out."""
        return gold.with_calendar(self.gld_fact_orders if fact is None else fact, self.gld_dim_date)

    def orders_with_dates(self) -> DataFrame:
        """Enriched orders joined to the calendar on their purchase date key;
        orders outside the calendar drop out."""
        from pyspark.sql import functions as F

        from emporium.functions.calendar import date_key
        keyed = self.slv_orders_enriched.withColumn("date_key", date_key(F.col("order_purchase_timestamp")))
        return gold.with_calendar(keyed, self.gld_dim_date)

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)

    def gold_tables(self) -> dict[str, DataFrame]:
        return {name: self.model(name) for name in GOLD_MODELS}


class LazyCleanTables(dict):
    """Cleaned raw tables read from a folder of exports on first access."""

    def __init__(self, spark: SparkSession, raw_dir: str):
        super().__init__()
        self.spark = spark
        self.raw_dir = raw_dir

    def __missing__(self, table: str) -> DataFrame:
        if table not in RAW_TABLES:
            raise KeyError(table)
        df = clean_raw(read_raw(self.spark, raw_path(self.raw_dir, table, self.spark), table), table)
        self[table] = df
        return df

    def with_digests(self, table: str) -> DataFrame:
        """The cleaned table with digests in place of its free text."""
        raw = read_raw(self.spark, raw_path(self.raw_dir, table, self.spark), table)
        return clean_table(raw, CLEANING_RULES[table], digests=FREE_TEXT[table])

    def shortened(self, table: str) -> DataFrame:
        """The cleaned table with compact ids, and digests in place of its free text."""
        raw = read_raw(self.spark, raw_path(self.raw_dir, table, self.spark), table)
        return clean_table(raw, CLEANING_RULES[table], digests=FREE_TEXT.get(table, ()), short_ids=True)


class StoredCleanTables(dict):
    """Cleaned raw tables read from a store on first access."""

    def __init__(self, store: TableStore):
        super().__init__()
        self.store = store

    def __missing__(self, table: str) -> DataFrame:
        self[table] = df = self.store.read(RAW_LAYER, table)
        return df
