"""Data-quality checks.  Each check returns its violations as rows; an empty
result passes.  The report runs the whole suite as one union of small
aggregates, so every check runs even when others fail, and Spark reuses the
exchanges that the checked models share."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique(df: DataFrame, column: str, model: str) -> DataFrame:
    """Non-NULL values of `column` occurring in two or more rows, with their
    row counts: model, column_name, key_value (as text), occurrences."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("key_value"), "occurrences"))


def null_counts(df: DataFrame, columns: Sequence[str], model: str) -> DataFrame:
    """One row per column: model, column_name, null_rows; one pass over `df`."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    rows = [F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                     F.col(f"_n{i}").alias("null_rows")) for i, c in enumerate(columns)]
    return counts.select(F.inline(F.array(*rows)))


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str], model: str) -> DataFrame:
    """Values outside `values` (case-sensitive; NULL passes) with their counts."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(*values)).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"), "occurrences"))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Non-NULL values of child.column with no parent row: column_name,
    missing_value (as text), fact_rows.  Rows are counted by value before the
    join, so a frequent value is shuffled once for each task."""
    keys = parent.select(F.col(key).alias(column))
    return (child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("fact_rows"))
            .join(keys, column, "left_anti")
            .select(F.lit(column).alias("column_name"), F.col(column).cast("string").alias("missing_value"),
                    "fact_rows"))


def negative_amount() -> Column:
    """A negative price or freight; zero and NULL are none."""
    return (F.col("price") < 0) | (F.col("freight_value") < 0)


def review_out_of_range() -> Column:
    return (F.col("review_score") < 1) | (F.col("review_score") > 5)


def delivered_before_purchase() -> Column:
    """Delivered a whole day or more before the purchase."""
    return (F.col("order_status") == "delivered") & (F.col("delivery_days") < 0)


def failure_counts(df: DataFrame, model: str, key: str | None, conditions: dict[tuple[str, str | None], Column]) -> DataFrame:
    """The failures of several checks of one model in one pass: check_type,
    model, column_name, failures.

    `conditions` maps (check type, column) to what makes a row fail.  With `key`
    come two more: that its values are unique and that none is NULL.  Rows are
    counted by key before the shuffle, so a frequent key costs little.
    """
    counts = [F.count_if(c) for c in conditions.values()]
    if key is None:
        total = df.agg(*[c.alias(f"c{i}") for i, c in enumerate(counts)])
    else:
        by_key = df.groupBy(F.col(key).alias("_key")).agg(
            F.count(F.lit(1)).alias("_rows"), *[c.alias(f"c{i}") for i, c in enumerate(counts)])
        missing = F.col("_key").isNull()
        total = by_key.agg(F.count_if(~missing & (F.col("_rows") > 1)).alias("_repeated"),
                           F.sum(F.when(missing, F.col("_rows"))).alias("_missing"),
                           *[F.sum(f"c{i}").alias(f"c{i}") for i in range(len(counts))])
    found = [(*check, f"c{i}") for i, check in enumerate(conditions)]
    found += [("unique", key, "_repeated"), ("not_null", key, "_missing")] if key else []
    rows = [F.struct(F.lit(kind).alias("check_type"), F.lit(model).alias("model"),
                     F.lit(column).cast("string").alias("column_name"),
                     F.coalesce(F.col(c), F.lit(0)).cast("long").alias("failures")) for kind, column, c in found]
    return total.select(F.inline(F.array(*rows)))


def check_non_negative_amounts(fact: DataFrame) -> DataFrame:
    """Fact rows with a negative price or freight; zero and NULL pass."""
    return (fact.where(negative_amount())
            .select("order_item_key", "order_id", "price", "freight_value"))


def check_review_range(fact: DataFrame) -> DataFrame:
    """Fact rows whose order review mean lies below 1 or above 5."""
    return (fact.where(review_out_of_range())
            .select("order_item_key", "order_id", "review_score"))


def check_delivery_days(fact: DataFrame) -> DataFrame:
    """Delivered fact rows whose delivery came a whole day or more before the purchase."""
    return (fact.where(delivered_before_purchase())
            .select("order_item_key", "order_id", "delivery_days", "order_status"))
