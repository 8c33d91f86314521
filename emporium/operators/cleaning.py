"""Cleaning of raw tables.

Every table goes through the same steps, in this order:

1. a string cell equal to a missing-value token becomes NULL;
2. leading and trailing Unicode whitespace is stripped from every string
   (a blank cell becomes '');
3. rows equal in all columns, NULLs equal, are kept once;
4. the table's own columns are parsed leniently; bad input becomes NULL.

Columns the export writes as whole numbers (zip-code prefixes) are read as
numbers before step 3, so '01037' and '1037' are the same value.  Step 3 is a
shuffle on all columns; Spark combines copies map-side first, so a row that is
repeated very many times does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.functions.keys import compact_ids
from emporium.functions.parsing import lenient_number_sql, lenient_timestamp_sql, whole_number_sql
from emporium.functions.text import clean_text_sql
from emporium.schemas import CLEANING_RULES, CleaningRule

# Name of the column that carries a row's position in its source files.
FILE_ORDER = "_file_order"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def clean_strings(df: DataFrame, whole_numbers=()) -> DataFrame:
    """Steps 1 and 2 on every string column, other columns passing through;
    `whole_numbers` are then read as numbers.  One projection."""
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            e = clean_text_sql(f.name)
            if f.name in whole_numbers:
                e = whole_number_sql(f"({e})", quoted=True)
        else:
            e = _quoted(f.name)
        exprs.append(f"{e} AS {_quoted(f.name)}")
    return df.selectExpr(*exprs)


def parse_columns(df: DataFrame, *, timestamps=(), numbers=(), whole_numbers=()) -> DataFrame:
    """Replace the named text columns by their leniently parsed values."""
    parsed = {}
    for c in timestamps:
        parsed[c] = F.expr(lenient_timestamp_sql(c))
    for c in numbers:
        parsed[c] = F.expr(lenient_number_sql(c))
    for c in whole_numbers:
        parsed[c] = F.expr(whole_number_sql(c))
    return df.withColumns(parsed) if parsed else df


def keep_first(df: DataFrame, keys: list[str], order: str = FILE_ORDER) -> DataFrame:
    """Keep, for each value of `keys` (NULL counting as one value), the row
    with the smallest `order`; the `order` column is dropped.

    One aggregation with min_by: Spark reduces each key map-side before the
    shuffle, so a key with very many rows still costs one row per task.
    """
    payload = [c for c in df.columns if c != order]
    first = F.min_by(F.struct(*[F.col(c) for c in payload]), F.col(order)).alias("_first")
    return df.groupBy(*keys).agg(first).select("_first.*")


def clean_table(df: DataFrame, rule: CleaningRule, digests: tuple[str, ...] = (), short_ids: bool = False) -> DataFrame:
    """Apply the four cleaning steps under `rule`.

    The cleaned strings in the columns `digests` are replaced by their SHA-256
    before copies are removed, which keeps the same rows (NULL stays NULL and
    differs from '') and moves less data.  So do compact ids, with `short_ids`.
    """
    if rule.unchanged:
        return df
    out = clean_strings(df, whole_numbers=rule.whole_numbers)
    out = out.withColumns({c: F.unhex(F.sha2(F.col(c).cast("binary"), 256)) for c in digests}) if digests else out
    out = compact_ids(out) if short_ids else out
    if rule.keep_first_by:
        if FILE_ORDER not in out.columns:
            raise ValueError(f"keeping the first row needs the {FILE_ORDER} column")
        out = keep_first(out, list(rule.keep_first_by))
    else:
        out = out.dropDuplicates()
    return parse_columns(out, timestamps=rule.timestamps, numbers=rule.numbers)


def clean_raw(df: DataFrame, table: str) -> DataFrame:
    """Clean raw table `table` by its rule in CLEANING_RULES."""
    return clean_table(df, CLEANING_RULES[table])
