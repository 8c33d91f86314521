"""Deterministic surrogate keys, and ids in a form that takes less room."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that stands for a NULL part of a composite key before hashing.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-'; a NULL part is
    replaced by NULL_KEY_PART so that it still occupies its position.
    ('o1', 1) gives md5('o1-1') = d6deb0c4ae1b1259b4e11dd05bf8d397."""
    parts = [F.coalesce(c.cast("string"), F.lit(NULL_KEY_PART)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


#: Bytes of a compact id that was written as 32 hex digits.  All others are longer.
ID_BYTES = 16


def compact_id(text: Column) -> Column:
    """An id as bytes, which are equal where the texts are.

    32 lower-case hex digits become 16 bytes, half as many to shuffle; any other
    text stays as it is behind 17 zeros.  `id_text` gives the text back.
    """
    digits = text.rlike("^[0-9a-f]{32}$") & (F.length(text) == 2 * ID_BYTES)
    return F.when(digits, F.unhex(text)).otherwise(F.concat(F.lit(bytes(ID_BYTES + 1)), text.cast("binary")))


def id_text(compact: Column) -> Column:
    """The text of a compact id."""
    other = F.substring(compact, F.lit(ID_BYTES + 2), F.length(compact)).cast("string")
    return F.when(F.length(compact) == ID_BYTES, F.lower(F.hex(compact))).otherwise(other)


def _is_compact(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, T.BinaryType)


def text_of(df: DataFrame, column: str) -> Column:
    """The id in `column` of `df` as text, whether or not it is compact."""
    return id_text(F.col(column)) if _is_compact(df, column) else F.col(column)


def smallest_id(df: DataFrame, column: str) -> Column:
    """An aggregate: the id in `column` of `df` whose text comes first, compact
    if the ids are."""
    c = F.col(column)
    if not _is_compact(df, column):
        return F.min(c)
    short = F.length(c) == ID_BYTES
    return compact_id(F.least(id_text(F.min(F.when(short, c))), id_text(F.min(F.when(~short, c)))))


def compact_ids(df: DataFrame) -> DataFrame:
    """`df` with its text columns named ..._id or ..._key as compact ids."""
    return df.withColumns({f.name: compact_id(F.col(f.name)) for f in df.schema.fields
                           if isinstance(f.dataType, T.StringType) and f.name.endswith(("_id", "_key"))})


def text_ids(df: DataFrame) -> DataFrame:
    """`df` with its compact ids as text again."""
    return df.withColumns({f.name: id_text(F.col(f.name)) for f in df.schema.fields if isinstance(f.dataType, T.BinaryType)})
