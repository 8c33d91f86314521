"""Text cleaning expressions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell values that mean "missing" in the exported files; a cell equal to one of
# these, before any stripping, becomes NULL.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None")

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, the
# en quad to hair space range, line separator, paragraph separator, narrow
# no-break space, medium mathematical space and ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A maximal run of letters and digits, or a maximal run of anything else.
_WORD_OR_GAP = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"


def _sql_string(text: str) -> str:
    """`text` as a Spark SQL string expression that needs no escape
    processing: the UTF-8 bytes as a hexadecimal binary literal, cast."""
    return f"CAST(X'{text.encode('utf-8').hex().upper()}' AS STRING)"


_TOKENS_SQL = ", ".join("'" + t + "'" for t in MISSING_TOKENS)
_WHITESPACE_SQL = _sql_string(UNICODE_WHITESPACE)


def clean_text_sql(name: str) -> str:
    """SQL of clean_text for column `name`, for building many columns in one
    projection."""
    c = "`" + name.replace("`", "``") + "`"
    return f"btrim(CASE WHEN {c} IN ({_TOKENS_SQL}) THEN NULL ELSE {c} END, {_WHITESPACE_SQL})"


def null_missing(col: Column) -> Column:
    """NULL when the cell is exactly one of MISSING_TOKENS, else the cell."""
    return F.when(col.isin(*MISSING_TOKENS), F.lit(None)).otherwise(col)


def strip(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; a blank cell becomes ''."""
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))


def clean_text(col: Column) -> Column:
    """Missing-value tokens to NULL, then whitespace stripped from both ends."""
    return strip(null_missing(col))


def title_case(col: Column) -> Column:
    """Upper-case the first character of each run of letters and digits and
    lower-case the rest of the run; other characters stay as they are.

    'mogi-guacu' gives 'Mogi-Guacu' and "d'oeste" gives "D'Oeste".  Unlike
    Spark's initcap, a word starts after any character that is not a letter
    or digit, not only after a space.
    """
    runs = F.regexp_extract_all(col, F.lit(_WORD_OR_GAP), 0)
    cased = F.transform(
        runs,
        lambda run: F.when(
            run.rlike(r"^[\p{L}\p{N}]"),
            F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substring(run, 2, 1 << 30))),
        ).otherwise(run),
    )
    return F.when(col.isNull(), F.lit(None)).otherwise(F.array_join(cased, ""))


def without_accents(col: Column) -> Column:
    """Canonically decomposed text without its nonspacing marks: 'não' is 'nao'.

    Spark has no function that decomposes text, so Python does it, in batches.
    """
    # Defined here so that it is sent to the executors whole, without this module.
    @F.pandas_udf(T.StringType())
    def decompose(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFD")

    return F.regexp_replace(decompose(col), r"\p{Mn}", "")
