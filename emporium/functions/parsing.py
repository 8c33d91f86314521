"""Lenient parsing of exported text: bad input becomes NULL instead of failing.

Spark's own casts accept more than the export format allows (``'2018'`` casts
to a timestamp, ``'1d'`` to a double), so each parse is guarded by a pattern
that describes the accepted text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD HH:MM:SS' on a 24-hour clock, or 'YYYY-MM-DD' meaning midnight.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"
# An optionally signed decimal: digits, optionally a point and more digits.
DECIMAL_TEXT = r"^[+-]?[0-9]+([.][0-9]+)?$"
# Digits only.
WHOLE_NUMBER_TEXT = r"^[0-9]+$"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


# The patterns hold no backslash, so they read the same in SQL text under any
# string-escape setting.
def lenient_timestamp_sql(name: str) -> str:
    c = _quoted(name)
    return f"CASE WHEN {c} RLIKE '{TIMESTAMP_TEXT}' THEN try_cast({c} AS TIMESTAMP_NTZ) END"


def lenient_number_sql(name: str) -> str:
    c = _quoted(name)
    return f"CASE WHEN {c} RLIKE '{DECIMAL_TEXT}' THEN try_cast({c} AS DOUBLE) END"


def whole_number_sql(name: str, quoted: bool = False) -> str:
    """SQL of whole_number for column `name` (or for the SQL expression
    `name` when `quoted`)."""
    c = name if quoted else _quoted(name)
    return f"CASE WHEN {c} RLIKE '{WHOLE_NUMBER_TEXT}' THEN try_cast({c} AS BIGINT) END"


def lenient_timestamp(col: Column) -> Column:
    """Parse export time text to timestamp_ntz; text that does not name a real
    date and time (wrong shape, 2017-02-30, 0000-00-00) becomes NULL.

    The cast to timestamp_ntz involves no time zone, so no daylight-saving
    shift can move a value.
    """
    return F.when(col.rlike(TIMESTAMP_TEXT), col.try_cast("timestamp_ntz"))


def lenient_number(col: Column) -> Column:
    """Parse dot-decimal text to double; anything else ('12,50', 'R$ 59.90',
    'abc', '-') becomes NULL."""
    return F.when(col.rlike(DECIMAL_TEXT), col.try_cast("double"))


def whole_number(col: Column) -> Column:
    """Parse digit-only text to a long, so '01037' is 1037; anything else is NULL."""
    return F.when(col.rlike(WHOLE_NUMBER_TEXT), col.try_cast("long"))
