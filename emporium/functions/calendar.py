"""Calendar arithmetic on zone-less timestamps and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from `start` to `end`, truncated toward zero, as int.

    23:00 on the 1st to 01:00 on the 3rd is 1 (datediff would say 2) and 36
    hours backwards is -1.  The difference of two timestamp_ntz values is a
    day-time interval, so no session time zone or daylight-saving rule applies.
    """
    return F.extract(F.lit("DAY"), end - start).cast("int")


def date_key(col: Column) -> Column:
    """yyyymmdd as an int, e.g. 20180131; NULL for a NULL date or time."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def month_name(col: Column) -> Column:
    """English month name space-padded to 9 characters ('May      ')."""
    return F.rpad(F.date_format(col, "MMMM"), 9, " ")


def day_name(col: Column) -> Column:
    """English weekday name space-padded to 9 characters ('Monday   ')."""
    return F.rpad(F.date_format(col, "EEEE"), 9, " ")


def iso_weekday(col: Column) -> Column:
    """Monday = 1 through Sunday = 7."""
    return (F.weekday(col) + 1).cast("int")


def year_month(col: Column) -> Column:
    """'2018-03'."""
    return F.date_format(col, "yyyy-MM")


def year_quarter(col: Column) -> Column:
    """'2018-4' (calendar year, quarter number)."""
    return F.concat(F.year(col).cast("string"), F.lit("-"), F.quarter(col).cast("string"))
