"""Exact means and ratios, rounded once, half away from zero.

Spark's decimal division rounds its quotient to a fixed scale, and a later cast
to the report scale rounds a second time, which can move a value across a
rounding boundary (100.00 / 20001 must give 0.00).  These helpers compute the
rounded quotient with integer arithmetic on decimal(38, 0) values instead: the
numerator is scaled to an integer, divided with a remainder, and the remainder
decides the last digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest number of decimal places a ratio may carry; numerators may have at
# most this many decimal places too.
MAX_SCALE = 6

_INT = "decimal(38,0)"


def _as_int_scaled(num: Column) -> Column:
    """num * 10**MAX_SCALE as decimal(38,0); exact for inputs with at most
    MAX_SCALE decimal places."""
    return (num.cast(f"decimal(38,{MAX_SCALE})") * F.lit(10**MAX_SCALE)).cast(_INT)


def exact_ratio(num: Column, den: Column, precision: int, scale: int) -> Column:
    """num / den rounded half away from zero to `scale` places, as
    decimal(precision, scale).

    `num` and `den` are integral or decimal columns with at most MAX_SCALE
    decimal places.  NULL when either is NULL or `den` is 0.
    """
    if not 0 <= scale <= MAX_SCALE:
        raise ValueError(f"scale must lie in 0..{MAX_SCALE}")
    n = (_as_int_scaled(num) * F.lit(10**scale)).cast(_INT)
    d = _as_int_scaled(den)
    d = F.when(d != 0, d)
    rem = (n % d).cast(_INT)
    truncated = ((n - rem) / d).cast(_INT)
    away = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    step = F.when(F.abs(rem) * 2 >= F.abs(d), away).otherwise(F.lit(0))
    unscaled = (truncated + step).cast(_INT)
    return (unscaled / F.lit(10**scale)).cast(f"decimal({precision},{scale})")


def exact_avg(col: Column, precision: int, scale: int) -> Column:
    """Mean of the non-NULL values of `col`, exact, rounded half away from zero;
    NULL when there are none.  An aggregate expression."""
    return exact_ratio(F.sum(col), F.count(col), precision, scale)


def exact_diff_of_means(sum_a: Column, n_a: Column, sum_b: Column, n_b: Column,
                        precision: int, scale: int) -> Column:
    """sum_a/n_a - sum_b/n_b, exact, rounded once; NULL if a count is 0."""
    a = sum_a.cast(f"decimal(38,{MAX_SCALE})")
    b = sum_b.cast(f"decimal(38,{MAX_SCALE})")
    # Two row counts can multiply beyond 64 bits.
    n_a, n_b = n_a.cast("decimal(20,0)"), n_b.cast("decimal(20,0)")
    return exact_ratio(a * n_b - b * n_a, n_a * n_b, precision, scale)


def money(col: Column, precision: int = 10) -> Column:
    """Cast to decimal(precision, 2), rounding half away from zero.  A value too
    large for the type fails the job rather than turning into NULL."""
    rounded = col.cast("decimal(38,2)")
    return F.when(
        F.abs(rounded) >= F.lit(10 ** (precision - 2)),
        F.raise_error(F.concat(F.lit(f"amount does not fit decimal({precision},2): "), col.cast("string"))),
    ).otherwise(rounded).cast(f"decimal({precision},2)")


def percent(part: Column, whole: Column, precision: int = 5, scale: int = 2) -> Column:
    """100 * part / whole, exact, rounded once; NULL when whole is 0."""
    return exact_ratio(part * F.lit(100), whole, precision, scale)


def ratio_or_zero(num: Column, den: Column, precision: int = 20, scale: int = 6) -> Column:
    """num / den rounded as exact_ratio, but 0 when den is 0 or NULL."""
    zero = F.lit(0).cast(f"decimal({precision},{scale})")
    return F.when(den.isNull() | (den == 0), zero).otherwise(exact_ratio(num, den, precision, scale))
