"""Exact rounding on integer columns.

Durations are kept as integer seconds or integer hundredths of a minute, and every
rounded ratio is computed in integers, so results do not depend on the order in
which a distributed sum adds floating-point values. Rounding is half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _idiv(a: Column, b: Column) -> Column:
    """Floor division of non-negative longs, exact (the quotient stays small)."""
    return F.round((a - a % b) / b).cast("long")


def rounded_ratio(num: Column, den: Column, digits: int = 1) -> Column:
    """``num / den`` rounded to ``digits`` places, halves away from zero, as a double.

    Both inputs are integer columns. NULL when either is NULL or ``den`` is 0.
    """
    scale = 10**digits
    n = num.cast("long")
    d = den.cast("long")
    an, ad = F.abs(n), F.abs(d)
    magnitude = _idiv(an * (2 * scale) + ad, ad * 2)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    value = (magnitude * sign).cast("double") / scale
    return F.when(d.isNull() | n.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(value)


def hundredths_of_minute(seconds: Column) -> Column:
    """Seconds as whole hundredths of a minute (``seconds / 60`` at 2 dp), as a long."""
    s = seconds.cast("long")
    mag = _idiv(F.abs(s) * 200 + 60, F.lit(120))
    return F.when(s.isNull(), F.lit(None).cast("long")).otherwise(
        F.when(s < 0, -mag).otherwise(mag)
    )


def minutes_2dp(seconds: Column) -> Column:
    """``seconds / 60`` rounded to 2 dp, halves away from zero."""
    return hundredths_of_minute(seconds).cast("double") / 100


def hundredths(minutes_2dp_col: Column) -> Column:
    """Recover the exact hundredths from a 2 dp minutes column."""
    return F.round(minutes_2dp_col * 100).cast("long")


def tenths(value_1dp: Column) -> Column:
    """Recover the exact tenths from a 1 dp column."""
    return F.round(value_1dp * 10).cast("long")


def safe_pct(num: Column, den: Column) -> Column:
    """``100 * num / den`` as an unrounded double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double") * 100, den.cast("double"))
