"""Calendar and trip-time column builders (all fields taken in UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trip segments in rule order; the first matching rule wins.
# Days use Sunday = 1 ... Saturday = 7; hour ranges are inclusive.
SEGMENT_RULES = [
    ("nightlife", (6, 7), (0, 4)),
    ("commute_am", (2, 3, 4, 5, 6), (6, 9)),
    ("commute_pm", (2, 3, 4, 5, 6), (16, 19)),
    ("leisure", (1, 7), (9, 18)),
    ("night", (1, 2, 3, 4, 5, 6, 7), (0, 5)),
]
DEFAULT_SEGMENT = "daytime"
SEGMENTS = [name for name, _, _ in SEGMENT_RULES] + [DEFAULT_SEGMENT]

# Meteorological seasons by month number.
SEASON_MONTHS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
}
OTHER_SEASON = "Autumn"
SEASONS = ["Winter", "Spring", "Summer", "Autumn"]

WEEKEND_DAYS = (1, 7)
NIGHTLIFE_DAYS = (6, 7)


def segment_of(day_of_week: Column, hour: Column) -> Column:
    """Segment label for a weekday number (Sunday = 1) and an hour of day."""
    expr = None
    for name, days, (lo, hi) in SEGMENT_RULES:
        cond = day_of_week.isin(*days) & hour.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(DEFAULT_SEGMENT))


def trip_segment(ts: Column) -> Column:
    """Segment of a rental from its start timestamp."""
    return segment_of(F.dayofweek(ts), F.hour(ts))


def season_of(month: Column) -> Column:
    expr = None
    for name, months in SEASON_MONTHS.items():
        cond = month.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(OTHER_SEASON))


def date_key(ts_or_date: Column) -> Column:
    """``yyyymmdd`` as a long."""
    return (
        F.year(ts_or_date).cast("long") * 10000
        + F.month(ts_or_date).cast("long") * 100
        + F.dayofmonth(ts_or_date).cast("long")
    )


def month_start_date(ts: Column) -> Column:
    """First day of the UTC month, as a date."""
    return F.trunc(F.to_date(ts), "month")


def month_start_ts(ts: Column) -> Column:
    """First instant of the UTC month, as a timestamp."""
    return F.date_trunc("month", ts)
