"""Data-quality checks. Each check returns the violating rows; empty means passed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def check_accepted_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (a NULL in the list is ignored, since
    it would otherwise hide every violation)."""
    allowed = [v for v in values if v is not None]
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(allowed))
            .groupBy(column).agg(F.count(F.lit(1)).alias("n")))


def check_range(df: DataFrame, column: str, lo=None, hi=None, inclusive: bool = True) -> DataFrame:
    c = F.col(column)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | ((c < lo) if inclusive else (c <= lo))
    if hi is not None:
        bad = bad | ((c > hi) if inclusive else (c >= hi))
    return df.where(bad)


def check_maintenance_count(maintenance: DataFrame, ceiling: int = 2000) -> DataFrame:
    """One row with the workshop-trip count when it exceeds ``ceiling``."""
    return (maintenance.agg(F.count(F.lit(1)).cast("long").alias("maintenance_count"))
            .where(F.col("maintenance_count") > ceiling))


def ends_before_start() -> Column:
    return F.col("end_date").isNotNull() & (F.col("end_date") < F.col("start_date"))


def broken_rules() -> Column:
    """The exclusion rules that a fact row breaks."""
    return F.array_compact(F.array(
        F.when(F.col("duration_sec") <= 0, F.lit("invalid_duration")),
        F.when(F.col("start_date").isNotNull() & F.col("end_date").isNull(), F.lit("incomplete_trip")),
        F.when(F.col("end_date").isNotNull() & F.col("end_station_id").isNull()
               & F.col("end_station_name").isNull(), F.lit("ghost_end")),
    ))


def check_time_order(fact: DataFrame) -> DataFrame:
    """Fact rentals whose end precedes their start."""
    return fact.where(ends_before_start()).select("rental_id")


def fact_rule_violations(fact: DataFrame) -> DataFrame:
    """One (rental_id, violation) per fact row and broken exclusion rule, in one scan."""
    return fact.select("rental_id", F.explode(broken_rules()).alias("violation"))


def zero_dock_demand_stations(demand: DataFrame) -> DataFrame:
    """Demand rows of zero-dock stations that still show traffic."""
    return demand.where((F.col("docks_count") == 0)
                        & (F.col("departures") + F.col("arrivals") > 0)).select("station_id")
