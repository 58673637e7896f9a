"""The rental fact: clean customer rentals with segment, round-trip flag and calendar
attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.config import DEFAULT, Config
from velostar.functions.calendar import date_key, month_start_date, trip_segment
from velostar.operators.joins import checked_broadcast

FACT_COLUMNS = [
    "rental_id", "bike_id", "start_station_id", "end_station_id", "date_id", "start_date",
    "end_date", "start_station_name", "end_station_name", "duration_sec", "duration_min",
    "is_round_trip", "trip_segment", "is_anomalous_duration", "is_missing_end_id",
    "is_unknown_bike", "start_id_was_resolved", "bike_model", "is_weekend",
    "is_uk_bank_holiday", "is_disrupted_period", "disruption_type", "season",
]

CALENDAR_COLUMNS = ["is_weekend", "is_uk_bank_holiday", "is_disrupted_period", "disruption_type", "season"]


def customer_trips(staged: DataFrame) -> DataFrame:
    """Drop invalid, inverted, incomplete, workshop and ghost rentals; a NULL flag drops
    the row too (so a NULL end name removes it). Over-cap, missing-end-id and
    unknown-bike rentals stay."""
    return staged.where(
        ~F.col("is_invalid_duration") & ~F.col("is_end_before_start") & ~F.col("is_incomplete_trip")
        & ~F.col("is_maintenance_trip") & ~F.col("is_ghost_end")
    )


def fact_rentals(staged: DataFrame, dim_date: DataFrame, cfg: Config = DEFAULT,
                 dim_date_rows: int | None = None) -> DataFrame:
    """Customer rentals with date key, round-trip flag, segment and calendar attributes.

    The calendar is broadcast after a size check (``dim_date_rows``, a proven bound on
    its rows, or else a row count), so no rental is shuffled. A date with n calendar
    rows yields n fact rows, as in a plain left join.
    """
    trips = customer_trips(staged).select(
        "rental_id", "bike_id", "start_station_id", "end_station_id",
        date_key(F.col("start_date")).alias("date_id"),
        "start_date", "end_date", "start_station_name", "end_station_name",
        "duration_sec", "duration_min",
        (F.col("start_station_id") == F.col("end_station_id")).alias("is_round_trip"),
        trip_segment(F.col("start_date")).alias("trip_segment"),
        "is_anomalous_duration", "is_missing_end_id", "is_unknown_bike",
        "start_id_was_resolved", "bike_model",
    )
    cal, _ = checked_broadcast(dim_date.select("date_id", *CALENDAR_COLUMNS), cfg=cfg, max_rows=dim_date_rows)
    return trips.join(cal, "date_id", "left").select(*FACT_COLUMNS)


def with_start_month(fact: DataFrame) -> DataFrame:
    """Add the storage partition column ``start_month`` (first day of the UTC month)."""
    return fact.withColumn("start_month", month_start_date(F.col("start_date")))


def monthly_changes(before: DataFrame, after: DataFrame, mark: Column) -> DataFrame:
    """What changed between two versions of the fact, per start month.

    A rental counts once in a month, however often its row repeats. It is changed when its
    distinct rows differ, which ``mark``, a hash of the whole row, tells. Only ids and hashes
    are shuffled; a row that both versions have is one row from then on. Months without a
    change stay, with zeros.
    """
    def rows(fact: DataFrame, is_after: bool) -> DataFrame:
        return fact.select(month_start_date(F.col("start_date")).alias("start_month"), "rental_id", mark.alias("mark"),
                           F.lit(not is_after).alias("was"), F.lit(is_after).alias("is_now"))

    either = [F.bool_or(c).alias(c) for c in ("was", "is_now")]
    versions = rows(before, False).unionByName(rows(after, True)).groupBy("start_month", "rental_id", "mark").agg(*either)
    rentals = versions.groupBy("start_month", "rental_id").agg(*either, F.bool_or(F.col("was") != F.col("is_now")).alias("differs"))
    was, is_now = F.col("was"), F.col("is_now")
    counts = {"rentals_before": was, "rentals_after": is_now, "added": ~was, "withdrawn": ~is_now, "changed": was & is_now & F.col("differs")}
    return rentals.groupBy("start_month").agg(*[F.count_if(c).cast("long").alias(n) for n, c in counts.items()])
