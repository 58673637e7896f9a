"""Station capacity and stock over time, from repeated snapshots of all stations.

A station's snapshots are worked on day by day, and a row for each day carries its last
values and its number of snapshots to the next. So a long history is never one task's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostar.config import DEFAULT, Config
from velostar.functions.calendar import WEEKEND_DAYS
from velostar.functions.rows import stacked
from velostar.operators.joins import checked_broadcast
from velostar.operators.occupancy import HOUR
from velostar.session import materialize


def distinct_snapshots(snapshots: DataFrame, *columns: str) -> DataFrame:
    """The chosen columns of every snapshot, repeated copies once; only these are shuffled."""
    return snapshots.select("station_id", "snapshot_at", *columns).distinct()


def filled_forward(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Replace nulls of ``columns`` by the station's last value before; leading nulls stay.

    ``rows`` is read twice and should be a stored table.
    """
    days = rows.withColumn("_day", F.to_date("snapshot_at"))
    last = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("snapshot_at"))).alias(f"_{c}") for c in columns]
    earlier = Window.partitionBy("station_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.groupBy("station_id", "_day").agg(*last).select(
        "station_id", "_day", *[F.last(f"_{c}", True).over(earlier).alias(f"_{c}") for c in columns])
    within = Window.partitionBy("station_id", "_day").orderBy("snapshot_at")
    filled = days.select(*[F.last(c, True).over(within).alias(c) if c in columns else F.col(c) for c in days.columns])
    return filled.join(carried, ["station_id", "_day"]).select(
        *[F.coalesce(c, f"_{c}").alias(c) if c in columns else F.col(c) for c in rows.columns])


def runs(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Longest runs of consecutive rows with equal values (null equals null).

    Returns ``keys``, ``from_at``, ``to_at`` (the time of the first row after the run, null if
    there is none), ``values`` and ``snapshots``, the rows in the run. Times are in
    ``snapshot_at`` and unique within a key. ``rows`` is read once and stored.
    """
    day = Window.partitionBy(*keys, "_day").orderBy("snapshot_at")
    value = F.struct(*values)
    placed = materialize(rows.withColumn("_day", F.to_date("snapshot_at")).select(
        *keys, "_day", "snapshot_at", *values, F.row_number().over(day).alias("_place"), F.lag(value).over(day).alias("_before"),
        F.lead("snapshot_at").over(day).isNull().alias("_ends_day")), "placed-snapshots")
    days = Window.partitionBy(*keys).orderBy("_day")
    carried = placed.where("_ends_day").select(
        *keys, "_day", F.lag(value).over(days).alias("_day_before"),
        (F.sum("_place").over(days) - F.col("_place")).alias("_earlier"),
        F.sum("_place").over(Window.partitionBy(*keys)).alias("_all"))
    before = F.coalesce("_before", "_day_before")
    same = before.isNotNull()
    for v in values:
        same &= F.col(v).eqNullSafe(before[v])
    following = Window.partitionBy(*keys).orderBy("snapshot_at")
    # Only days on which a value changes, or that open a key's history, leave a row here.
    begins = placed.join(carried, [*keys, "_day"]).where(~same).select(
        *keys, "snapshot_at", *values, "_all", (F.col("_earlier") + F.col("_place")).alias("_at"))
    return begins.select(*keys, F.col("snapshot_at").alias("from_at"), F.lead("snapshot_at").over(following).alias("to_at"), *values,
                         (F.coalesce(F.lead("_at").over(following), F.col("_all") + 1) - F.col("_at")).cast("long").alias("snapshots"))


def station_history(snapshots: DataFrame) -> DataFrame:
    """Periods in which a station's docks and installed status stayed the same.

    A value that was not reported is the last one before it. Missing polls don't end a period.
    """
    rows = materialize(distinct_snapshots(snapshots, "docks_count", "installed"), "station-snapshots")
    periods = runs(filled_forward(rows, ["docks_count", "installed"]), ["station_id"], ["docks_count", "installed"])
    return periods.select("station_id", F.col("from_at").alias("valid_from"), F.col("to_at").alias("valid_to"), "docks_count", "installed",
                          (F.col("docks_count") == 0).alias("has_capacity_error"), "snapshots")


def without_capacity_errors(snapshots: DataFrame) -> DataFrame:
    """Snapshots but those that report no docks at all; unknown docks stay."""
    return snapshots.where(F.col("docks_count").isNull() | (F.col("docks_count") != 0))


def outage_counts(snapshots: DataFrame) -> DataFrame:
    """(station_id, kind, snapshot_at, is_out): was there no bike (``empty``), or no free dock (``full``)?"""
    rows = distinct_snapshots(without_capacity_errors(snapshots), "bikes_count", "nbEmptyDocks")
    return rows.select("station_id", "snapshot_at", stacked(
        ["kind", "count"], ("empty", F.col("bikes_count")), ("full", F.col("nbEmptyDocks")))) \
        .where(F.col("count").isNotNull()).select("station_id", "kind", "snapshot_at", (F.col("count") == 0).alias("is_out"))


def station_outages(snapshots: DataFrame) -> DataFrame:
    """Spells in which a station had no bike to hire (``empty``) or no free dock (``full``)."""
    seconds = (F.unix_micros("to_at") - F.unix_micros("from_at")) / 1_000_000
    return runs(outage_counts(snapshots), ["station_id", "kind"], ["is_out"]).where("is_out").select(
        "station_id", "kind", F.col("from_at").alias("started_at"), F.col("to_at").alias("ended_at"), "snapshots", (seconds / 60).alias("minutes"))


def station_daily_availability(snapshots: DataFrame) -> DataFrame:
    """Bikes and free docks of every station and UTC day, each snapshot with the same weight."""
    rows = distinct_snapshots(without_capacity_errors(snapshots), "bikes_count", "nbEmptyDocks", "docks_count")
    bikes, docks = F.col("bikes_count"), F.col("nbEmptyDocks")
    return rows.groupBy("station_id", F.to_date("snapshot_at").alias("date")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min(bikes).alias("min_bikes"), F.avg(bikes).alias("avg_bikes"), F.max(bikes).alias("max_bikes"),
        F.min(docks).alias("min_empty_docks"), F.avg(docks).alias("avg_empty_docks"), F.max(docks).alias("max_empty_docks"),
        F.max("docks_count").alias("docks_count"), F.count_if(bikes == 0).alias("empty_snapshots"), F.count_if(docks == 0).alias("full_snapshots"))


def station_stock_balance(snapshots: DataFrame, staged: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Bikes that reached or left a station without a rental, between its first snapshots of two days.

    A departure or arrival is counted on its own day, before or after that day's snapshot, so
    rentals meet snapshots on station and day, never on a range of times. Running totals over
    a station's days then give the count between any two snapshots.
    """
    firsts = materialize(snapshots.where(F.col("bikes_count").isNotNull()).groupBy("station_id", F.to_date("snapshot_at").alias("day"))
                         .agg(F.min("snapshot_at").alias("at"), F.min_by("bikes_count", "snapshot_at").alias("bikes")), "first-snapshots")
    first, last = firsts.agg(F.min("at"), F.max("at")).first()
    moves = staged.select(stacked(["station_id", "moved_at", "out", "back"],
                                  (F.col("start_station_id"), F.col("start_date"), 1, 0), (F.col("end_station_id"), F.col("end_date"), 0, 1))) \
        .where(F.col("station_id").isNotNull() & F.col("moved_at").between(F.lit(first), F.lit(last))) \
        .withColumn("day", F.to_date("moved_at"))
    small, _ = checked_broadcast(firsts.select("station_id", "day", "at"), cfg=cfg)
    late = F.coalesce(F.col("moved_at") > F.col("at"), F.lit(False))
    # On a day without a snapshot all moves count as early: no period ends there.
    daily = moves.join(small, ["station_id", "day"], "left").groupBy("station_id", "day").agg(
        *[F.sum(F.when(late == is_late, F.col(c)).otherwise(0)).alias(f"{c}_{when}")
          for c in ("out", "back") for when, is_late in (("early", False), ("late", True))])
    days = firsts.join(daily, ["station_id", "day"], "full")
    to_day = Window.partitionBy("station_id").orderBy("day")
    total = lambda c: F.sum(F.coalesce(f"{c}_early", F.lit(0)) + F.coalesce(f"{c}_late", F.lit(0))).over(to_day) - F.coalesce(f"{c}_late", F.lit(0))
    points = days.select("station_id", "day", "at", "bikes", total("out").alias("out"), total("back").alias("back")).where(F.col("at").isNotNull())
    then = lambda c: F.lead(c).over(to_day)
    periods = points.select("station_id", F.col("at").alias("from_at"), then("at").alias("to_at"), F.col("bikes").alias("bikes_before"),
                            then("bikes").alias("bikes_after"), (then("out") - F.col("out")).alias("departures"),
                            (then("back") - F.col("back")).alias("arrivals")).where(F.col("to_at").isNotNull())
    return periods.withColumn("unexplained_bikes", F.col("bikes_after") - F.col("bikes_before") - F.col("arrivals") + F.col("departures"))


def service_spans(counts: DataFrame) -> DataFrame:
    """Time between two snapshots of a station and kind, cut at full hours.

    Returns ``station_id``, ``kind``, ``is_out``, ``hour`` and the span's ``begins`` and ``ends``.
    A day's last snapshot lasts until the first one of the next day that has any.
    """
    keys = ["station_id", "kind"]
    day = Window.partitionBy(*keys, "_day").orderBy("snapshot_at")
    placed = counts.withColumn("_day", F.to_date("snapshot_at"))
    following = placed.groupBy(*keys, "_day").agg(F.min("snapshot_at").alias("_first")).select(
        *keys, "_day", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_day")).alias("_next_day"))
    spans = placed.withColumn("_next", F.lead("snapshot_at").over(day)).join(following, [*keys, "_day"]).select(
        *keys, "is_out", F.col("snapshot_at").alias("_from"), F.coalesce("_next", "_next_day").alias("_to")).where(F.col("_to").isNotNull())
    hour = F.expr("interval 1 hour")
    last = F.date_trunc("hour", F.col("_to") - F.expr("interval 1 microsecond"))
    return spans.withColumn("hour", F.explode(F.sequence(F.date_trunc("hour", "_from"), last, hour))).select(
        *keys, "is_out", "hour", F.greatest("_from", "hour").alias("begins"), F.least(F.col("_to"), F.col("hour") + hour).alias("ends"))


def unmet_demand(snapshots: DataFrame, customer_trips: DataFrame) -> DataFrame:
    """Hires and returns that were lost because a station had no bike or no free dock.

    The rate of rentals while the station was in service is applied to the time in which it
    was not, for each hour of the day on weekdays and at weekends. It is null if the station was in
    service for less than an hour. ``customer_trips`` has each rental once.

    Rentals meet spans on station and hour, so a busy station is spread over all its hours.
    """
    spans = materialize(service_spans(outage_counts(snapshots)), "service-spans")
    rentals = customer_trips.select(stacked(["station_id", "kind", "at"], (F.col("start_station_id"), "empty", F.col("start_date")),
                                            (F.col("end_station_id"), "full", F.col("end_date")))) \
        .where(F.col("station_id").isNotNull() & F.col("at").isNotNull()).withColumn("hour", F.date_trunc("hour", "at"))
    served = rentals.join(spans.where(~F.col("is_out")), ["station_id", "kind", "hour"]).where(
        (F.col("at") >= F.col("begins")) & (F.col("at") < F.col("ends")))
    group = ["station_id", "kind", F.dayofweek("hour").isin(*WEEKEND_DAYS).alias("is_weekend"), F.hour("hour").cast("long").alias("hour_of_day")]
    micros = F.unix_micros("ends") - F.unix_micros("begins")
    time = spans.groupBy(*group).agg(F.sum(F.when(F.col("is_out"), 0).otherwise(micros)).alias("_in"),
                                     F.sum(F.when(F.col("is_out"), micros).otherwise(0)).alias("_out"))
    keys = ["station_id", "kind", "is_weekend", "hour_of_day"]
    found = time.join(served.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")), keys, "left").select(
        *keys, "_in", (F.col("_in") / HOUR).alias("hours_in"), (F.col("_out") / HOUR).alias("hours_out"),
        F.coalesce("_n", F.lit(0)).alias("rentals"))
    lost = F.when(F.col("_in") >= HOUR, F.col("rentals") / F.col("hours_in") * F.col("hours_out"))
    return found.withColumn("lost_rentals", lost).drop("_in")
