"""Dimensions: calendar, stations (with lifetime flow) and bikes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.config import DEFAULT, Config
from velostar.functions.calendar import NIGHTLIFE_DAYS, WEEKEND_DAYS, date_key, season_of
from velostar.functions.numeric import hundredths, rounded_ratio, safe_pct
from velostar.operators.joins import checked_broadcast

DIM_DATE_COLUMNS = [
    "date_id", "date", "year", "month", "month_name", "month_abbr", "day_of_month",
    "day_of_week_num", "day_of_week_name", "day_of_week_abbr", "is_weekend", "season",
    "quarter", "quarter_label", "is_uk_bank_holiday", "is_disrupted_period",
    "disruption_name", "disruption_type", "disruption_impact", "is_nightlife_day",
]


def date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    if start > end:
        raise ValueError("start must not be after end")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date")
    )


def calendar_attributes(spine: DataFrame) -> DataFrame:
    d = F.col("date")
    dow = F.dayofweek(d).cast("long")
    return spine.select(
        date_key(d).alias("date_id"),
        d,
        F.year(d).cast("long").alias("year"),
        F.month(d).cast("long").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_abbr"),
        F.dayofmonth(d).cast("long").alias("day_of_month"),
        dow.alias("day_of_week_num"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.date_format(d, "EEE").alias("day_of_week_abbr"),
        dow.isin(*WEEKEND_DAYS).alias("is_weekend"),
        season_of(F.month(d)).alias("season"),
        F.quarter(d).cast("long").alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "), F.year(d).cast("string")).alias("quarter_label"),
        dow.isin(*NIGHTLIFE_DAYS).alias("is_nightlife_day"),
    )


def dim_date(calendar: DataFrame, holidays: DataFrame, disruptions: DataFrame,
             holiday_rows: int | None = None, event_rows: int | None = None) -> DataFrame:
    """Calendar with holiday and disruption attributes, matched by exact date.

    A date listed n times in either input appears n times (the product for both);
    ``repeated_date_ids`` reports such dates before the fact is built. Known row
    counts of the two inputs spare their size checks.
    """
    h, _ = checked_broadcast(holidays.select(F.col("holiday_date")), max_rows=holiday_rows)
    e, _ = checked_broadcast(
        disruptions.select("event_date", "event_name", "event_type", "expected_impact"), max_rows=event_rows)
    joined = (
        calendar.join(h, calendar["date"] == h["holiday_date"], "left")
        .join(e, F.col("date") == e["event_date"], "left")
    )
    return joined.select(
        *[c for c in DIM_DATE_COLUMNS if c in calendar.columns and c not in ("is_nightlife_day",)],
        F.col("holiday_date").isNotNull().alias("is_uk_bank_holiday"),
        F.col("event_date").isNotNull().alias("is_disrupted_period"),
        F.col("event_name").alias("disruption_name"),
        F.col("event_type").alias("disruption_type"),
        F.col("expected_impact").alias("disruption_impact"),
        "is_nightlife_day",
    ).select(*DIM_DATE_COLUMNS)


def build_dim_date(spark: SparkSession, holidays: DataFrame, disruptions: DataFrame,
                   cfg: Config = DEFAULT, holiday_rows: int | None = None,
                   event_rows: int | None = None) -> DataFrame:
    return dim_date(calendar_attributes(date_spine(spark, cfg.calendar_start, cfg.calendar_end)),
                    holidays, disruptions, holiday_rows, event_rows)


def calendar_days(cfg: Config = DEFAULT) -> int:
    """Days in the calendar, both ends included."""
    return (cfg.calendar_end - cfg.calendar_start).days + 1


def dim_date_row_bound(holiday_rows: int, event_rows: int, cfg: Config = DEFAULT) -> int:
    """An upper bound on the calendar's rows: one per day, plus at most one extra row
    per (holiday row, event row) pair, since a day with h holidays and e events has
    max(1, h) * max(1, e) <= 1 + h * e rows."""
    return calendar_days(cfg) + holiday_rows * event_rows


def repeated_date_ids(dim: DataFrame) -> DataFrame:
    """Date keys that occur more than once (each multiplies the fact's rows)."""
    return dim.groupBy("date_id").count().where(F.col("count") > 1)


def station_flows(trips: DataFrame) -> DataFrame:
    """Lifetime departures, arrivals, net outflow and imbalance per station id.

    Reads raw rentals as delivered; a rental counts when both ids are present and
    differ. One scan emits a departure and an arrival per rental and one aggregate
    (combined map-side) counts both, so a hot station never concentrates raw rows.
    """
    s, e = F.col("start_station_id"), F.col("end_station_id")
    moves = trips.where(s.isNotNull() & e.isNotNull() & (s != e)).select(
        F.inline(F.array(
            F.struct(s.alias("station_id"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
            F.struct(e.alias("station_id"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
        ))
    )
    agg = moves.groupBy("station_id").agg(
        F.sum("dep").cast("long").alias("total_departures"),
        F.sum("arr").cast("long").alias("total_arrivals"),
    )
    net = F.col("total_departures") - F.col("total_arrivals")
    return agg.select(
        "station_id", "total_departures", "total_arrivals", net.alias("net_outflow"),
        safe_pct(net, F.col("total_departures") + F.col("total_arrivals")).alias("imbalance_pct"),
    )


def dim_station(staged_stations: DataFrame, flows: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Every listed station with lifetime flow (0 when none), structural flag and role."""
    st = staged_stations
    j = st.join(flows, st["id"] == flows["station_id"], "left")
    dep = F.coalesce(F.col("total_departures"), F.lit(0)).cast("long")
    arr = F.coalesce(F.col("total_arrivals"), F.lit(0)).cast("long")
    net = F.coalesce(F.col("net_outflow"), F.lit(0)).cast("long")
    imb = F.coalesce(F.col("imbalance_pct"), F.lit(0.0))
    return j.select(
        st["id"].alias("station_id"),
        F.col("name").alias("station_name"),
        "latitude", "longitude", "docks_count", "bikes_count", "empty_docks", "installed",
        "temporary", "terminal_name", "install_date", "removal_date",
        "has_capacity_error", "install_date_unknown", "is_removed", "is_not_installed",
        dep.alias("total_departures"),
        arr.alias("total_arrivals"),
        net.alias("net_outflow"),
        imb.alias("imbalance_pct"),
        (F.abs(imb) > cfg.imbalance_pct_limit).alias("is_structural_imbalance"),
        F.when(net > 0, "source").when(net < 0, "sink").otherwise("balanced").alias("flow_role"),
    )


def model_category(model):
    return (F.when(model == "PBSC_EBIKE", "E-Bike")
            .when(model == "CLASSIC", "Classic")
            .otherwise("Unknown"))


def dim_bike(staged: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per-bike usage from staged rentals, skipping workshop, incomplete, invalid and
    ghost rows (a NULL flag also skips) and rows without a bike id."""
    keep = (
        F.col("bike_id").isNotNull()
        & ~F.col("is_maintenance_trip") & ~F.col("is_incomplete_trip")
        & ~F.col("is_invalid_duration") & ~F.col("is_ghost_end")
    )
    # First stage by (bike, model): only hash-aggregable sums, counts and extremes.
    # The greatest model is then taken over at most a few rows per bike.
    per_model = staged.where(keep).withColumn("_h", hundredths(F.col("duration_min"))).groupBy(
        "bike_id", "bike_model").agg(
        F.count(F.lit(1)).alias("n"), F.sum("duration_sec").alias("s"), F.sum("_h").alias("sh"),
        F.count("_h").alias("ch"), F.min("start_date").alias("mn"), F.max("start_date").alias("mx"),
        F.count_if(F.col("is_anomalous_duration")).alias("an"))
    agg = per_model.groupBy("bike_id").agg(
        F.max("bike_model").alias("_model"),
        F.sum("n").alias("total_rentals"),
        rounded_ratio(F.sum("s"), F.lit(3600), 1).alias("total_hours_ridden"),
        rounded_ratio(F.sum("sh"), F.sum("ch") * 100, 1).alias("avg_trip_min"),
        F.min("mn").alias("first_seen"),
        F.max("mx").alias("last_seen"),
        F.sum("an").alias("anomalous_trip_count"),
    )
    model = F.coalesce(F.col("_model"), F.lit("Unknown"))
    days = F.datediff(F.to_date("last_seen"), F.to_date("first_seen")).cast("long")
    return agg.select(
        "bike_id",
        model.alias("bike_model"),
        model_category(model).alias("model_category"),
        F.col("total_rentals").cast("long").alias("total_rentals"),
        "total_hours_ridden", "avg_trip_min", "first_seen", "last_seen",
        days.alias("active_lifespan_days"),
        F.col("anomalous_trip_count").cast("long").alias("anomalous_trip_count"),
        ((F.col("total_rentals") > cfg.retirement_rentals)
         | (F.col("total_hours_ridden") > cfg.retirement_hours)).alias("exceeds_retirement_threshold"),
        rounded_ratio(F.col("total_rentals"), days, 1).alias("avg_rentals_per_day"),
    )
