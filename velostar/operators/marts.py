"""Analytical marts built from the fact (and the staged rentals for workshop history).

Every mart aggregates first and joins dimensions to the aggregate, so only grouped
rows ever meet a join; station attributes are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostar.config import DEFAULT, Config
from velostar.functions.calendar import date_key, month_start_ts
from velostar.functions.geo import great_circle_km
from velostar.functions.numeric import hundredths, rounded_ratio, safe_pct, tenths
from velostar.operators.dimensions import model_category
from velostar.operators.joins import checked_broadcast
from velostar.session import materialize

_H = "_dur_h"  # working column: duration in whole hundredths of a minute


def _with_hundredths(df: DataFrame) -> DataFrame:
    return df.withColumn(_H, hundredths(F.col("duration_min")))


def mean_minutes_1dp() -> Column:
    """Aggregate over ``_dur_h``: mean minutes at 1 dp, NULLs skipped."""
    return rounded_ratio(F.sum(_H), F.count(_H) * 100, 1)


def median_minutes_1dp(cfg: Config = DEFAULT) -> Column:
    """Aggregate over ``_dur_h``: median minutes at 1 dp.

    Exact mode returns the lower median (smallest value with at least half the
    values at or below it) from a value-count map that is combined map-side; approx
    mode uses a quantile sketch of bounded size per group.
    """
    if cfg.median_mode == "approx":
        h = F.percentile_approx(F.col(_H), 0.5, cfg.median_accuracy)
    else:
        h = F.expr(f"percentile_disc(0.5) within group (order by {_H})")
    return rounded_ratio(h.cast("long"), F.lit(100), 1)


def _stations(dim_station: DataFrame, cols: list[str], cfg: Config) -> DataFrame:
    small, _ = checked_broadcast(dim_station.select("station_id", *cols), cfg=cfg)
    return small


# M1 -------------------------------------------------------------------------------

def station_demand(fact: DataFrame, dim_station: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Departures and arrivals per station, start hour and weekend flag.

    One pass tags each rental as a departure (start id, start name) and an arrival
    (end id, end name) and counts both in one aggregate, stored once; its departure
    and arrival groups then pair on id, hour and weekend flag in a full join, so an id
    seen under two names multiplies rows, as the mart defines. Zero-dock stations are
    dropped.
    """
    f = fact.where(~F.col("is_anomalous_duration") & ~F.col("is_round_trip"))
    sides = f.select(
        F.hour("start_date").cast("long").alias("hr"), F.col("is_weekend").alias("wk"),
        F.inline(F.array(
            F.struct(F.lit(True).alias("is_dep"), F.col("start_station_id").alias("id"),
                     F.col("start_station_name").alias("nm")),
            F.struct(F.lit(False).alias("is_dep"), F.col("end_station_id").alias("id"),
                     F.col("end_station_name").alias("nm")),
        ))).where(F.col("id").isNotNull())
    counts = materialize(sides.groupBy("is_dep", "id", "nm", "hr", "wk").agg(F.count(F.lit(1)).alias("n")),
                         "station-demand-counts")
    dep = counts.where(F.col("is_dep")).select(
        F.col("id").alias("d_id"), F.col("nm").alias("d_name"), F.col("hr").alias("d_hour"),
        F.col("wk").alias("d_wk"), F.col("n").alias("departures"))
    arr = counts.where(~F.col("is_dep")).select(
        F.col("id").alias("a_id"), F.col("nm").alias("a_name"), F.col("hr").alias("a_hour"),
        F.col("wk").alias("a_wk"), F.col("n").alias("arrivals"))
    j = dep.join(arr, (F.col("d_id") == F.col("a_id")) & (F.col("d_hour") == F.col("a_hour"))
                 & (F.col("d_wk") == F.col("a_wk")), "full")
    deps = F.coalesce(F.col("departures"), F.lit(0)).cast("long")
    arrs = F.coalesce(F.col("arrivals"), F.lit(0)).cast("long")
    wk = F.coalesce(F.col("d_wk"), F.col("a_wk"))
    paired = j.select(
        F.coalesce(F.col("d_id"), F.col("a_id")).alias("station_id"),
        F.coalesce(F.col("d_name"), F.col("a_name")).alias("station_name"),
        F.coalesce(F.col("d_hour"), F.col("a_hour")).alias("hour_of_day"),
        wk.alias("is_weekend"),
        F.when(wk, "Weekend").otherwise("Weekday").alias("day_type"),
        deps.alias("departures"),
        arrs.alias("arrivals"),
        (deps - arrs).alias("net_flow"),
        safe_pct(deps - arrs, deps + arrs).alias("hourly_imbalance_pct"),
    )
    st = _stations(dim_station, ["is_structural_imbalance", "flow_role", "latitude", "longitude",
                                 "docks_count", "has_capacity_error"], cfg)
    return (paired.join(st, "station_id", "left")
            .where(~F.coalesce(F.col("has_capacity_error"), F.lit(False)))
            .drop("has_capacity_error"))


# M2, M3 ---------------------------------------------------------------------------

_SEGMENT_COUNTS = ["commute_am", "commute_pm", "leisure", "nightlife", "night", "daytime"]
_FIELD_TYPES = {"seg": "string", "rt": "boolean", "an": "boolean", "dis": "boolean", "dtype": "string",
                "h": "long"}


def lower_median_from_counts(hist: DataFrame, keys: list[str], value: str = "value", count: str = "n") -> DataFrame:
    """Lower median per group from a (keys, value, count) histogram: the smallest value
    with at least half of the group's weight at or below it.

    The window sees one row per distinct value of a group, not one per rental.
    """
    w = Window.partitionBy(*keys).orderBy(value)
    cum = F.sum(count).over(w.rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum(count).over(Window.partitionBy(*keys))
    return (hist.select(*keys, value, (cum * 2 >= total).alias("_ok"))
            .groupBy(*keys).agg(F.min(F.when(F.col("_ok"), F.col(value))).alias("median_value")))


_KIND_MAIN, _KIND_BIKE, _KIND_START, _KIND_END, _KIND_DUR = 0, 1, 2, 3, 4


def monthly_kpis(fact: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per UTC month and season: counts by segment, durations, distinct stations and
    bikes, and disruption, with means and medians at 1 dp.

    One scan tags each rental as a main row plus one row per distinct-count column and
    one for its duration; a first aggregate (combined map-side) keeps one row per
    month, season, kind and value, from which the counts, distinct counts and the
    lower median follow without ever grouping raw rentals by a distinct value.
    """
    f = _with_hundredths(fact).withColumn("month_start", month_start_ts(F.col("start_date")))
    main_fields = {
        "seg": F.col("trip_segment"), "rt": F.col("is_round_trip"), "an": F.col("is_anomalous_duration"),
        "dis": F.col("is_disrupted_period"), "dtype": F.col("disruption_type"), "h": F.col(_H),
    }
    # String maxima cannot use hash aggregation, so the disruption type is a grouping
    # key of the first stage (few values per month) and its maximum is taken later
    # over that small result.

    def tag(kind: int, value, main: bool):
        fields = [F.lit(kind).alias("kind"), value.cast("long").alias("value")]
        for name, col in main_fields.items():
            typed = col.cast(_FIELD_TYPES[name]) if main else F.lit(None).cast(_FIELD_TYPES[name])
            fields.append(typed.alias(name))
        return F.struct(*fields)

    tagged = f.select("month_start", "season", F.inline(F.array(
        tag(_KIND_MAIN, F.lit(None), True),
        tag(_KIND_BIKE, F.col("bike_id"), False),
        tag(_KIND_START, F.col("start_station_id"), False),
        tag(_KIND_END, F.col("end_station_id"), False),
        tag(_KIND_DUR, F.col(_H), False),
    ))).where((F.col("kind") == _KIND_MAIN) | F.col("value").isNotNull())
    keys = ["month_start", "season"]
    stage = tagged.groupBy(*keys, "kind", "value", "dtype").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col("seg") == s).alias(f"{s}_rentals") for s in _SEGMENT_COUNTS],
        F.count_if(F.col("rt")).alias("round_trips"),
        F.count_if(F.col("an")).alias("anomalous_trips"),
        F.sum("h").alias("sum_h"), F.count("h").alias("count_h"),
        F.bool_or(F.col("dis")).alias("dis"),
    )
    # The first stage holds one row per month, season and distinct value: store it once
    # so the three small aggregates below read it instead of rescanning the rentals.
    stage = materialize(stage)
    is_main = F.col("kind") == _KIND_MAIN
    agg = stage.groupBy(*keys).agg(
        F.sum(F.when(is_main, F.col("n"))).cast("long").alias("total_rentals"),
        *[F.sum(F.when(is_main, F.col(f"{s}_rentals"))).cast("long").alias(f"{s}_rentals") for s in _SEGMENT_COUNTS],
        F.sum(F.when(is_main, F.col("round_trips"))).cast("long").alias("round_trips"),
        F.sum(F.when(is_main, F.col("anomalous_trips"))).cast("long").alias("anomalous_trips"),
        rounded_ratio(F.sum(F.when(is_main, F.col("sum_h"))), F.sum(F.when(is_main, F.col("count_h"))) * 100, 1)
        .alias("avg_duration_min"),
        F.count_if(F.col("kind") == _KIND_START).cast("long").alias("active_start_stations"),
        F.count_if(F.col("kind") == _KIND_END).cast("long").alias("active_end_stations"),
        F.count_if(F.col("kind") == _KIND_BIKE).cast("long").alias("unique_bikes"),
        F.bool_or(F.when(is_main, F.col("dis"))).alias("is_disrupted_month"),
    )
    dtypes = (stage.where(is_main & F.col("dtype").isNotNull()).select(*keys, "dtype").distinct()
              .groupBy(*keys).agg(F.max("dtype").alias("disruption_type"))
              .select(F.col("month_start").alias("_dm"), F.col("season").alias("_ds"), "disruption_type"))
    if cfg.median_mode == "approx":
        med = (f.groupBy(*keys).agg(F.percentile_approx(F.col(_H), 0.5, cfg.median_accuracy).alias("median_value")))
    else:
        med = lower_median_from_counts(stage.where(F.col("kind") == _KIND_DUR), keys)
    med = med.select(F.col("month_start").alias("_m"), F.col("season").alias("_s"),
                     rounded_ratio(F.col("median_value"), F.lit(100), 1).alias("median_duration_min"))
    j = (agg.join(med, (agg["month_start"] == med["_m"]) & agg["season"].eqNullSafe(med["_s"]), "left")
         .join(dtypes, (agg["month_start"] == dtypes["_dm"]) & agg["season"].eqNullSafe(dtypes["_ds"]), "left"))
    return j.select(
        "month_start",
        F.year("month_start").cast("long").alias("year"),
        F.month("month_start").cast("long").alias("month"),
        "season", "total_rentals", *[f"{s}_rentals" for s in _SEGMENT_COUNTS],
        "round_trips", "anomalous_trips", "avg_duration_min", "median_duration_min",
        "active_start_stations", "active_end_stations", "unique_bikes",
        "is_disrupted_month", "disruption_type",
    )


def month_order() -> Window:
    """Months in order, a NULL season (outside the calendar) after the others.

    Unpartitioned, so it must only run over monthly aggregates (about 100 rows)."""
    return Window.orderBy(F.col("month_start").asc(), F.col("season").asc_nulls_last())


def monthly_trends(kpis: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Previous month's count and mean, changes in % at 1 dp and the duration alert."""
    w = month_order()
    rent = F.col("total_rentals")
    prev_rent = F.lag("total_rentals").over(w)
    avg_t = tenths(F.col("avg_duration_min"))
    prev_avg = F.lag("avg_duration_min").over(w)
    prev_t = tenths(prev_avg)
    alert = int(round(cfg.duration_alert_ratio * 1_000_000))
    return kpis.select(
        "*",
        prev_rent.alias("prev_month_rentals"),
        prev_avg.alias("prev_month_avg_min"),
        rounded_ratio((rent - prev_rent) * 100, prev_rent, 1).alias("mom_rental_change_pct"),
        rounded_ratio((avg_t - prev_t) * 100, prev_t, 1).alias("mom_duration_change_pct"),
        F.when(prev_t == 0, F.lit(None).cast("boolean"))
        .otherwise(F.abs(avg_t - prev_t) * 1_000_000 > prev_t * alert).alias("duration_anomaly_flag"),
    )


# M4, M5 ---------------------------------------------------------------------------

ROUTE_KEYS = ["start_station_id", "start_station_name", "end_station_id", "end_station_name", "trip_segment"]


def route_trips(fact: DataFrame) -> DataFrame:
    """Rentals between two known stations that count for their route."""
    return fact.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
                      & ~F.col("is_round_trip") & ~F.col("is_missing_end_id") & ~F.col("is_anomalous_duration"))


def route_volume(fact: DataFrame, dim_station: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Directed one-way routes per id pair, name pair and segment with counts,
    durations, season and weekend counts, positions and straight-line distance."""
    f = _with_hundredths(route_trips(fact))
    keys = ROUTE_KEYS
    agg = f.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trip_count"),
        mean_minutes_1dp().alias("avg_duration_min"),
        median_minutes_1dp(cfg).alias("median_duration_min"),
        F.count_if(F.col("season") == "Summer").cast("long").alias("summer_trips"),
        F.count_if(F.col("season") == "Winter").cast("long").alias("winter_trips"),
        F.count_if(F.col("is_weekend")).cast("long").alias("weekend_trips"),
    )
    st = _stations(dim_station, ["latitude", "longitude"], cfg)
    s = st.select(F.col("station_id").alias("start_station_id"),
                  F.col("latitude").alias("start_lat"), F.col("longitude").alias("start_lon"))
    e = st.select(F.col("station_id").alias("end_station_id"),
                  F.col("latitude").alias("end_lat"), F.col("longitude").alias("end_lon"))
    out = agg.join(s, "start_station_id", "left").join(e, "end_station_id", "left")
    return out.select(
        *keys, "trip_count", "avg_duration_min", "median_duration_min", "summer_trips",
        "winter_trips", "weekend_trips", "start_lat", "start_lon", "end_lat", "end_lon",
        great_circle_km(F.col("start_lat"), F.col("start_lon"), F.col("end_lat"), F.col("end_lon"))
        .alias("straight_line_km"),
    )


# M6, M7 ---------------------------------------------------------------------------

def nightlife_demand(fact: DataFrame, dim_station: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Nightlife departures per station, hour, weekday and season (over-cap trips stay)."""
    f = _with_hundredths(fact.where((F.col("trip_segment") == "nightlife")
                                    & F.col("start_station_id").isNotNull()))
    agg = f.groupBy(
        F.col("start_station_id").alias("station_id"),
        F.col("start_station_name").alias("station_name"),
        F.hour("start_date").cast("long").alias("hour_of_day"),
        F.dayofweek("start_date").cast("long").alias("day_of_week"),
        "season",
    ).agg(
        F.count(F.lit(1)).alias("departures"),
        mean_minutes_1dp().alias("avg_duration_min"),
        F.count_if(F.col("is_round_trip")).cast("long").alias("round_trips"),
    )
    st = _stations(dim_station, ["latitude", "longitude", "docks_count", "is_structural_imbalance"], cfg)
    return agg.join(st, "station_id", "left").select(
        "station_id", "station_name", "hour_of_day", "day_of_week",
        F.when(F.col("day_of_week") == 6, "Friday Night").otherwise("Saturday Night").alias("night_label"),
        "season", "departures", "avg_duration_min", "round_trips",
        "latitude", "longitude", "docks_count", "is_structural_imbalance",
    )


def nightlife_routes(fact: DataFrame) -> DataFrame:
    """One-way nightlife trips per (start name, end name); ids play no part in grouping."""
    f = _with_hundredths(fact.where(
        (F.col("trip_segment") == "nightlife") & F.col("start_station_id").isNotNull()
        & F.col("end_station_id").isNotNull() & ~F.col("is_round_trip")))
    return f.groupBy("start_station_name", "end_station_name").agg(
        F.count(F.lit(1)).alias("trip_count"),
        mean_minutes_1dp().alias("avg_duration_min"),
    )


# M8 -------------------------------------------------------------------------------

def workshop_bikes(staged: DataFrame) -> DataFrame:
    """Distinct bikes with at least one workshop return."""
    return (staged.where(F.col("is_maintenance_trip") & F.col("bike_id").isNotNull())
            .select("bike_id").distinct())


def bike_utilisation(fact: DataFrame, staged: DataFrame, dim_bike: DataFrame) -> DataFrame:
    """Per-bike usage over the fact, workshop history and retirement risk, from the
    three separately built inputs (aggregated first, then joined by ``bike_id``)."""
    f = _with_hundredths(fact.where(F.col("bike_id").isNotNull()))
    agg = f.groupBy("bike_id").agg(
        F.count(F.lit(1)).alias("total_rentals"),
        F.sum(_H).alias("_sh"), F.count(_H).alias("_ch"),
        F.min("start_date").alias("first_rental"),
        F.max("start_date").alias("last_rental"),
        F.count_if(F.col("is_anomalous_duration")).cast("long").alias("anomalous_rentals"),
    )
    ws = workshop_bikes(staged).withColumn("_ws", F.lit(True))
    db = dim_bike.select("bike_id", "bike_model", "model_category", "exceeds_retirement_threshold")
    return _utilisation_columns(agg.join(ws, "bike_id", "left").join(db, "bike_id", "left"))


def _utilisation_columns(out: DataFrame) -> DataFrame:
    days = F.datediff(F.to_date("last_rental"), F.to_date("first_rental")).cast("long")
    has_ws = F.coalesce(F.col("_ws"), F.lit(False))
    return out.select(
        "bike_id", F.col("total_rentals").cast("long").alias("total_rentals"),
        rounded_ratio(F.col("_sh"), F.lit(6000), 1).alias("total_hours_ridden"),
        rounded_ratio(F.col("_sh"), F.col("_ch") * 100, 1).alias("avg_trip_min"),
        "first_rental", "last_rental", days.alias("active_lifespan_days"), "anomalous_rentals",
        has_ws.alias("has_workshop_record"), "bike_model", "model_category",
        "exceeds_retirement_threshold",
        rounded_ratio(F.col("total_rentals"), days, 1).alias("avg_rentals_per_day"),
        (F.col("exceeds_retirement_threshold") & ~has_ws).alias("is_high_risk_no_maintenance"),
    ).orderBy(F.col("total_rentals").desc(), F.col("bike_id").asc())


def bike_utilisation_one_pass(staged: DataFrame, dim_date: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """The bike utilisation mart from a single pass over staged rentals.

    Fact rows, bike-dimension rows and workshop returns are all subsets of staged
    rentals, so one aggregate by (bike, model) computes the three at once. A fact row
    counts as many times as its date appears in the calendar (as the fact's calendar
    join does); the calendar's per-date multiplicity is broadcast after a size check.
    """
    # One row per calendar date: the configured span bounds it without a count.
    mult, _ = checked_broadcast(
        dim_date.groupBy("date_id").agg(F.count(F.lit(1)).alias("_mult")), cfg=cfg,
        max_rows=(cfg.calendar_end - cfg.calendar_start).days + 1)
    s = (staged.where(F.col("bike_id").isNotNull())
         .withColumn("date_id", date_key(F.col("start_date")))
         .join(mult, "date_id", "left")
         .withColumn("_w", F.coalesce(F.col("_mult"), F.lit(1)).cast("long"))
         .withColumn(_H, hundredths(F.col("duration_min"))))
    in_fact = F.coalesce(~F.col("is_invalid_duration") & ~F.col("is_end_before_start")
                         & ~F.col("is_incomplete_trip") & ~F.col("is_maintenance_trip")
                         & ~F.col("is_ghost_end"), F.lit(False))
    in_dim = F.coalesce(~F.col("is_maintenance_trip") & ~F.col("is_incomplete_trip")
                        & ~F.col("is_invalid_duration") & ~F.col("is_ghost_end"), F.lit(False))
    w = F.col("_w")
    per_model = s.groupBy("bike_id", "bike_model").agg(
        F.sum(F.when(in_fact, w)).alias("f_n"),
        F.sum(F.when(in_fact, w * F.col(_H))).alias("f_sh"),
        F.sum(F.when(in_fact & F.col(_H).isNotNull(), w)).alias("f_ch"),
        F.min(F.when(in_fact, F.col("start_date"))).alias("f_mn"),
        F.max(F.when(in_fact, F.col("start_date"))).alias("f_mx"),
        F.sum(F.when(in_fact & F.col("is_anomalous_duration"), w)).alias("f_an"),
        F.count_if(in_dim).alias("d_n"),
        F.sum(F.when(in_dim, F.col("duration_sec"))).alias("d_s"),
        F.max(F.when(in_dim, F.lit(1))).alias("d_any"),
        F.bool_or(F.coalesce(F.col("is_maintenance_trip"), F.lit(False))).alias("ws"),
    )
    per_bike = per_model.groupBy("bike_id").agg(
        F.sum("f_n").alias("total_rentals"), F.sum("f_sh").alias("_sh"), F.sum("f_ch").alias("_ch"),
        F.min("f_mn").alias("first_rental"), F.max("f_mx").alias("last_rental"),
        F.sum("f_an").alias("anomalous_rentals"),
        F.sum("d_n").alias("d_n"), F.sum("d_s").alias("d_s"),
        F.max(F.when(F.col("d_any") == 1, F.col("bike_model"))).alias("_model"),
        F.bool_or("ws").alias("_ws"),
    ).where(F.col("total_rentals") > 0)
    has_dim = F.col("d_n") > 0
    model = F.coalesce(F.col("_model"), F.lit("Unknown"))
    hours = rounded_ratio(F.col("d_s"), F.lit(3600), 1)
    out = per_bike.select(
        "bike_id", "total_rentals", "_sh", "_ch", "first_rental", "last_rental",
        F.coalesce(F.col("anomalous_rentals"), F.lit(0)).cast("long").alias("anomalous_rentals"),
        F.when(F.col("_ws"), F.lit(True)).alias("_ws"),
        F.when(has_dim, model).alias("bike_model"),
        F.when(has_dim, model_category(model)).alias("model_category"),
        F.when(has_dim, (F.col("d_n") > cfg.retirement_rentals) | (hours > cfg.retirement_hours))
        .alias("exceeds_retirement_threshold"),
    )
    return _utilisation_columns(out)


# M9 -------------------------------------------------------------------------------

# Workshop names recognised in end-station names, first match wins.
WORKSHOPS = [("clapham", "Clapham Workshop"), ("penton", "Penton Workshop"),
             ("electrical", "Electrical Workshop")]
OTHER_WORKSHOP = "Other Workshop"
# Stay buckets: strictly longer than the given seconds (30, 7 and 1 days).
STAY_BUCKETS = [(2_592_000, "long_term_30d+"), (604_800, "medium_term_7d+"), (86_400, "short_term_1d+")]
SHORT_STAY = "same_day"


def maintenance_trips(staged: DataFrame) -> DataFrame:
    """Every workshop return with stay in hours and days, workshop and stay bucket."""
    name = F.lower(F.col("end_station_name"))
    ws = None
    for key, label in WORKSHOPS:
        ws = F.when(name.contains(key), label) if ws is None else ws.when(name.contains(key), label)
    ws = ws.otherwise(OTHER_WORKSHOP)
    dur = F.col("duration_sec")
    bucket = None
    for limit, label in STAY_BUCKETS:
        bucket = F.when(dur > limit, label) if bucket is None else bucket.when(dur > limit, label)
    bucket = bucket.otherwise(SHORT_STAY)
    return staged.where(F.col("is_maintenance_trip")).select(
        "rental_id", "bike_id", "start_date", "end_date", "start_station_name",
        "end_station_name", "duration_sec",
        rounded_ratio(dur, F.lit(3600), 1).alias("duration_hours"),
        rounded_ratio(dur, F.lit(86400), 1).alias("duration_days"),
        ws.alias("workshop_name"),
        bucket.alias("maintenance_duration_bucket"),
    )
