"""Analyses over the marts and the fact: demand curves, station flow, seasonality,
nightlife, fleet risk and maintenance, plus calendar and route studies.

Unpartitioned windows appear only over aggregates whose size is fixed by the
domain (24 hours, six segments, about a hundred months, the calendar's days or a
top-n list), never over rentals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostar.config import DEFAULT, Config
from velostar.functions.calendar import month_start_date, segment_of
from velostar.functions.numeric import hundredths, rounded_ratio, tenths
from velostar.operators.joins import checked_broadcast
from velostar.operators.marts import month_order
from velostar.sources.schemas import RAW_COLUMNS

DAY_TYPES = ["Weekday", "Weekend"]
def _all_rows() -> Window:
    """A window over every row; used only on small, bounded aggregates."""
    return Window.partitionBy()


def _imbalance_1dp() -> Column:
    """Lifetime imbalance % at 1 dp, computed exactly from the flow counts."""
    dep, arr = F.col("total_departures"), F.col("total_arrivals")
    return F.coalesce(rounded_ratio((dep - arr) * 100, dep + arr, 1), F.lit(0.0))


# Demand -----------------------------------------------------------------------

def hourly_demand(demand: DataFrame, day_type: str | None = None) -> DataFrame:
    """Summed departures per hour of day and day type, optionally for one day type."""
    d = demand if day_type is None else demand.where(F.col("day_type") == day_type)
    return (d.groupBy("hour_of_day", "day_type")
            .agg(F.sum("departures").cast("long").alias("total_departures"))
            .orderBy("hour_of_day", "day_type"))


def hourly_demand_pivot(hourly: DataFrame) -> DataFrame:
    """One row per hour with Weekday and Weekend columns. A day type with no row at all
    gives zeros; a missing hour of a present day type stays NULL."""
    p = hourly.groupBy("hour_of_day").pivot("day_type", DAY_TYPES).agg(F.sum("total_departures"))
    cols = []
    for dt in DAY_TYPES:
        present = F.max(F.col(dt).isNotNull()).over(_all_rows())
        cols.append(F.when(present, F.col(dt)).otherwise(F.lit(0)).cast("long").alias(dt))
    return p.select("hour_of_day", *cols).orderBy("hour_of_day")


def segment_share(fact: DataFrame) -> DataFrame:
    """Rentals and % share (1 dp) per trip segment, largest first."""
    counts = fact.groupBy("trip_segment").agg(F.count(F.lit(1)).alias("trip_count"))
    total = F.sum("trip_count").over(_all_rows())
    return (counts.select("trip_segment", "trip_count",
                          rounded_ratio(F.col("trip_count") * 100, total, 1).alias("pct"))
            .orderBy(F.col("trip_count").desc(), F.col("trip_segment").asc()))


def hourly_week_heatmap(fact: DataFrame) -> DataFrame:
    """Rentals in each of the 168 hours of the week (0 when none) with the segment the
    rules assign to that hour."""
    counts = fact.groupBy(
        F.dayofweek("start_date").cast("long").alias("day_of_week"),
        F.hour("start_date").cast("long").alias("hour_of_day"),
    ).agg(F.count(F.lit(1)).alias("rentals"))
    spark = fact.sparkSession
    grid = spark.range(7 * 24).select(
        (F.col("id") / 24).cast("long").alias("_d"), (F.col("id") % 24).alias("hour_of_day")
    ).select((F.col("_d") + 1).alias("day_of_week"), "hour_of_day")
    return (F.broadcast(grid).join(counts, ["day_of_week", "hour_of_day"], "left")
            .select("day_of_week", "hour_of_day",
                    F.coalesce(F.col("rentals"), F.lit(0)).cast("long").alias("rentals"),
                    segment_of(F.col("day_of_week"), F.col("hour_of_day")).alias("trip_segment"))
            .orderBy("day_of_week", "hour_of_day"))


# Stations ----------------------------------------------------------------------

def _imbalanced(dim_station: DataFrame) -> DataFrame:
    return dim_station.where(F.col("is_structural_imbalance") & ~F.col("has_capacity_error"))


def _by_abs_outflow() -> list[Column]:
    return [F.abs(F.col("net_outflow")).desc(), F.col("station_id").asc()]


def top_imbalanced_stations(dim_station: DataFrame, n: int = 15) -> DataFrame:
    """Structural stations with valid capacity, largest |net outflow| first."""
    return (_imbalanced(dim_station).orderBy(*_by_abs_outflow()).limit(n)
            .select("station_id", "station_name", "total_departures", "total_arrivals",
                    "net_outflow", _imbalance_1dp().alias("imbalance_pct"), "flow_role"))


def redistribution_priority(dim_station: DataFrame) -> DataFrame:
    """All structural stations ranked for van redistribution, with a daily action."""
    action = (F.when(F.col("flow_role") == "source", "Restock daily (bikes leave)")
              .when(F.col("flow_role") == "sink", "Empty daily (bikes pile up)"))
    return (_imbalanced(dim_station)
            .select("station_id", "station_name", "total_departures", "total_arrivals",
                    "net_outflow", _imbalance_1dp().alias("imbalance_pct"), "flow_role",
                    "docks_count", action.alias("redistribution_action"))
            .orderBy(*_by_abs_outflow()))


def station_flow_extract(dim_station: DataFrame) -> DataFrame:
    """Located stations with lifetime flow, imbalance (1 dp), role and docks."""
    return dim_station.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "station_id", "station_name", "latitude", "longitude", "total_departures",
        "total_arrivals", "net_outflow", _imbalance_1dp().alias("imbalance_pct"), "flow_role",
        "docks_count")


def mark_top_stations(extract: DataFrame, n: int = 15) -> DataFrame:
    """Flag stations whose name is among the names of the top n by |net outflow|."""
    top = (extract.orderBy(*_by_abs_outflow()).limit(n)
           .where(F.col("station_name").isNotNull())
           .select(F.col("station_name").alias("_top_name")).distinct())
    return (extract.join(F.broadcast(top), F.col("station_name") == F.col("_top_name"), "left")
            .withColumn("is_top", F.col("_top_name").isNotNull()).drop("_top_name"))


def station_hourly_net_flow(demand: DataFrame, names: Sequence[str] | DataFrame) -> DataFrame:
    """Summed hourly net flow per chosen station name and day type.

    ``names`` is a list of exact names or a one-column DataFrame of them (joined as a
    semi join, so chosen names never pass through the driver).
    """
    if isinstance(names, DataFrame):
        chosen = names.select(F.col(names.columns[0]).alias("station_name")).distinct()
        d = demand.join(F.broadcast(chosen), "station_name", "left_semi")
    else:
        d = demand.where(F.col("station_name").isin(list(names)))
    return (d.groupBy("station_name", "hour_of_day", "day_type")
            .agg(F.sum("net_flow").cast("long").alias("net_flow"))
            .orderBy("station_name", "day_type", "hour_of_day"))


def extreme_stations(dim_station: DataFrame) -> DataFrame:
    """Names of the strongest source and the strongest sink (ties by station id).

    A station without a name gives none, and the next one doesn't take its place.
    """
    ends = [dim_station.orderBy(order, "station_id").limit(1).select("station_name")
            for order in (F.desc("net_outflow"), F.asc("net_outflow"))]
    return ends[0].unionByName(ends[1])


# Seasonality -------------------------------------------------------------------

def monthly_series(trends: DataFrame) -> DataFrame:
    """Ordered monthly series with a ``yyyy-MM`` label."""
    return trends.select(
        F.date_format("month_start", "yyyy-MM").alias("month"), "month_start", "year",
        F.col("month").alias("month_num"), "total_rentals", "avg_duration_min",
        "is_disrupted_month", "disruption_type", "duration_anomaly_flag", "mom_rental_change_pct",
        "season",
    ).orderBy(F.col("month_start").asc(), F.col("season").asc_nulls_last()).drop("season")


def rolling_bands(trends: DataFrame, window: int = 12, min_periods: int = 6, k: float = 3.0) -> DataFrame:
    """Trailing mean and k-sigma band of monthly rentals over ``window`` rows (the
    current one included); NULL until ``min_periods`` rows are in the frame."""
    w = month_order().rowsBetween(-(window - 1), 0)
    x = F.col("total_rentals").cast("double")
    enough = F.count(x).over(w) >= min_periods
    mean = F.when(enough, F.avg(x).over(w))
    std = F.when(enough, F.stddev_samp(x).over(w))
    return (trends.select("month_start", "season", "total_rentals",
                          mean.alias("rolling_mean"), std.alias("rolling_std"))
            .withColumn("upper_3sigma", F.col("rolling_mean") + k * F.col("rolling_std"))
            .withColumn("lower_3sigma", F.col("rolling_mean") - k * F.col("rolling_std"))
            .orderBy(F.col("month_start").asc(), F.col("season").asc_nulls_last()))


def disrupted_months(series: DataFrame) -> DataFrame:
    """Months with a rental on a disrupted day, labelled with the disruption type."""
    return series.where(F.col("is_disrupted_month")).select(
        "month", "month_start", "total_rentals",
        F.coalesce(F.col("disruption_type"), F.lit("Disruption")).alias("label"))


def duration_alert_months(series: DataFrame) -> DataFrame:
    """Months whose mean duration moved more than the alert ratio."""
    return series.where(F.col("duration_anomaly_flag")).select(
        "month", "month_start", "avg_duration_min", "total_rentals")


def flagged_months(series: DataFrame, kind: str) -> DataFrame:
    """``kind`` 'disrupted' or 'duration_alert': the flagged months of the series."""
    if kind == "disrupted":
        return disrupted_months(series)
    if kind == "duration_alert":
        return duration_alert_months(series)
    raise ValueError("kind must be 'disrupted' or 'duration_alert'")


def annual_kpis(trends: DataFrame) -> DataFrame:
    """Per year: rentals, plain mean of the monthly means (each monthly row weighs the
    same) and summed monthly bike counts (bike-months, not distinct bikes)."""
    t = tenths(F.col("avg_duration_min"))
    return (trends.groupBy("year").agg(
        F.sum("total_rentals").cast("long").alias("total_rentals"),
        rounded_ratio(F.sum(t), F.count(t) * 10, 1).alias("avg_duration_min"),
        F.sum("unique_bikes").cast("long").alias("unique_bikes"),
    ).orderBy("year"))


def yoy_monthly_change(fact: DataFrame) -> DataFrame:
    """Rentals per UTC month against the same month a year earlier."""
    m = fact.groupBy(month_start_date(F.col("start_date")).alias("month_start")).agg(
        F.count(F.lit(1)).alias("rentals"))
    prev = m.select(F.add_months("month_start", 12).alias("month_start"),
                    F.col("rentals").alias("prev_year_rentals"))
    return (m.join(prev, "month_start", "left")
            .select("month_start", "rentals", "prev_year_rentals",
                    rounded_ratio((F.col("rentals") - F.col("prev_year_rentals")) * 100,
                                  F.col("prev_year_rentals"), 1).alias("yoy_change_pct"))
            .orderBy("month_start"))


# Nightlife and segments --------------------------------------------------------

def night_by_weekday(fact: DataFrame) -> DataFrame:
    """Per weekday: rentals starting at midnight, at 2 a.m., and the mean duration of
    rentals starting 00:00-04:59 (1 dp)."""
    h = F.hour("start_date")
    night_h = F.when(h <= 4, hundredths(F.col("duration_min")))
    return (fact.groupBy(F.dayofweek("start_date").cast("long").alias("dow_num")).agg(
        F.count_if(h == 0).cast("long").alias("midnight_rentals"),
        F.count_if(h == 2).cast("long").alias("twoam_rentals"),
        rounded_ratio(F.sum(night_h), F.count(night_h) * 100, 1).alias("avg_nighttime_min"),
    ).select(_day_name(F.col("dow_num")).alias("day_name"), "dow_num", "midnight_rentals",
             "twoam_rentals", "avg_nighttime_min")
        .orderBy("dow_num"))


def _day_name(dow):
    """English weekday name of a weekday number (Sunday = 1); 2023-01-01 was a Sunday."""
    return F.date_format(F.date_add(F.lit("2023-01-01").cast("date"), (dow - 1).cast("int")), "EEEE")


def top_nightlife_stations(nightlife: DataFrame, n: int = 15, located_only: bool = False) -> DataFrame:
    """Stations by nightlife departures with the plain mean of their mean durations,
    rank and share of the leader."""
    d = nightlife.where(F.col("station_name").isNotNull())
    if located_only:
        d = d.where(F.col("latitude").isNotNull())
    t = tenths(F.col("avg_duration_min"))
    order = [F.col("total_nightlife_departures").desc(), F.col("station_name").asc_nulls_last(),
             F.col("latitude").asc_nulls_last(), F.col("longitude").asc_nulls_last()]
    top = (d.groupBy("station_name", "latitude", "longitude").agg(
        F.sum("departures").cast("long").alias("total_nightlife_departures"),
        rounded_ratio(F.sum(t), F.count(t) * 10, 1).alias("avg_duration_min"),
    ).orderBy(*order).limit(n))
    w = Window.orderBy(*order)
    return top.select(
        "station_name", "latitude", "longitude", "total_nightlife_departures", "avg_duration_min",
        F.row_number().over(w).cast("long").alias("rank"),
        (F.col("total_nightlife_departures") / F.max("total_nightlife_departures").over(_all_rows()))
        .alias("share_of_max"),
    ).orderBy("rank")


def segment_duration(fact: DataFrame) -> DataFrame:
    """Mean duration (1 dp) and trips per segment without over-cap rentals, with the
    plain mean of those means."""
    h = hundredths(F.col("duration_min"))
    seg = fact.where(~F.col("is_anomalous_duration")).groupBy("trip_segment").agg(
        rounded_ratio(F.sum(h), F.count(h) * 100, 1).alias("avg_min"),
        F.count(F.lit(1)).alias("trips"),
    )
    return (seg.select("trip_segment", "avg_min", "trips",
                       F.avg("avg_min").over(_all_rows()).alias("overall_mean_min"))
            .orderBy(F.col("avg_min").desc(), F.col("trip_segment").asc()))


# Fleet ---------------------------------------------------------------------------

def bike_extract(utilisation: DataFrame) -> DataFrame:
    return utilisation.where(F.col("bike_id").isNotNull()).select(
        "bike_id", "total_rentals", "total_hours_ridden", "avg_rentals_per_day",
        "active_lifespan_days", "has_workshop_record", "exceeds_retirement_threshold",
        "is_high_risk_no_maintenance", "model_category")


def risk_tier(high_risk: Column, over: Column) -> Column:
    """'High Risk', else 'Over Threshold', else 'Safe'; a NULL flag counts as false."""
    return (F.when(F.coalesce(high_risk, F.lit(False)), "High Risk")
            .when(F.coalesce(over, F.lit(False)), "Over Threshold")
            .otherwise("Safe"))


def bike_risk_tiers(bikes: DataFrame) -> DataFrame:
    return bikes.select("bike_id", "total_rentals", "total_hours_ridden",
                        risk_tier(F.col("is_high_risk_no_maintenance"),
                                  F.col("exceeds_retirement_threshold")).alias("risk_tier"))


def fleet_risk_summary(bikes: DataFrame) -> DataFrame:
    return bikes.agg(
        F.count(F.lit(1)).cast("long").alias("bikes"),
        F.count_if(F.col("exceeds_retirement_threshold")).cast("long").alias("over_threshold"),
        F.count_if(F.col("is_high_risk_no_maintenance")).cast("long").alias("high_risk"),
    )


def top_bikes(bikes: DataFrame, n: int = 15) -> DataFrame:
    return (bikes.orderBy(F.col("total_rentals").desc(), F.col("bike_id").asc()).limit(n)
            .select("bike_id", "total_rentals", "total_hours_ridden", "avg_rentals_per_day",
                    "active_lifespan_days", "has_workshop_record", "is_high_risk_no_maintenance"))


RISK_SORT_KEYS = ("bike_id", "total_rentals", "total_hours_ridden", "avg_rentals_per_day",
                  "active_lifespan_days")


def risk_register(bikes: DataFrame, search: str = "", high_only: bool = False,
                  sort: str = "total_rentals", ascending: bool = False, n: int = 50) -> DataFrame:
    """One page of the risk register: optional high-risk filter, id search, sort."""
    if sort not in RISK_SORT_KEYS:
        raise ValueError(f"sort must be one of {RISK_SORT_KEYS}")
    d = bikes
    if high_only:
        d = d.where(F.col("is_high_risk_no_maintenance"))
    term = search.strip()
    if term:
        d = d.where(F.col("bike_id").cast("string").contains(term))
    key = F.col(sort).asc_nulls_last() if ascending else F.col(sort).desc_nulls_last()
    return (d.orderBy(key, F.col("bike_id").asc()).limit(n)
            .select("bike_id", "total_rentals", "total_hours_ridden", "avg_rentals_per_day",
                    "active_lifespan_days", "has_workshop_record",
                    risk_tier(F.col("is_high_risk_no_maintenance"),
                              F.col("exceeds_retirement_threshold")).alias("risk_tier")))


def usage_histogram(bikes: DataFrame, measures: Sequence[str] = ("total_rentals", "total_hours_ridden"),
                    bins: int = 80) -> DataFrame:
    """Equal-width histograms, one per measure, NULLs skipped, empty bins kept.

    Bin i covers [lo + i*w, lo + (i+1)*w), the last also holding the maximum; a
    constant measure is widened by 0.5 on each side. Values are placed with the same
    arithmetic that produces the bin edges, so a value on an edge lands in the bin
    that starts there.
    """
    long_form = bikes.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures
    ]))).where(F.col("value").isNotNull())
    stats = long_form.groupBy("measure").agg(F.min("value").alias("_mn"), F.max("value").alias("_mx"))
    same = F.col("_mn") == F.col("_mx")
    stats = stats.select(
        "measure",
        F.when(same, F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("lo"),
        F.when(same, F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    # One row per measure: the broadcast side is bounded by len(measures).
    placed = long_form.join(F.broadcast(stats), "measure")
    lo, w = F.col("lo"), F.col("w")
    guess = F.floor((F.col("value") - lo) / w).cast("long")
    adj = (F.when(F.col("value") < lo + guess * w, guess - 1)
           .when(F.col("value") >= lo + (guess + 1) * w, guess + 1).otherwise(guess))
    placed = placed.select("measure", F.least(F.greatest(adj, F.lit(0)), F.lit(bins - 1)).alias("bin"))
    counts = placed.groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("bikes"))
    grid = stats.select("measure", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    grid = grid.select("measure", F.col("bin").cast("long").alias("bin"),
                       (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_start"),
                       (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_end"))
    return (grid.join(counts, ["measure", "bin"], "left")
            .select("measure", "bin", "bin_start", "bin_end",
                    F.coalesce(F.col("bikes"), F.lit(0)).cast("long").alias("bikes"))
            .orderBy("measure", "bin"))


def maintenance_summary(maintenance: DataFrame) -> DataFrame:
    """Workshop trips per workshop and stay bucket with the mean of the rounded hours
    and the longest stay in days."""
    t = tenths(F.col("duration_hours"))
    return (maintenance.groupBy("workshop_name", "maintenance_duration_bucket").agg(
        F.count(F.lit(1)).alias("trips"),
        rounded_ratio(F.sum(t), F.count(t) * 10, 1).alias("avg_hours"),
        F.max("duration_days").alias("max_days"),
    ).orderBy(F.col("workshop_name").asc(), F.col("trips").desc(),
              F.col("maintenance_duration_bucket").asc()))


STAY_BUCKETS = ["same_day", "short_term_1d+", "medium_term_7d+", "long_term_30d+"]


def maintenance_pivot(summary: DataFrame) -> DataFrame:
    """Workshop x stay-bucket trip counts, zero-filled."""
    p = summary.groupBy("workshop_name").pivot("maintenance_duration_bucket", STAY_BUCKETS).agg(F.sum("trips"))
    return p.select("workshop_name", *[F.coalesce(F.col(f"`{b}`"), F.lit(0)).cast("long").alias(b)
                                       for b in STAY_BUCKETS]).orderBy("workshop_name")


# Calendar studies ----------------------------------------------------------------

def daily_rentals(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Rentals per calendar day (0 when none) with day attributes and a trailing
    seven-day mean over calendar days."""
    days = dim_date.groupBy("date", "date_id").agg(
        F.first("is_weekend").alias("is_weekend"),
        F.bool_or("is_uk_bank_holiday").alias("is_uk_bank_holiday"),
        F.bool_or("is_disrupted_period").alias("is_disrupted_period"),
    )
    counts = fact.groupBy("date_id").agg(F.count(F.lit(1)).alias("rentals"))
    d = days.join(counts, "date_id", "left").select(
        "date", F.coalesce(F.col("rentals"), F.lit(0)).cast("long").alias("rentals"),
        "is_weekend", "is_uk_bank_holiday", "is_disrupted_period")
    # The calendar is a bounded set of days, so one ordered window over it is cheap.
    w = Window.orderBy("date").rowsBetween(-6, 0)
    return d.withColumn("rolling_7d_mean", F.avg(F.col("rentals").cast("double")).over(w)).orderBy("date")


def disruption_impact(daily: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per disruption type: mean daily rentals on its days against the mean of
    undisrupted, non-holiday days of the same calendar month and weekday."""
    ym = [F.year("date").alias("_y"), F.month("date").alias("_m"), F.dayofweek("date").alias("_dow")]
    base = (daily.where(~F.col("is_disrupted_period") & ~F.col("is_uk_bank_holiday"))
            .groupBy(*ym).agg(F.avg(F.col("rentals").cast("double")).alias("base")))
    typed = (dim_date.where(F.col("disruption_type").isNotNull())
             .select("date", "disruption_type").distinct())
    d = (typed.join(daily.select("date", "rentals"), "date")
         .select("disruption_type", "rentals", *ym)
         .join(base, ["_y", "_m", "_dow"]))
    agg = d.groupBy("disruption_type").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.col("rentals").cast("double")).alias("mean_rentals"),
        F.avg("base").alias("mean_baseline"),
    )
    return agg.withColumn("impact_pct", F.try_divide(
        (F.col("mean_rentals") - F.col("mean_baseline")) * 100, F.col("mean_baseline"))
    ).orderBy("disruption_type")


def holiday_demand_compare(daily: DataFrame) -> DataFrame:
    cls = (F.when(F.col("is_uk_bank_holiday"), "holiday")
           .when(F.col("is_weekend"), "weekend").otherwise("weekday"))
    return (daily.groupBy(cls.alias("day_class")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("rentals").cast("long").alias("total_rentals"),
    ).withColumn("mean_daily_rentals", F.col("total_rentals") / F.col("days")).orderBy("day_class"))


# Routes -------------------------------------------------------------------------

def one_way_trips(fact: DataFrame) -> DataFrame:
    """Fact rows with both station ids that are not round trips."""
    return fact.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
                      & ~F.col("is_round_trip"))


def top_destinations_per_station(fact: DataFrame, k: int = 5) -> DataFrame:
    """Per departure station, its k most frequent destinations and their share.

    Rentals are first counted per station pair (combined map-side); the ranking
    window then sees one row per destination, at most the number of stations."""
    pairs = one_way_trips(fact).groupBy("start_station_id", "end_station_id").agg(
        F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("start_station_id").orderBy(F.col("trips").desc(), F.col("end_station_id").asc())
    total = F.sum("trips").over(Window.partitionBy("start_station_id"))
    ranked = pairs.select("start_station_id", "end_station_id", "trips",
                          F.row_number().over(w).cast("long").alias("rank"),
                          (F.col("trips") / total).alias("share"))
    return (ranked.where(F.col("rank") <= k)
            .select("start_station_id", "rank", "end_station_id", "trips", "share")
            .orderBy("start_station_id", "rank"))


def route_asymmetry(fact: DataFrame) -> DataFrame:
    """Per unordered station pair, trips each way and (a_to_b - b_to_a) / total."""
    s, e = F.col("start_station_id"), F.col("end_station_id")
    agg = one_way_trips(fact).groupBy(F.least(s, e).alias("station_a"), F.greatest(s, e).alias("station_b")).agg(
        F.count_if(s < e).cast("long").alias("a_to_b"),
        F.count_if(s > e).cast("long").alias("b_to_a"),
    )
    total = F.col("a_to_b") + F.col("b_to_a")
    return agg.select("station_a", "station_b", "a_to_b", "b_to_a", total.alias("total_trips"),
                      ((F.col("a_to_b") - F.col("b_to_a")) / total).alias("asymmetry"))


def commute_corridors(routes: DataFrame, n: int = 20) -> DataFrame:
    """Station pairs ranked by morning plus evening commute trips."""
    seg = F.col("trip_segment")
    agg = routes.where(seg.isin("commute_am", "commute_pm")).groupBy(
        "start_station_id", "end_station_id").agg(
        F.coalesce(F.sum(F.when(seg == "commute_am", F.col("trip_count"))), F.lit(0)).cast("long").alias("am_trips"),
        F.coalesce(F.sum(F.when(seg == "commute_pm", F.col("trip_count"))), F.lit(0)).cast("long").alias("pm_trips"),
    ).withColumn("total_trips", F.col("am_trips") + F.col("pm_trips"))
    order = [F.col("total_trips").desc(), F.col("start_station_id").asc(), F.col("end_station_id").asc()]
    top = agg.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
                      "start_station_id", "end_station_id", "am_trips", "pm_trips",
                      "total_trips").orderBy("rank")


def station_daily_net_flow(fact: DataFrame, dim_station: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per station and day: departures (by start date), arrivals (by end date), net flow
    and whether it exceeds the station's docks. One scan, one aggregate."""
    moves = fact.select(F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.to_date("start_date").alias("date"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.when(F.col("end_date").isNotNull(), F.col("end_station_id")).alias("station_id"),
                 F.to_date("end_date").alias("date"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    ))).where(F.col("station_id").isNotNull())
    agg = moves.groupBy("station_id", "date").agg(
        F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))
    docks, _ = checked_broadcast(dim_station.select("station_id", "docks_count"), cfg=cfg)
    net = F.col("departures") - F.col("arrivals")
    return agg.join(docks, "station_id", "left").select(
        "station_id", "date", "departures", "arrivals", net.alias("net_flow"), "docks_count",
        (F.abs(net) > F.col("docks_count")).alias("exceeds_docks"))


def station_activity_span(fact: DataFrame, dim_station: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per listed station: departures, first and last, active days, and departures
    after a recorded removal (NULL when the station has no removal date)."""
    removal, _ = checked_broadcast(
        dim_station.select(F.col("station_id").alias("start_station_id"), F.col("removal_date").alias("_rm")),
        cfg=cfg)
    d = fact.where(F.col("start_station_id").isNotNull()).join(removal, "start_station_id", "left")
    day = F.to_date("start_date")
    agg = d.groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("start_date").alias("first_departure"),
        F.max("start_date").alias("last_departure"),
        F.count_distinct(day).alias("_days"),
        F.count_if(day > F.col("_rm")).alias("_after"),
    )
    out = dim_station.select("station_id", "removal_date").join(agg, "station_id", "left")
    return out.select(
        "station_id",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("departures"),
        "first_departure", "last_departure",
        F.coalesce(F.col("_days"), F.lit(0)).cast("long").alias("active_days"),
        "removal_date",
        F.when(F.col("removal_date").isNull(), F.lit(None).cast("long"))
        .otherwise(F.coalesce(F.col("_after"), F.lit(0)).cast("long")).alias("rentals_after_removal"),
    )


# Raw-data quality studies -------------------------------------------------------------

_FLAG_COUNTS = [
    ("incomplete_trips", "is_incomplete_trip"), ("invalid_durations", "is_invalid_duration"),
    ("end_before_start", "is_end_before_start"), ("maintenance_trips", "is_maintenance_trip"),
    ("maintenance_unknown", None), ("anomalous_durations", "is_anomalous_duration"),
    ("missing_end_ids", "is_missing_end_id"), ("ghost_ends", "is_ghost_end"),
    ("unknown_bikes", "is_unknown_bike"),
]


def hire_quality_by_month(staged: DataFrame) -> DataFrame:
    """Per start month: rows, rows carrying each staging flag, repaired and still
    missing start ids."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for out, flag in _FLAG_COUNTS:
        cond = F.col("is_maintenance_trip").isNull() if flag is None else F.col(flag)
        aggs.append(F.count_if(cond).cast("long").alias(out))
    aggs += [F.count_if(F.col("start_id_was_resolved")).cast("long").alias("resolved_starts"),
             F.count_if(F.col("start_station_id").isNull()).cast("long").alias("unresolved_starts")]
    return (staged.groupBy(month_start_date(F.col("start_date")).alias("start_month"))
            .agg(*aggs).orderBy("start_month"))


def unresolved_start_names(staged: DataFrame) -> DataFrame:
    """Start names whose missing id could not be repaired."""
    return (staged.where(F.col("start_station_id").isNull()).groupBy("start_station_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("start_date").alias("first_start"), F.max("start_date").alias("last_start"),
    ).orderBy(F.col("rows").desc(), F.col("start_station_name").asc_nulls_last()))


def station_name_history(trips: DataFrame) -> DataFrame:
    """Every (station id, name) seen on raw rentals, from either end, with first and
    last use and how many names the id carries."""
    sightings = trips.select("start_date", F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("start_station_name").alias("station_name")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("end_station_name").alias("station_name")),
    ))).where(F.col("station_id").isNotNull() & F.col("station_name").isNotNull())
    agg = sightings.groupBy("station_id", "station_name").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.min("start_date").alias("first_seen"), F.max("start_date").alias("last_seen"))
    return agg.withColumn("names_for_id", F.count(F.lit(1)).over(Window.partitionBy("station_id")).cast("long"))


def model_mix_by_month(staged: DataFrame) -> DataFrame:
    """Monthly rentals per bike model and each model's share of the month."""
    agg = (staged.where(F.col("bike_model").isNotNull())
           .groupBy(month_start_date(F.col("start_date")).alias("start_month"), "bike_model")
           .agg(F.count(F.lit(1)).alias("rentals")))
    return agg.withColumn("share", F.col("rentals") / F.sum("rentals").over(Window.partitionBy("start_month")))


# Deliveries ----------------------------------------------------------------------------

def duplicate_rental_report(trips: DataFrame, updates: DataFrame) -> DataFrame:
    """Rental ids delivered more than once, with copies per source and the number of
    distinct versions.

    The repeated ids are found first, from the ids alone; only their rows are compared.
    There, one aggregate collapses exact copies map-side (so even a huge group of copies
    shrinks before the shuffle) and a second one counts versions per id.
    """
    both = (trips.select(*RAW_COLUMNS, F.lit(1).alias("_raw"), F.lit(0).alias("_upd"))
            .unionByName(updates.select(*RAW_COLUMNS, F.lit(0).alias("_raw"), F.lit(1).alias("_upd"))))
    repeated = both.groupBy("rental_id").count().where("count > 1").select("rental_id")
    versions = both.join(repeated, "rental_id", "left_semi").groupBy(*RAW_COLUMNS).agg(F.sum("_raw").alias("_r"), F.sum("_upd").alias("_u"))
    per_id = versions.groupBy("rental_id").agg(
        F.sum("_r").cast("long").alias("in_raw"), F.sum("_u").cast("long").alias("in_updates"),
        F.count(F.lit(1)).cast("long").alias("versions"))
    return per_id.where(F.col("in_raw") + F.col("in_updates") > 1)


def late_delivery_report(trips: DataFrame, updates: DataFrame, mark) -> DataFrame:
    """Later-delivered rows starting before the high-water month ``mark`` (a date),
    per start month, split into new rentals and re-sent ones."""
    late = updates.where(F.col("start_date") < F.lit(mark).cast("timestamp")).select(
        "rental_id", month_start_date(F.col("start_date")).alias("start_month"))
    late_ids = late.select("rental_id").distinct()
    known = trips.select("rental_id").join(late_ids, "rental_id", "left_semi").distinct().withColumn(
        "_known", F.lit(True))
    j = late.join(known, "rental_id", "left")
    return (j.groupBy("start_month").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.count_if(F.col("_known").isNull()).cast("long").alias("new_rentals"),
        F.count_if(F.col("_known").isNotNull()).cast("long").alias("resent_rentals"),
    ).orderBy("start_month"))


def high_water_month(spark: SparkSession, trips: DataFrame, lookback_months: int = 0):
    """First day of the UTC month of the latest start, moved back ``lookback_months``;
    None for an empty table. Resolved to a literal before any write."""
    row = trips.agg(F.add_months(F.trunc(F.to_date(F.max("start_date")), "month"), -lookback_months)
                    .alias("m")).first()
    return None if row is None else row["m"]


def station_monthly_flow(fact: DataFrame) -> DataFrame:
    """Per station and UTC month: departures (by start month), arrivals (by end month,
    when the rental has an end time), net flow and imbalance %, unrounded. One scan
    emits a departure and an arrival per rental and one aggregate counts both."""
    moves = fact.select(F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"),
                 month_start_date(F.col("start_date")).alias("month_start"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.when(F.col("end_date").isNotNull(), F.col("end_station_id")).alias("station_id"),
                 month_start_date(F.col("end_date")).alias("month_start"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    ))).where(F.col("station_id").isNotNull())
    agg = moves.groupBy("station_id", "month_start").agg(
        F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))
    net = F.col("departures") - F.col("arrivals")
    return agg.select("station_id", "month_start", "departures", "arrivals", net.alias("net_flow"),
                      F.try_divide(net.cast("double") * 100, (F.col("departures") + F.col("arrivals")).cast("double"))
                      .alias("imbalance_pct"))
