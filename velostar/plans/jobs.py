"""Runnable jobs: one function per query, each taking a session and the folder that
holds the source tables, and returning a DataFrame.

Jobs build what they need from the raw tables through :class:`Model`, with the
default parameters. Jobs that store data (the incremental fact, the current-rentals
table, the full build, the dashboard export) write under a new folder in the
shared checkpoint directory and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.config import DEFAULT, Config
from velostar.operators import analyses as A
from velostar.operators import approx, backtest, cleaning, dimensions, graph, marts, medians, modeling, occupancy, planning, quality, sequences
from velostar.operators import service_life, snapshots, summaries
from velostar.operators.facts import FACT_COLUMNS, customer_trips
from velostar.plans import pipeline
from velostar.plans.model import Model
from velostar.session import configure, materialize, published_folder, run_folder
from velostar.sources import sinks, station_blocks
from velostar.sources.hire_versions import HireVersions
from velostar.sources.monthly import MonthlyTable
from velostar.sources.readers import Sources
from velostar.sources.schemas import RAW_COLUMNS


def _m(spark: SparkSession, sf_dir: str, cfg: Config = DEFAULT, trips: DataFrame | None = None) -> Model:
    return Model(spark, sf_dir, cfg, trips)


def _without_repair(spark: SparkSession, sf_dir: str) -> Model:
    """For results that no start station id enters: staging skips their repair."""
    return Model(spark, sf_dir, repair_ids=False)


def _store(df: DataFrame, sf_dir: str, layer: str, name: str) -> DataFrame:
    """Replace the published table of this source folder and return what was stored."""
    return sinks.publish(df, published_folder(df.sparkSession, sf_dir), layer, name)


# Staging and dimensions ---------------------------------------------------------

def stage_hires(spark, sf_dir):
    staged = _m(spark, sf_dir).staged
    staged.createOrReplaceTempView("stg_cycle_hire")
    return staged


def station_name_map(spark, sf_dir):
    return cleaning.station_name_map(_m(spark, sf_dir).trips)


def stage_stations(spark, sf_dir):
    staged = _m(spark, sf_dir).staged_stations
    staged.createOrReplaceTempView("stg_stations")
    return staged


def build_dim_date(spark, sf_dir):
    return _store(_m(spark, sf_dir).dim_date, sf_dir, "dimensions", "dim_date")


def station_flows(spark, sf_dir):
    return _m(spark, sf_dir).flows


def build_dim_station(spark, sf_dir):
    return _store(_m(spark, sf_dir).dim_station, sf_dir, "dimensions", "dim_station")


def build_dim_bike(spark, sf_dir):
    return _store(_without_repair(spark, sf_dir).dim_bike, sf_dir, "dimensions", "dim_bike")


def build_fact_rentals(spark, sf_dir):
    """Replace the stored fact, by start month, after reporting repeated calendar dates."""
    m = _m(spark, sf_dir)
    pipeline.report_repeated_dates(m.dim_date)
    path = sinks.table_path(published_folder(spark, sf_dir), "facts", "fact_rentals")
    sinks.write_fact(m.fact, path)
    return spark.read.parquet(path).select(*FACT_COLUMNS)


# Marts ------------------------------------------------------------------------------

def build_station_demand(spark, sf_dir):
    return _store(_m(spark, sf_dir).station_demand, sf_dir, "marts", "mart_station_demand")


def build_monthly_trends(spark, sf_dir):
    return _store(_m(spark, sf_dir).monthly_trends, sf_dir, "marts", "mart_monthly_trends")


def build_route_volume(spark, sf_dir):
    return _store(_m(spark, sf_dir).route_volume, sf_dir, "marts", "mart_route_volume")


def build_nightlife_demand(spark, sf_dir):
    return _store(_m(spark, sf_dir).nightlife_demand, sf_dir, "marts", "mart_nightlife_demand")


def nightlife_routes(spark, sf_dir):
    return marts.nightlife_routes(_m(spark, sf_dir).fact)


def build_bike_utilisation(spark, sf_dir):
    return _store(_without_repair(spark, sf_dir).bike_utilisation, sf_dir, "marts", "mart_bike_utilisation")


def build_maintenance_trips(spark, sf_dir):
    return _store(_without_repair(spark, sf_dir).maintenance_trips, sf_dir, "marts", "mart_maintenance_trips")


def build_incomplete_trips(spark, sf_dir):
    return _store(sequences.incomplete_trips(_m(spark, sf_dir).staged), sf_dir, "marts", "mart_incomplete_trips")


def _monthly(spark, sf_dir, name):
    return MonthlyTable(spark, sinks.table_path(published_folder(spark, sf_dir), "marts", name))


def route_volume_by_month(spark, sf_dir):
    """Bring the stored monthly route counts up to date and return all of them."""
    counts = materialize(summaries.route_months(_m(spark, sf_dir).fact), "route-months")
    table = _monthly(spark, sf_dir, "mart_route_months")
    table.refresh(counts)
    stored = table.read()
    return (counts if stored is None else stored).select("start_month", "start_station_id", "end_station_id", "trip_count")


def period_kpis(spark, sf_dir):
    """Bring the stored monthly summaries up to date and answer all periods from them."""
    months = materialize(summaries.month_summaries(_m(spark, sf_dir).fact), "month-summaries")
    table = _monthly(spark, sf_dir, "mart_month_summaries")
    table.refresh(months, marked=[summaries.CONTENT])
    stored = table.read()
    return summaries.period_kpis(months if stored is None else stored)


def index_fact_by_station(spark, sf_dir):
    """Store the copy of the fact that is cut by station, and report how little of it a search reads."""
    path = sinks.table_path(published_folder(spark, sf_dir), "facts", "fact_rentals_by_station")
    station_blocks.store_by_stations(_m(spark, sf_dir).fact, path)
    return station_blocks.block_reads(spark, station_blocks.current_version(spark, path))


# Demand and stations ------------------------------------------------------------------

def hourly_demand(spark, sf_dir):
    return A.hourly_demand(_m(spark, sf_dir).station_demand)


def hourly_demand_pivot(spark, sf_dir):
    return A.hourly_demand_pivot(A.hourly_demand(_m(spark, sf_dir).station_demand))


def segment_share(spark, sf_dir):
    return A.segment_share(_without_repair(spark, sf_dir).fact)


def top_imbalanced_stations(spark, sf_dir):
    return A.top_imbalanced_stations(_m(spark, sf_dir).dim_station, DEFAULT.top_n)


def station_hourly_net_flow(spark, sf_dir):
    """Hourly net flow of the strongest source and the strongest sink station."""
    m = _m(spark, sf_dir)
    return A.station_hourly_net_flow(m.station_demand, A.extreme_stations(m.dim_station))


def redistribution_priority(spark, sf_dir):
    return A.redistribution_priority(_m(spark, sf_dir).dim_station)


def station_flow_extract(spark, sf_dir):
    return A.station_flow_extract(_m(spark, sf_dir).dim_station)


def mark_top_stations(spark, sf_dir):
    return A.mark_top_stations(A.station_flow_extract(_m(spark, sf_dir).dim_station), DEFAULT.top_n)


def hourly_week_heatmap(spark, sf_dir):
    return A.hourly_week_heatmap(_without_repair(spark, sf_dir).fact)


def station_daily_net_flow(spark, sf_dir):
    m = _m(spark, sf_dir)
    return A.station_daily_net_flow(m.fact, m.dim_station)


def station_activity_span(spark, sf_dir):
    m = _m(spark, sf_dir)
    return A.station_activity_span(m.fact, m.dim_station)


# Capacity and stock over time ---------------------------------------------------------

def _snapshots(spark, sf_dir):
    return Sources(configure(spark), sf_dir).snapshots


def build_station_history(spark, sf_dir):
    return _store(snapshots.station_history(_snapshots(spark, sf_dir)), sf_dir, "dimensions", "dim_station_history")


def station_daily_availability(spark, sf_dir):
    return snapshots.station_daily_availability(_snapshots(spark, sf_dir))


def station_outages(spark, sf_dir):
    return snapshots.station_outages(_snapshots(spark, sf_dir))


def _current_staged(spark, sf_dir):
    """Staging over the latest version of every rental."""
    src = Sources(configure(spark), sf_dir)
    hires = materialize(sinks.current_hires(src.trips, src.updates).drop("load_batch"), "current-hires")
    return _m(spark, sf_dir, trips=hires).staged


def station_stock_balance(spark, sf_dir):
    """Every current rental counts, also faulty ones and those that end at a workshop."""
    return snapshots.station_stock_balance(_snapshots(spark, sf_dir), _current_staged(spark, sf_dir))


def unmet_demand(spark, sf_dir):
    return snapshots.unmet_demand(_snapshots(spark, sf_dir), customer_trips(_current_staged(spark, sf_dir)))


def hires_in_progress_by_hour(spark, sf_dir):
    return occupancy.in_progress_by_hour(occupancy.rental_spans(customer_trips(_without_repair(spark, sf_dir).staged)))


# Seasonality and calendar ------------------------------------------------------------

def monthly_series(spark, sf_dir):
    return A.monthly_series(_m(spark, sf_dir).monthly_trends)


def rolling_bands(spark, sf_dir):
    c = DEFAULT
    return A.rolling_bands(_m(spark, sf_dir).monthly_trends, c.band_window, c.band_min_periods, c.band_k)


def disrupted_months(spark, sf_dir):
    return A.disrupted_months(A.monthly_series(_m(spark, sf_dir).monthly_trends))


def duration_alert_months(spark, sf_dir):
    return A.duration_alert_months(A.monthly_series(_m(spark, sf_dir).monthly_trends))


def annual_kpis(spark, sf_dir):
    return A.annual_kpis(_m(spark, sf_dir).monthly_trends)


def yoy_monthly_change(spark, sf_dir):
    return A.yoy_monthly_change(_without_repair(spark, sf_dir).fact)


def daily_rentals(spark, sf_dir):
    m = _without_repair(spark, sf_dir)
    return A.daily_rentals(m.fact, m.dim_date)


def disruption_impact(spark, sf_dir):
    m = _without_repair(spark, sf_dir)
    return A.disruption_impact(A.daily_rentals(m.fact, m.dim_date), m.dim_date)


def holiday_demand_compare(spark, sf_dir):
    m = _without_repair(spark, sf_dir)
    return A.holiday_demand_compare(A.daily_rentals(m.fact, m.dim_date))


# Nightlife and segments -----------------------------------------------------------------

def night_by_weekday(spark, sf_dir):
    return A.night_by_weekday(_without_repair(spark, sf_dir).fact)


def top_nightlife_stations(spark, sf_dir):
    return A.top_nightlife_stations(_m(spark, sf_dir).nightlife_demand, DEFAULT.top_n)


def segment_duration(spark, sf_dir):
    return A.segment_duration(_without_repair(spark, sf_dir).fact)


# Fleet ------------------------------------------------------------------------------------

def _bikes(spark, sf_dir):
    return A.bike_extract(_without_repair(spark, sf_dir).bike_utilisation)


def bike_extract(spark, sf_dir):
    return _bikes(spark, sf_dir)


def bike_usage_histogram(spark, sf_dir):
    return A.usage_histogram(_bikes(spark, sf_dir), bins=DEFAULT.histogram_bins)


def fleet_risk_summary(spark, sf_dir):
    return A.fleet_risk_summary(_bikes(spark, sf_dir))


def top_bikes(spark, sf_dir):
    return A.top_bikes(_bikes(spark, sf_dir), DEFAULT.top_n)


def bike_risk_tiers(spark, sf_dir):
    return A.bike_risk_tiers(_bikes(spark, sf_dir))


def risk_register(spark, sf_dir):
    return A.risk_register(_bikes(spark, sf_dir), n=DEFAULT.page_size)


def maintenance_summary(spark, sf_dir):
    return A.maintenance_summary(_without_repair(spark, sf_dir).maintenance_trips)


def bike_relocations(spark, sf_dir):
    return sequences.bike_relocations(_m(spark, sf_dir).fact)


def bike_idle_gaps(spark, sf_dir):
    return sequences.bike_idle_gaps(_m(spark, sf_dir).fact)


def rides_until_workshop(spark, sf_dir):
    m = _without_repair(spark, sf_dir)
    return service_life.rides_until_workshop(m.staged, m.dim_bike)


def model_mix_by_month(spark, sf_dir):
    return A.model_mix_by_month(_without_repair(spark, sf_dir).staged)


# Routes --------------------------------------------------------------------------------------

def top_destinations_per_station(spark, sf_dir):
    return A.top_destinations_per_station(_m(spark, sf_dir).fact)


def route_asymmetry(spark, sf_dir):
    return A.route_asymmetry(_m(spark, sf_dir).fact)


def commute_corridors(spark, sf_dir):
    return A.commute_corridors(_m(spark, sf_dir).route_volume)


def station_flow_rank(spark, sf_dir):
    return graph.station_flow_rank(_m(spark, sf_dir).fact)


def route_graph_components(spark, sf_dir):
    return graph.route_graph_components(_m(spark, sf_dir).fact)


def route_medians_exact(spark, sf_dir):
    return medians.route_medians(_m(spark, sf_dir).fact)


# Approximate ----------------------------------------------------------------------------------

def approx_route_median_duration(spark, sf_dir):
    m = _m(spark, sf_dir)
    return approx.approx_route_volume(m.fact, m.dim_station)


def approx_monthly_unique_bikes(spark, sf_dir):
    return approx.approx_monthly_unique_bikes(_m(spark, sf_dir).fact)


def approx_top_routes(spark, sf_dir):
    return approx.approx_top_routes(_m(spark, sf_dir).fact)


def approx_duration_percentiles(spark, sf_dir):
    return approx.approx_duration_percentiles(_without_repair(spark, sf_dir).fact)


# Checks ------------------------------------------------------------------------------------------

def check_maintenance_count(spark, sf_dir):
    return quality.check_maintenance_count(_without_repair(spark, sf_dir).maintenance_trips, DEFAULT.maintenance_ceiling)


def check_time_order(spark, sf_dir):
    return quality.check_time_order(_without_repair(spark, sf_dir).fact)


def fact_rule_violations(spark, sf_dir):
    return quality.fact_rule_violations(_without_repair(spark, sf_dir).fact)


def zero_dock_demand_stations(spark, sf_dir):
    return quality.zero_dock_demand_stations(_m(spark, sf_dir).station_demand)


def run_data_checks(spark, sf_dir):
    m = _m(spark, sf_dir)
    m.fact = materialize(m.fact, "fact")    # many checks and two marts read it
    return pipeline.run_data_checks(m, pipeline.model_objects(m), run_folder(spark, "checks") + "/data_checks")


# Raw-data quality and deliveries -------------------------------------------------------------------

def hire_quality_by_month(spark, sf_dir):
    return A.hire_quality_by_month(_m(spark, sf_dir).staged)


def unresolved_start_names(spark, sf_dir):
    return A.unresolved_start_names(_m(spark, sf_dir).staged)


def station_name_history(spark, sf_dir):
    return A.station_name_history(_m(spark, sf_dir).trips)


def duplicate_rental_report(spark, sf_dir):
    src = Sources(configure(spark), sf_dir)
    return A.duplicate_rental_report(src.trips, src.updates)


def late_delivery_report(spark, sf_dir):
    src = Sources(configure(spark), sf_dir)
    mark = A.high_water_month(spark, src.trips)
    return A.late_delivery_report(src.trips, src.updates, mark)


# Stored results ------------------------------------------------------------------------------------

def load_fact_incremental(spark, sf_dir):
    """Run 1 loads cycle_hire; run 2 appends the later deliveries by start month."""
    src = Sources(configure(spark), sf_dir)
    target = run_folder(spark, "fact") + "/fact_rentals"
    sinks.load_fact_incremental(spark, src.trips, src.holidays, src.disruptions, target)
    both = src.trips.unionByName(src.updates.drop("load_batch", "loaded_at"))
    sinks.load_fact_incremental(spark, both, src.holidays, src.disruptions, target)
    return spark.read.parquet(target).select(*FACT_COLUMNS, F.col("start_month").cast("date"))


def current_hires(spark, sf_dir):
    src = Sources(configure(spark), sf_dir)
    return sinks.merge_current_hires(spark, src.trips, src.updates, published_folder(spark, sf_dir) + "/current_hires")


def build_hire_versions(spark, sf_dir):
    """Take in the deliveries that the stored versions lack, and return all versions."""
    src = Sources(configure(spark), sf_dir)
    table = HireVersions(spark, sinks.table_path(published_folder(spark, sf_dir), "facts", "hire_versions"))
    table.take_in(src.trips, src.updates)
    return table.read().select(*RAW_COLUMNS, "from_batch", "known_from", "to_batch")


def apply_later_deliveries(spark, sf_dir):
    return pipeline.apply_later_deliveries(spark, sf_dir, published_folder(spark, sf_dir))


def run_full_build(spark, sf_dir):
    return pipeline.run_full_build(spark, sf_dir, run_folder(spark, "build"))


def dashboard_datasets(m: Model) -> dict[str, DataFrame]:
    return {
        "demand": A.hourly_demand(m.station_demand),
        "stations": A.station_flow_extract(m.dim_station),
        "monthly": A.monthly_series(m.monthly_trends),
        "nightlife_dow": A.night_by_weekday(m.fact).select("day_name", "dow_num", "midnight_rentals"),
        "nightlife_stations": A.top_nightlife_stations(m.nightlife_demand, DEFAULT.top_n, located_only=True),
        "bikes": A.bike_extract(m.bike_utilisation),
    }


def export_dashboard_datasets(spark, sf_dir):
    return sinks.export_datasets(dashboard_datasets(_m(spark, sf_dir)), published_folder(spark, sf_dir) + "/export")


# Models and planning ---------------------------------------------------------------------

def station_profile_clusters(spark, sf_dir):
    return modeling.station_profile_clusters(modeling.hourly_departures(_m(spark, sf_dir).fact))


def monthly_demand_forecast(spark, sf_dir):
    m = _m(spark, sf_dir)
    last_day = m.trips.agg(F.to_date(F.max("start_date"))).first()[0]
    return modeling.monthly_demand_forecast(m.monthly_trends, last_day)


def station_hourly_demand_forecast(spark, sf_dir):
    m = _m(spark, sf_dir)
    return modeling.station_hourly_demand_forecast(m.fact, m.dim_date,
                                                   max_calendar_days=dimensions.calendar_days(m.cfg))


def demand_forecast_backtest(spark, sf_dir):
    m = _m(spark, sf_dir)
    return backtest.forecast_backtest(m.fact, m.dim_date)


def workshop_visit_risk(spark, sf_dir):
    m = _m(spark, sf_dir)
    return modeling.workshop_visit_risk(m.fact, m.staged)


def rebalancing_plan(spark, sf_dir):
    m = _m(spark, sf_dir)
    return planning.rebalancing_plan(m.dim_station, m.fact)


def maintenance_pivot(spark, sf_dir):
    return A.maintenance_pivot(A.maintenance_summary(_without_repair(spark, sf_dir).maintenance_trips))


def station_monthly_flow(spark, sf_dir):
    return A.station_monthly_flow(_m(spark, sf_dir).fact)


def relocation_flows(spark, sf_dir):
    return sequences.relocation_flows(_m(spark, sf_dir).fact)
