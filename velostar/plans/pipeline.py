"""The full build and the declared data checks.

``run_full_build`` publishes staging views, the three dimensions, the fact (by start
month) and the six marts in dependency order, then runs the 33 checks and stores
their results. Each published table is written once and read back, so later steps
read stored data rather than recomputing the lineage.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.config import DEFAULT, Config
from velostar.functions.calendar import SEASONS, SEGMENTS
from velostar.functions.rows import row_mark
from velostar.operators import dimensions, facts, quality
from velostar.plans.model import Model
from velostar.session import materialize
from velostar.sources import sinks
from velostar.sources.monthly import MonthlyTable

# Allowed values of the accepted-values checks.
DISRUPTION_TYPES = ["lockdown", "lockdown_ease", "royal_event", "bank_holiday", "strike"]
FLOW_ROLES = ["source", "sink", "balanced"]
MODEL_CATEGORIES = ["E-Bike", "Classic", "Unknown"]


def _counts(table: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Rows (check_name, failing_rows) for several checks of a table, from one pass over it."""
    names = list(measures)
    row = table.agg(*[measures[n].cast("long").alias(f"_{i}") for i, n in enumerate(names)])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.coalesce(f"_{i}", F.lit(0).cast("long")).alias("failing_rows"))
        for i, n in enumerate(names)])))


def declared_checks(raw_trips: DataFrame, raw_stations: DataFrame, objects: dict[str, DataFrame],
                    maintenance_ceiling: int = 2000) -> DataFrame:
    """The 33 checks as (check_name, failing_rows).

    Each table is read once for all checks on single rows, and once for each unique column.
    The maintenance ceiling fails with one row that holds the count.
    """
    tables = {"cycle_hire": raw_trips, "cycle_stations": raw_stations} | objects
    not_null = {"cycle_hire": ["rental_id", "start_date"], "cycle_stations": ["id"], "stg_cycle_hire": ["rental_id"],
                "stg_stations": ["id"], "dim_date": ["date_id", "date"], "dim_station": ["station_id"],
                "dim_bike": ["bike_id"],
                "fact_rentals": ["rental_id", "duration_sec", "trip_segment", "start_date", "date_id"]}
    unique = {"cycle_hire": ["rental_id"], "cycle_stations": ["id"], "stg_cycle_hire": ["rental_id"],
              "stg_stations": ["id"], "dim_date": ["date_id", "date"], "dim_station": ["station_id"],
              "dim_bike": ["bike_id"], "fact_rentals": ["rental_id"]}
    accepted = {"dim_date": {"season": SEASONS, "disruption_type": DISRUPTION_TYPES}, "dim_station": {"flow_role": FLOW_ROLES},
                "dim_bike": {"model_category": MODEL_CATEGORIES}, "fact_rentals": {"trip_segment": SEGMENTS}}
    parts = []
    for table, columns in not_null.items():
        measures = {f"not_null:{table}.{c}": F.count_if(F.col(c).isNull()) for c in columns}
        # A value outside the list fails once, however often it occurs.
        measures |= {f"accepted:{table}.{c}": F.count_distinct(F.when(~F.col(c).isin(list(values)), F.col(c)))
                     for c, values in accepted.get(table, {}).items()}
        if table == "fact_rentals":
            measures |= {"range:fact_rentals.duration_sec": F.count_if(F.col("duration_sec") < 1),
                         "time_order": F.count_if(quality.ends_before_start()),
                         "excluded_rows": F.sum(F.size(quality.broken_rules()))}
        parts.append(_counts(tables[table], measures))
        parts += [_counts(quality.check_unique(tables[table].select(c), c), {f"unique:{table}.{c}": F.count(F.lit(1))})
                  for c in unique[table]]
    parts.append(_counts(quality.check_maintenance_count(objects["mart_maintenance_trips"], maintenance_ceiling),
                         {"maintenance_count": F.count(F.lit(1))}))
    parts.append(_counts(quality.zero_dock_demand_stations(objects["mart_station_demand"]),
                         {"zero_dock_demand": F.count(F.lit(1))}))
    return reduce(DataFrame.unionByName, parts)


def run_data_checks(model: Model, objects: dict[str, DataFrame], out_path: str) -> DataFrame:
    """Run the checks, store the results as a table and return them."""
    report = declared_checks(model.src.trips, model.src.stations, objects, model.cfg.maintenance_ceiling) \
        .withColumn("passed", F.col("failing_rows") == 0)
    report.write.mode("overwrite").parquet(out_path)
    return model.spark.read.parquet(out_path)


def model_objects(model: Model) -> dict[str, DataFrame]:
    """The twelve published objects of a model, as lazy DataFrames."""
    return {
        "stg_cycle_hire": model.staged, "stg_stations": model.staged_stations,
        "dim_date": model.dim_date, "dim_station": model.dim_station, "dim_bike": model.dim_bike,
        "fact_rentals": model.fact,
        "mart_station_demand": model.station_demand, "mart_monthly_trends": model.monthly_trends,
        "mart_route_volume": model.route_volume, "mart_nightlife_demand": model.nightlife_demand,
        "mart_bike_utilisation": model.bike_utilisation, "mart_maintenance_trips": model.maintenance_trips,
    }


LAYER_OF = {
    "stg_cycle_hire": "staging", "stg_stations": "staging",
    "dim_date": "dimensions", "dim_station": "dimensions", "dim_bike": "dimensions",
    "fact_rentals": "facts",
    "mart_station_demand": "marts", "mart_monthly_trends": "marts", "mart_route_volume": "marts",
    "mart_nightlife_demand": "marts", "mart_bike_utilisation": "marts", "mart_maintenance_trips": "marts",
}


MARTS = [name for name, layer in LAYER_OF.items() if layer == "marts"]
log = logging.getLogger("velostar")


class RepeatedDates(RuntimeError):
    """The calendar repeats a date key, which would multiply fact rows."""


def report_repeated_dates(dim_date: DataFrame) -> int:
    """Log how many calendar dates occur more than once; the fact repeats their rentals."""
    repeated = dimensions.repeated_date_ids(dim_date).count()
    if repeated:
        log.warning("dim_date repeats %d date_id values; their rentals appear once per calendar row", repeated)
    return repeated


def run_full_build(spark: SparkSession, source_root: str, out_root: str, cfg: Config = DEFAULT,
                   fail_on_repeated_dates: bool = False) -> DataFrame:
    """Build and publish every object, run the checks, and report (layer, name, row_count).

    Repeated calendar dates are reported (a logged warning, and the
    ``unique:dim_date.date_id`` check) before the fact is written; with
    ``fail_on_repeated_dates`` the build stops there instead.
    """
    m = Model(spark, source_root, cfg)
    pub: dict[str, DataFrame] = {}
    pub["stg_cycle_hire"] = sinks.publish(m.staged, out_root, "staging", "stg_cycle_hire")
    pub["stg_stations"] = sinks.publish(m.staged_stations, out_root, "staging", "stg_stations")
    pub["dim_date"] = sinks.publish(m.dim_date, out_root, "dimensions", "dim_date")
    repeated = report_repeated_dates(pub["dim_date"])
    if repeated and fail_on_repeated_dates:
        raise RepeatedDates(f"dim_date repeats {repeated} date_id values")
    pub["dim_station"] = sinks.publish(m.dim_station, out_root, "dimensions", "dim_station")
    pub["dim_bike"] = sinks.publish(m.dim_bike, out_root, "dimensions", "dim_bike")
    # Downstream steps read the stored dimensions.
    m.__dict__["dim_date"] = pub["dim_date"]
    m.__dict__["dim_station"] = pub["dim_station"]
    m.__dict__["dim_bike"] = pub["dim_bike"]
    fact_path = sinks.table_path(out_root, "facts", "fact_rentals")
    sinks.write_fact(m.fact, fact_path)
    pub["fact_rentals"] = spark.read.parquet(fact_path).drop("start_month")
    pub["fact_rentals"].createOrReplaceTempView("fact_rentals")
    m.__dict__["fact"] = pub["fact_rentals"]
    for name in MARTS:
        pub[name] = sinks.publish(getattr(m, name.removeprefix("mart_")), out_root, "marts", name)
    run_data_checks(m, pub, f"{out_root.rstrip('/')}/checks/data_checks")
    rows = [(LAYER_OF[n], n, df.count()) for n, df in pub.items()]
    return spark.createDataFrame(rows, "layer string, name string, row_count long")


def apply_later_deliveries(spark: SparkSession, source_root: str, out_root: str, cfg: Config = DEFAULT) -> DataFrame:
    """Bring the published model up to date with late and corrected rentals.

    The latest version of every rental, however old, makes the new fact. The table
    ``fact_current_rentals`` keeps it by start month, and only months whose rows changed are
    rewritten. The dimensions and marts that depend on rentals are published again from the
    same rentals. Returns what the deliveries changed in each month. Every step leaves its
    last version current until the next one is complete, so the job can run again after a
    stop, and a second run gives the same tables.
    """
    first = Model(spark, source_root, cfg)
    hires = sinks.merge_current_hires(spark, first.src.trips, first.src.updates, f"{out_root.rstrip('/')}/current_hires")
    m = Model(spark, source_root, cfg, trips=hires.drop("load_batch"))
    report_repeated_dates(m.dim_date)
    table = MonthlyTable(spark, sinks.table_path(out_root, "facts", "fact_current_rentals"))
    log.info("rewrote the fact of %s", table.refresh(facts.with_start_month(m.fact)))
    stored = table.read()
    if stored is not None:
        m.fact = stored.select(*facts.FACT_COLUMNS)
    # Reading the stored fact costs less than deriving it once more.
    changes = materialize(facts.monthly_changes(first.fact, m.fact, row_mark(facts.FACT_COLUMNS)), "monthly-changes")
    m.dim_station = sinks.publish(m.dim_station, out_root, "dimensions", "dim_station")
    m.dim_bike = sinks.publish(m.dim_bike, out_root, "dimensions", "dim_bike")
    for name in MARTS:
        sinks.publish(getattr(m, name.removeprefix("mart_")), out_root, "marts", name)
    return changes
