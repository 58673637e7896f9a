"""The star schema of one data folder, built lazily.

``Model`` wires the operators together in dependency order. Each property is a lazy
DataFrame; only small intermediate tables (the name map and the station dimension)
are materialized, so that joins against them are broadcast on their real size and
executors lost later recompute from checkpoint storage rather than from raw data.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from velostar.config import DEFAULT, Config
from velostar.operators import cleaning, dimensions, facts, marts
from velostar.session import configure, materialize
from velostar.sources.readers import Sources


class Model:
    def __init__(self, spark: SparkSession, root: str, cfg: Config = DEFAULT,
                 trips: DataFrame | None = None, repair_ids: bool = True):
        self.spark = configure(spark)
        self.src = Sources(spark, root)
        self.cfg = cfg
        self._trips = trips
        # Without repair, staging needs no name map and so one pass less over the rentals.
        # For results that don't depend on start station ids.
        self.repair_ids = repair_ids

    # sources ------------------------------------------------------------------
    @property
    def trips(self) -> DataFrame:
        return self._trips if self._trips is not None else self.src.trips

    # staging ------------------------------------------------------------------
    @cached_property
    def name_map(self) -> DataFrame:
        return materialize(cleaning.station_name_map(self.trips))

    @cached_property
    def staged(self) -> DataFrame:
        if not self.repair_ids:
            return cleaning.normalise_and_flag(self.trips, self.cfg)
        return cleaning.stage_hires(self.trips, self.cfg, name_map=self.name_map, keep_map=False)

    @cached_property
    def staged_stations(self) -> DataFrame:
        return cleaning.stage_stations(self.src.stations)

    # dimensions ---------------------------------------------------------------
    @cached_property
    def calendar_input_rows(self) -> tuple[int, int]:
        """Row counts of the holiday and disruption tables (two small counts)."""
        return self.src.holidays.count(), self.src.disruptions.count()

    @cached_property
    def dim_date(self) -> DataFrame:
        h, e = self.calendar_input_rows
        return dimensions.build_dim_date(self.spark, self.src.holidays, self.src.disruptions, self.cfg, h, e)

    @property
    def dim_date_rows_bound(self) -> int:
        return dimensions.dim_date_row_bound(*self.calendar_input_rows, self.cfg)

    @cached_property
    def flows(self) -> DataFrame:
        return dimensions.station_flows(self.trips)

    @cached_property
    def dim_station(self) -> DataFrame:
        return materialize(dimensions.dim_station(self.staged_stations, self.flows, self.cfg))

    @cached_property
    def dim_bike(self) -> DataFrame:
        return dimensions.dim_bike(self.staged, self.cfg)

    # fact ---------------------------------------------------------------------
    @cached_property
    def fact(self) -> DataFrame:
        return facts.fact_rentals(self.staged, self.dim_date, self.cfg, self.dim_date_rows_bound)

    # marts --------------------------------------------------------------------
    @cached_property
    def station_demand(self) -> DataFrame:
        return marts.station_demand(self.fact, self.dim_station, self.cfg)

    @cached_property
    def monthly_kpis(self) -> DataFrame:
        return marts.monthly_kpis(self.fact, self.cfg)

    @cached_property
    def monthly_trends(self) -> DataFrame:
        return marts.monthly_trends(self.monthly_kpis, self.cfg)

    @cached_property
    def route_volume(self) -> DataFrame:
        return marts.route_volume(self.fact, self.dim_station, self.cfg)

    @cached_property
    def nightlife_demand(self) -> DataFrame:
        return marts.nightlife_demand(self.fact, self.dim_station, self.cfg)

    @cached_property
    def bike_utilisation(self) -> DataFrame:
        return marts.bike_utilisation_one_pass(self.staged, self.dim_date, self.cfg)

    @cached_property
    def maintenance_trips(self) -> DataFrame:
        return marts.maintenance_trips(self.staged)
