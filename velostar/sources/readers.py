"""Readers for the six source tables.

Each reader scans Parquet (or CSV for the hand-kept calendar tables), validates the
declared columns and returns exactly those columns with their declared types, so
Catalyst can prune the scan to whatever a query actually uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostar.sources import schemas

TABLES = {
    "trips": "cycle_hire",
    "updates": "cycle_hire_updates",
    "stations": "cycle_stations",
    "snapshots": "station_snapshots",
    "holidays": "uk_bank_holidays",
    "disruptions": "external_events",
}


def _read(spark: SparkSession, path: str, declared: T.StructType, table: str) -> DataFrame:
    if path.endswith(".csv"):
        df = spark.read.schema(declared).option("header", True).csv(path)
    else:
        df = spark.read.parquet(path)
    schemas.check_columns(df.schema, declared, table)
    cols = []
    for f in declared.fields:
        c = F.col(f.name)
        if df.schema[f.name].dataType != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Raw rentals (14 declared columns)."""
    return _read(spark, path, schemas.TRIPS, "cycle_hire")


def read_trip_updates(spark: SparkSession, path: str) -> DataFrame:
    """Later deliveries of rentals: the raw columns plus load_batch and loaded_at."""
    return _read(spark, path, schemas.TRIP_UPDATES, "cycle_hire_updates")


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """Docking-station snapshot."""
    return _read(spark, path, schemas.STATIONS, "cycle_stations")


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Repeated snapshots of all docking stations."""
    return _read(spark, path, schemas.SNAPSHOTS, "station_snapshots")


def read_holidays(spark: SparkSession, path: str) -> DataFrame:
    """Bank-holiday dates."""
    return _read(spark, path, schemas.HOLIDAYS, "uk_bank_holidays")


def read_disruptions(spark: SparkSession, path: str) -> DataFrame:
    """Dated external events with name, type and expected impact."""
    return _read(spark, path, schemas.DISRUPTIONS, "external_events")


@dataclass
class Sources:
    """The source tables of one data folder, read lazily."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}.parquet"

    @property
    def trips(self) -> DataFrame:
        return read_trips(self.spark, self.path(TABLES["trips"]))

    @property
    def updates(self) -> DataFrame:
        return read_trip_updates(self.spark, self.path(TABLES["updates"]))

    @property
    def stations(self) -> DataFrame:
        return read_stations(self.spark, self.path(TABLES["stations"]))

    @property
    def snapshots(self) -> DataFrame:
        return read_snapshots(self.spark, self.path(TABLES["snapshots"]))

    @property
    def holidays(self) -> DataFrame:
        return read_holidays(self.spark, self.path(TABLES["holidays"]))

    @property
    def disruptions(self) -> DataFrame:
        return read_disruptions(self.spark, self.path(TABLES["disruptions"]))
