"""Builders for small hand-made tables with the declared source schemas.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from velostar.sources import schemas

UTC = dt.timezone.utc


def ts(y, mo, d, h=0, mi=0, s=0) -> dt.datetime:
    return dt.datetime(y, mo, d, h, mi, s)


def trip(rental_id, start, duration=600, *, end=..., bike_id=1, bike_model=None, start_id=1,
         start_name=..., end_id=2, end_name=...) -> dict:
    """A raw rental row; end time defaults to start + duration, names to 'Station <id>'."""
    if end is ...:
        end = None if duration is None else start + dt.timedelta(seconds=duration)
    if start_name is ...:
        start_name = None if start_id is None else f"Station {start_id}"
    if end_name is ...:
        end_name = None if end_id is None else f"Station {end_id}"
    return dict(rental_id=rental_id, duration=duration, duration_ms=None, bike_id=bike_id,
                bike_model=bike_model, end_date=end, end_station_id=end_id, end_station_name=end_name,
                start_date=start, start_station_id=start_id, start_station_name=start_name,
                end_station_logical_terminal=None, start_station_logical_terminal=None,
                end_station_priority_id=None)


def trips_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    cols = schemas.TRIPS.fieldNames()
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schemas.TRIPS)


def station(id_, lat=51.5, lon=-0.1, docks=20, name=..., installed=True, removal=None) -> dict:
    return dict(id=id_, installed=installed, latitude=lat, locked="false", longitude=lon,
                name=f"Station {id_}" if name is ... else name, bikes_count=5, docks_count=docks,
                nbEmptyDocks=docks - 5 if docks else 0, temporary=False, terminal_name=f"{id_:06d}",
                install_date=dt.date(2010, 1, 1), removal_date=removal)


def stations_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    cols = schemas.STATIONS.fieldNames()
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schemas.STATIONS)


def holidays_df(spark, dates=()) -> DataFrame:
    return spark.createDataFrame([(d, "Holiday") for d in dates], schemas.HOLIDAYS)


def events_df(spark, rows=()) -> DataFrame:
    return spark.createDataFrame(list(rows), schemas.DISRUPTIONS)
