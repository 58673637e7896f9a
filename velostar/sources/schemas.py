"""Declared schemas of the source tables.

Readers check the stored columns against these before any work starts: a declared
column that is missing or has another type stops the job; extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, D, B = T.LongType(), T.StringType(), T.DoubleType(), T.BooleanType()
TS, DT = T.TimestampType(), T.DateType()


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRIPS = _schema(
    ("rental_id", L),
    ("duration", L),
    ("duration_ms", L),
    ("bike_id", L),
    ("bike_model", S),
    ("end_date", TS),
    ("end_station_id", L),
    ("end_station_name", S),
    ("start_date", TS),
    ("start_station_id", L),
    ("start_station_name", S),
    ("end_station_logical_terminal", L),
    ("start_station_logical_terminal", L),
    ("end_station_priority_id", L),
)

RAW_COLUMNS = TRIPS.fieldNames()

TRIP_UPDATES = T.StructType(
    list(TRIPS.fields)
    + [T.StructField("load_batch", L, True), T.StructField("loaded_at", TS, True)]
)

STATIONS = _schema(
    ("id", L),
    ("installed", B),
    ("latitude", D),
    ("locked", S),
    ("longitude", D),
    ("name", S),
    ("bikes_count", L),
    ("docks_count", L),
    ("nbEmptyDocks", L),
    ("temporary", B),
    ("terminal_name", S),
    ("install_date", DT),
    ("removal_date", DT),
)

SNAPSHOTS = _schema(
    ("station_id", L),
    ("snapshot_at", TS),
    ("installed", B),
    ("bikes_count", L),
    ("docks_count", L),
    ("nbEmptyDocks", L),
)

HOLIDAYS = _schema(("holiday_date", DT), ("holiday_name", S))

DISRUPTIONS = _schema(
    ("event_date", DT),
    ("event_name", S),
    ("event_type", S),
    ("expected_impact", S),
)

# Timestamp columns may be stored with or without a zone; both are read as instants.
_TIMESTAMP_ALIASES = {T.TimestampType().simpleString(), T.TimestampNTZType().simpleString()}


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def check_columns(actual: T.StructType, declared: T.StructType, table: str) -> None:
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in stored:
            problems.append(f"missing column {f.name}")
            continue
        got = stored[f.name].simpleString()
        want = f.dataType.simpleString()
        if got != want and not (got in _TIMESTAMP_ALIASES and want in _TIMESTAMP_ALIASES):
            problems.append(f"column {f.name} is {got}, expected {want}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
