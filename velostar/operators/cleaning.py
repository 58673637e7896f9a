"""Staging: normalise raw rentals and the station snapshot, repair start ids and flag
data-quality problems without dropping any row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.config import DEFAULT, Config
from velostar.functions.numeric import minutes_2dp
from velostar.operators.joins import checked_broadcast
from velostar.session import materialize

# Characters removed from both ends of the bike model.
WHITESPACE = " \t\n\r\f\u000b"

# Packing of (start time, station id) into one orderable decimal: ids are offset by
# 2**63 to be non-negative and occupy the low 20 decimal digits.
ID_SHIFT = 2**63
ID_SPAN = 10**20

STAGED_COLUMNS = [
    "rental_id", "bike_id", "bike_model", "start_date", "end_date",
    "start_station_id", "start_station_name", "start_id_was_resolved",
    "end_station_id", "end_station_name", "duration_sec", "duration_min",
    "is_incomplete_trip", "is_invalid_duration", "is_end_before_start",
    "is_maintenance_trip", "is_anomalous_duration", "is_missing_end_id",
    "is_ghost_end", "is_unknown_bike",
]


def station_name_map(trips: DataFrame) -> DataFrame:
    """Per start-station name, the id on its earliest rental (ties: smallest id).

    One aggregate with map-side combining instead of a window over all rentals, so a
    name carried by a huge share of rentals never lands whole in one task.
    """
    # (start_date, id) packed into one decimal so that "earliest, then smallest id" is a
    # plain minimum, which hash aggregation supports (a struct minimum would sort rows).
    shift = F.lit(str(ID_SHIFT)).cast("decimal(38,0)")
    key = (F.unix_micros("start_date").cast("decimal(38,0)") * F.lit(str(ID_SPAN)).cast("decimal(38,0)")
           + F.col("start_station_id").cast("decimal(38,0)") + shift)
    first = (trips.where(F.col("start_station_id").isNotNull() & F.col("start_station_name").isNotNull())
             .groupBy(F.col("start_station_name").alias("station_name"))
             .agg(F.min(key).alias("_k")))
    return first.select("station_name",
                        (F.pmod(F.col("_k"), F.lit(str(ID_SPAN)).cast("decimal(38,0)")) - shift)
                        .cast("long").alias("resolved_id"))


def resolve_start_station(trips: DataFrame, name_map: DataFrame, cfg: Config = DEFAULT,
                          map_is_small: bool | None = None, one_join: bool = False) -> DataFrame:
    """Fill a NULL start id from ``name_map`` by exact name; existing ids and all end ids
    are untouched. Adds ``start_id_was_resolved``.

    With a small map the lookup is a broadcast hash join and no rental moves. Otherwise
    only rentals lacking an id are shuffled to the map; the rest pass straight through.
    With ``one_join`` the plan is the same for every map, as a restarted stream needs it,
    and Spark chooses how to join.
    """
    if one_join:
        map_is_small = True
    elif map_is_small is None:
        _, map_is_small = checked_broadcast(name_map, cfg=cfg)
    m = name_map.select(F.col("station_name").alias("_map_name"), F.col("resolved_id").alias("_map_id"))

    def fill(df: DataFrame) -> DataFrame:
        return df.withColumns({
            "start_id_was_resolved": F.col("start_station_id").isNull() & F.col("_map_id").isNotNull(),
            "start_station_id": F.coalesce(F.col("start_station_id"), F.col("_map_id")),
        }).drop("_map_name", "_map_id")

    if map_is_small:
        joined = trips.join(
            m if one_join else F.broadcast(m),
            (F.col("start_station_name") == F.col("_map_name")) & F.col("start_station_id").isNull(),
            "left",
        )
        return fill(joined)
    with_id = trips.where(F.col("start_station_id").isNotNull()).withColumn(
        "start_id_was_resolved", F.lit(False))
    without = trips.where(F.col("start_station_id").isNull()).join(
        m, F.col("start_station_name") == F.col("_map_name"), "left")
    return with_id.unionByName(fill(without))


def workshop_match(name: Column, cfg: Config = DEFAULT) -> Column:
    """True when a name contains the workshop word in any case; NULL for a NULL name."""
    return F.lower(name).contains(cfg.workshop_word.lower())


def normalise_trips(trips: DataFrame) -> DataFrame:
    """Trim the bike model (blank becomes NULL), rename the duration to seconds, add
    minutes at 2 dp and drop the unused raw columns.

    Keeps ``start_id_was_resolved`` when present (see :func:`resolve_start_station`).
    """
    model = F.btrim(F.col("bike_model"), F.lit(WHITESPACE))
    resolved = (F.col("start_id_was_resolved") if "start_id_was_resolved" in trips.columns
                else F.lit(False))
    return trips.select(
        "rental_id", "bike_id",
        F.when(model == "", F.lit(None).cast("string")).otherwise(model).alias("bike_model"),
        "start_date", "end_date", "start_station_id", "start_station_name",
        resolved.alias("start_id_was_resolved"),
        "end_station_id", "end_station_name",
        F.col("duration").alias("duration_sec"),
        minutes_2dp(F.col("duration")).alias("duration_min"),
    )


def flag_trips(trips: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Add the eight quality flags to normalised rentals, in SQL three-valued logic;
    no row is dropped."""
    dur = F.col("duration_sec")
    end_name = F.col("end_station_name")
    end_id = F.col("end_station_id")
    is_workshop = workshop_match(end_name, cfg)
    is_workshop_blank_null = workshop_match(F.coalesce(end_name, F.lit("")), cfg)
    return trips.select(
        "*",
        (dur.isNull() & F.col("end_date").isNull()).alias("is_incomplete_trip"),
        F.coalesce(dur <= 0, F.lit(False)).alias("is_invalid_duration"),
        F.coalesce(F.col("end_date") < F.col("start_date"), F.lit(False)).alias("is_end_before_start"),
        is_workshop.alias("is_maintenance_trip"),
        ((dur > F.lit(cfg.duration_cap_sec)) & ~is_workshop_blank_null).alias("is_anomalous_duration"),
        (end_id.isNull() & end_name.isNotNull()).alias("is_missing_end_id"),
        (end_id.isNull() & end_name.isNull() & F.col("end_date").isNotNull()).alias("is_ghost_end"),
        F.col("bike_id").isNull().alias("is_unknown_bike"),
    )


def normalise_and_flag(trips: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """:func:`normalise_trips` then :func:`flag_trips`, in staging column order."""
    return flag_trips(normalise_trips(trips), cfg).select(*STAGED_COLUMNS)


def stage_hires(trips: DataFrame, cfg: Config = DEFAULT, name_map: DataFrame | None = None,
                keep_map: bool = True) -> DataFrame:
    """Staging view of raw rentals: one row per input row, ids repaired, flags added.

    The name map is computed from ``trips`` unless given, then materialized into
    checkpoint storage so that the broadcast decision rests on its real size.
    """
    if name_map is None:
        name_map = station_name_map(trips)
    if keep_map:
        name_map = materialize(name_map)
    resolved = resolve_start_station(trips, name_map, cfg)
    return normalise_and_flag(resolved, cfg).select(*STAGED_COLUMNS)


def stage_stations(stations: DataFrame) -> DataFrame:
    """Station snapshot with ``empty_docks`` and four capacity / lifecycle flags."""
    return stations.select(
        "id", "name", "installed", "latitude", "longitude", "locked", "bikes_count",
        "docks_count", F.col("nbEmptyDocks").alias("empty_docks"), "temporary",
        "terminal_name", "install_date", "removal_date",
        (F.col("docks_count") == 0).alias("has_capacity_error"),
        F.col("install_date").isNull().alias("install_date_unknown"),
        F.col("removal_date").isNotNull().alias("is_removed"),
        (~F.col("installed")).alias("is_not_installed"),
    )
