"""Sinks: published layers, the month-partitioned fact with its incremental load, the
current-rentals table and the dashboard record sets.

Writes go through Spark's committers only. Files are replaced by overwrite modes
(whole tables or, for the fact, whole month partitions); nothing here deletes paths.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from velostar.config import DEFAULT, Config
from velostar.operators import cleaning, dimensions, facts
from velostar.sources.schemas import RAW_COLUMNS

# Neighbouring station ids that are stored together within a month.
STATION_BAND = 50
LAYERS = ("staging", "dimensions", "facts", "marts")
log = logging.getLogger("velostar")


class SchemaChanged(ValueError):
    """An increment's columns or types differ from the stored fact."""


def try_read(spark: SparkSession, fmt: str, path: str) -> DataFrame | None:
    """Read a stored table, or None when the path is missing or holds no data files."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as e:
        cond = e.getCondition() or ""
        if cond in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA") or "does not exist" in str(e):
            return None
        raise


def read_pointer(spark: SparkSession, path: str) -> list[Row]:
    """The rows of the latest version of a pointer table; none if there is no version yet."""
    stored = try_read(spark, "json", path)
    if stored is None or "number" not in stored.columns:
        return []
    latest = stored.agg(F.max("number")).first()[0]
    return stored.where(F.col("number") == latest).collect()


def append_pointer(spark: SparkSession, path: str, rows: list[tuple], schema: str) -> None:
    """Add the next version of a small pointer table, as one new file.

    Earlier versions are never touched, so a write that fails leaves the last one current.
    """
    before = read_pointer(spark, path)
    number = before[0]["number"] + 1 if before else 1
    (spark.createDataFrame([(number, *r) for r in rows], f"number long, {schema}").coalesce(1)
     .write.mode("append").option("ignoreNullFields", False).json(path))


def table_path(root: str, layer: str, name: str) -> str:
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer}")
    return f"{root.rstrip('/')}/{layer}/{name}"


def publish(df: DataFrame, root: str, layer: str, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` in its layer.

    Staging is a view (registered, never stored). Dimensions and marts are stored as a new
    version in their layer's folder, and then the table's pointer moves to it. So a stop
    midway leaves the last version, and DataFrames that read it stay good. Returns the
    published object.
    """
    spark = df.sparkSession
    if layer == "staging":
        df.createOrReplaceTempView(name)
        return df
    path = table_path(root, layer, name)
    version = f"{path}/v-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(version)
    append_pointer(spark, f"{path}/_current", [(version,)], "location string")
    out = spark.read.parquet(version)
    out.createOrReplaceTempView(name)
    return out


def published(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame | None:
    """The current version of a stored table that :func:`publish` wrote; None if there is none."""
    current = read_pointer(spark, f"{table_path(root, layer, name)}/_current")
    return spark.read.parquet(current[0]["location"]) if current else None


def require_same_schema(df: DataFrame, path: str) -> None:
    """Stop when ``df``'s column names or types differ from the table stored at ``path``."""
    stored_df = try_read(df.sparkSession, "parquet", path)
    if stored_df is None:
        return
    stored = stored_df.schema
    want = [(f.name, f.dataType.simpleString()) for f in stored.fields]
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    if sorted(want) != sorted(got):
        raise SchemaChanged(f"columns differ from the stored fact: stored {want}, new {got}")


def write_fact(fact: DataFrame, path: str, replace_all: bool = True) -> None:
    """Store the fact partitioned by start month, rows clustered by start then end station.

    Rows are shuffled by month and band of start stations with Spark's rebalance hint, so
    the files of a large month cover different stations and a station filter skips most of
    them. Adaptive execution joins small bands and splits oversized ones, without the
    sampling pass over the input that range partitioning needs. Each task sorts its rows
    by start and end station.
    """
    f = fact if "start_month" in fact.columns else facts.with_start_month(fact)
    out = (f.withColumn("_band", F.floor(F.col("start_station_id") / STATION_BAND)).hint("rebalance", "start_month", "_band")
           .drop("_band").sortWithinPartitions("start_month", "start_station_id", "end_station_id", "rental_id"))
    (out.write.mode("overwrite")
     .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
     .partitionBy("start_month").parquet(path))


def _read_state(spark: SparkSession, path: str):
    state = read_pointer(spark, f"{path.rstrip('/')}_load_state")
    return state[0].asDict() if state else None


def _write_state(spark: SparkSession, path: str, mark, status: str) -> None:
    append_pointer(spark, f"{path.rstrip('/')}_load_state", [(None if mark is None else str(mark), status)],
                   "mark string, status string")


def stored_high_water(spark: SparkSession, path: str, lookback_months: int = 0):
    """The last stored start month, moved back; None if empty.

    Months are the table's partitions, so no column of the stored rentals is read.
    """
    stored = try_read(spark, "parquet", path)
    if stored is None:
        return None
    row = stored.agg(
        F.add_months(F.max(F.col("start_month").cast("date")), -lookback_months).alias("m")).first()
    return None if row is None else row["m"]


def load_fact_incremental(spark: SparkSession, trips: DataFrame, holidays: DataFrame,
                          disruptions: DataFrame, path: str, cfg: Config = DEFAULT,
                          lookback_months: int = 0) -> None:
    """Full build on the first run (or an empty target); afterwards replace whole start
    months from the stored high-water month on.

    ``trips`` is every delivered rental so far (the name map uses all of them). The
    mark is resolved to a literal and recorded before writing, so a rerun after a
    stop reuses it; a schema change stops the load before anything is written.
    """
    state = _read_state(spark, path)
    pending = state is not None and state.get("status") == "pending"
    mark = None
    if pending:
        mark = state.get("mark")
    else:
        mark = stored_high_water(spark, path, lookback_months)
        if mark is not None:
            mark = str(mark)
    staged = cleaning.stage_hires(trips, cfg)
    h_rows, e_rows = holidays.count(), disruptions.count()
    dim_date = dimensions.build_dim_date(spark, holidays, disruptions, cfg, h_rows, e_rows)
    repeated = dimensions.repeated_date_ids(dim_date).count()
    if repeated:
        log.warning("dim_date repeats %d date_id values; their rentals appear once per calendar row",
                    repeated)
    fact = facts.with_start_month(facts.fact_rentals(
        staged, dim_date, cfg, dimensions.dim_date_row_bound(h_rows, e_rows, cfg)))
    if mark is None:
        _write_state(spark, path, None, "pending")
        write_fact(fact, path, replace_all=True)
    else:
        increment = fact.where(F.col("start_date") >= F.lit(mark).cast("date").cast("timestamp"))
        require_same_schema(increment, path)
        _write_state(spark, path, mark, "pending")
        write_fact(increment, path, replace_all=False)
    _write_state(spark, path, mark, "done")


def current_hires(trips: DataFrame, updates: DataFrame | None, current: DataFrame | None = None) -> DataFrame:
    """Latest delivered version of every rental: cycle_hire is delivery 0, updates carry
    their ``load_batch``. A previously stored result may be folded in; the merge is
    idempotent. Versions are chosen by an aggregate combined map-side, so copies of
    one rental collapse before the shuffle."""
    parts = [trips.select(*RAW_COLUMNS, F.lit(0).cast("long").alias("load_batch"))]
    if updates is not None:
        parts.append(updates.select(*RAW_COLUMNS, F.col("load_batch").cast("long")))
    if current is not None:
        parts.append(current.select(*RAW_COLUMNS, "load_batch"))
    allv = parts[0]
    for p in parts[1:]:
        allv = allv.unionByName(p)
    others = [c for c in RAW_COLUMNS if c != "rental_id"]
    best = allv.groupBy("rental_id").agg(F.max(F.struct("load_batch", *others)).alias("_v"))
    return best.select("rental_id", *[F.col(f"_v.{c}").alias(c) for c in others], F.col("_v.load_batch")) \
        .select(*RAW_COLUMNS, "load_batch")


def merge_current_hires(spark: SparkSession, trips: DataFrame, updates: DataFrame, path: str) -> DataFrame:
    """Merge deliveries into the stored current-rentals table at ``path``.

    Each merge writes a complete new version folder and only then moves the pointer,
    so a stop mid-write leaves the previous version current and a rerun is safe.
    """
    pointer = f"{path.rstrip('/')}/_current"
    stored = read_pointer(spark, pointer)
    current = spark.read.parquet(f"{path.rstrip('/')}/{stored[0]['version']}") if stored else None
    merged = current_hires(trips, updates, current)
    version = f"v-{uuid.uuid4().hex[:12]}"
    merged.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{version}")
    append_pointer(spark, pointer, [(version,)], "version string")
    return spark.read.parquet(f"{path.rstrip('/')}/{version}")


def export_datasets(datasets: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write each record set as JSON (NULL fields kept) and return (dataset, records)
    counted from what was written."""
    spark = next(iter(datasets.values())).sparkSession
    counts = None
    for name, df in datasets.items():
        path = f"{root.rstrip('/')}/{name}"
        df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
        c = spark.read.schema(df.schema).json(path).agg(F.count(F.lit(1)).alias("records")) \
            .select(F.lit(name).alias("dataset"), "records")
        counts = c if counts is None else counts.unionByName(c)
    return counts
