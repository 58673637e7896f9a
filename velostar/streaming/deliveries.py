"""Structured Streaming over delivered rental records.

The source is a folder that receives rental deliveries as Parquet files (the raw
export first, then later deliveries), read as an unbounded append-only stream
with the declared raw schema. All files that have arrived make one micro-batch, whatever
their number. Run the jobs once after each delivery, or set ``max_files_per_trigger``, so
that an earlier delivery is processed before a later one.

Three jobs run on it:

* ``start_hire_ingest``: first-delivered version of every rental, staged exactly as
  the batch staging does, appended to a Parquet table;
* ``start_station_hourly_departures``: running departures per start station and UTC
  hour window;
* ``start_bike_last_position``: per bike, the station of its latest return.

Each keeps its progress in a checkpoint folder, so a restart after a stop neither
loses nor repeats rows. No watermark is set: no row is ever dropped as late.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velostar.config import DEFAULT, Config
from velostar.operators import cleaning
from velostar.sources import schemas
from velostar.sources.sinks import append_pointer, read_pointer


STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def delivery_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The delivered rental records as a stream (the 14 raw columns).

    State (every rental id seen, running counts) can grow large, so the RocksDB state
    store replaces Spark's default in-memory provider; a provider the session chose
    itself is kept.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, DEFAULT_STATE_STORE) == DEFAULT_STATE_STORE:
        spark.conf.set(key, STATE_STORE)
    reader = spark.readStream.schema(schemas.TRIPS)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _start(df: DataFrame, checkpoint: str, available_now: bool, name: str, **write) -> StreamingQuery:
    w = df.writeStream.option("checkpointLocation", checkpoint).queryName(f"{name}_{uuid.uuid4().hex[:8]}")
    if available_now:
        w = w.trigger(availableNow=True)
    if "foreach_batch" in write:
        return w.outputMode(write.get("mode", "update")).foreachBatch(write["foreach_batch"]).start()
    return w.outputMode("append").format("parquet").start(write["path"])


# Ingest -------------------------------------------------------------------------

def start_hire_ingest(spark: SparkSession, source_dir: str, name_map: DataFrame, target: str,
                      checkpoint: str, cfg: Config = DEFAULT, available_now: bool = True) -> StreamingQuery:
    """Append the first-delivered version of each rental, staged, to ``target``.

    Deduplication is Spark's stateful ``dropDuplicates`` on rental_id (keys kept in the
    checkpointed state store); start ids are repaired with ``name_map`` (a static
    table) and the eight flags added, exactly as in batch staging. The Parquet sink
    commits each micro-batch once, so restarts neither lose nor repeat rentals.
    """
    stream = delivery_stream(spark, source_dir).dropDuplicates(["rental_id"])
    staged = cleaning.normalise_and_flag(cleaning.resolve_start_station(stream, name_map, cfg, one_join=True), cfg)
    return _start(staged.select(*cleaning.STAGED_COLUMNS), checkpoint, available_now, "hire_ingest", path=target)


# Keyed results kept as versioned snapshots -------------------------------------------

_ALL = "all"


def _upsert_snapshot(batch: DataFrame, path: str, keys: list[str], part_col: str | None = None) -> None:
    """Merge ``batch`` (absolute values per key) into the table at ``path``.

    The table is split into parts (months of ``part_col``, or one part). Only the
    parts a batch touches are rewritten: their merged rows go to a new version folder
    and then the pointer table gets a new numbered version. A stop mid-write leaves
    the previous versions current, and re-applying a batch gives the same table
    because rows carry totals, not increments.
    """
    spark = batch.sparkSession
    pointer = f"{path}/_current"
    part = F.date_format(F.col(part_col), "yyyy-MM") if part_col else F.lit(_ALL)
    # The micro-batch feeds several actions below; keep it for the duration of the merge.
    batch = batch.withColumn("_part", part).persist()
    try:
        _merge_parts(spark, batch, path, pointer, keys, part, split=part_col is not None)
    finally:
        batch.unpersist()


def _merge_parts(spark: SparkSession, batch: DataFrame, path: str, pointer: str, keys: list[str], part, split: bool) -> None:
    touched = [r["_part"] for r in batch.select("_part").distinct().collect()]
    if not touched:
        return
    current = {r["part"]: r["location"] for r in read_pointer(spark, pointer)}
    merged = batch
    old_paths = [current[p] for p in touched if p in current]
    if old_paths:
        old = spark.read.parquet(*old_paths).withColumn("_part", part)
        merged = old.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
    if split:
        # Each month is written by one task. Otherwise every task adds a file to every month.
        merged = merged.repartition("_part")
    version = f"{path}/v-{uuid.uuid4().hex[:12]}"
    merged.write.mode("overwrite").partitionBy("_part").parquet(version)
    for p in touched:
        current[p] = f"{version}/_part={p}"
    append_pointer(spark, pointer, sorted(current.items()), "part string, location string")


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a table kept by :func:`_upsert_snapshot`."""
    locations = [r["location"] for r in read_pointer(spark, f"{path}/_current")]
    return spark.read.parquet(*locations)


def start_station_hourly_departures(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                                    available_now: bool = True) -> StreamingQuery:
    """Running departures per start station (as delivered, no repair) and UTC hour.

    A stateful windowed count in update mode; each micro-batch's changed totals are
    merged into the table at ``target``.
    """
    counts = (delivery_stream(spark, source_dir)
              .where(F.col("start_station_id").isNotNull())
              .groupBy("start_station_id", F.window("start_date", "1 hour"))
              .agg(F.count(F.lit(1)).alias("departures"))
              .select("start_station_id", F.col("window.start").alias("window_start"), "departures"))
    return _start(counts, checkpoint, available_now, "station_hourly",
                  foreach_batch=lambda df, _id: _upsert_snapshot(
                      df, target, ["start_station_id", "window_start"], part_col="window_start"))


def start_bike_last_position(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Per bike, the latest return (greatest end_date, ties by greatest rental_id,
    then end station) and the number of returns seen; independent of arrival order."""
    returns = delivery_stream(spark, source_dir).where(
        F.col("bike_id").isNotNull() & F.col("end_date").isNotNull() & F.col("end_station_id").isNotNull())
    latest = (returns.groupBy("bike_id")
              .agg(F.max(F.struct("end_date", "rental_id", "end_station_id")).alias("_last"),
                   F.count(F.lit(1)).alias("returns_seen"))
              .select("bike_id", F.col("_last.end_date").alias("last_end_date"),
                      F.col("_last.end_station_id").alias("last_station_id"), "returns_seen"))
    return _start(latest, checkpoint, available_now, "bike_last_position",
                  foreach_batch=lambda df, _id: _upsert_snapshot(df, target, ["bike_id"]))
