"""A second copy of the fact, laid out so that one station's rentals lie in few blocks.

Within a month the rentals are cut into slabs by start station, and each slab into blocks by
end station. With about as many slabs as blocks in a slab, a start station lies in one or two
slabs and an end station in one or two blocks of every slab: the square root of all blocks
either way. A busy station simply fills several slabs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostar.functions.calendar import month_start_date
from velostar.operators.joins import checked_broadcast
from velostar.session import materialize
from velostar.sources.sinks import append_pointer, read_pointer

# Most rentals in a block. A file holds one block, and Parquet records its least and greatest values.
BLOCK_ROWS = 100_000
STATIONS = ("start_station_id", "end_station_id")


def _slabs(fact: DataFrame, block_rows: int) -> DataFrame:
    """For each month and start station, the slabs that its rentals are spread over."""
    counts = fact.groupBy("start_month", "start_station_id").agg(F.count(F.lit(1)).alias("rows"))
    # One row for each station of a month, however many rentals there are.
    to_station = Window.partitionBy("start_month").orderBy(F.asc_nulls_first("start_station_id"))
    month = F.sum("rows").over(Window.partitionBy("start_month"))
    end = F.sum("rows").over(to_station)
    slab_rows = F.ceil(month / F.ceil(F.sqrt(month / block_rows)))
    return counts.select("start_month", F.col("start_station_id").alias("_station"), F.floor((end - F.col("rows")) / slab_rows).alias("_slab"),
                         F.floor((end - 1) / slab_rows).alias("_last_slab"))


def store_by_stations(fact: DataFrame, path: str, block_rows: int = BLOCK_ROWS) -> None:
    """Store all rows of ``fact`` by start month in blocks; the last copy stays current until this one is complete."""
    months = fact.withColumn("start_month", month_start_date(F.col("start_date")))
    slabs, _ = checked_broadcast(materialize(_slabs(months, block_rows), "station-slabs"))
    spread = F.pmod(F.xxhash64("rental_id"), F.col("_last_slab") - F.col("_slab") + 1)
    placed = months.join(slabs.withColumnRenamed("start_month", "_month"), (F.col("start_month") == F.col("_month"))
                         & F.col("start_station_id").eqNullSafe(F.col("_station"))) \
        .withColumn("slab", F.col("_slab") + spread).drop("_month", "_station", "_slab", "_last_slab")
    version = f"{path.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    (placed.repartition("start_month", "slab").sortWithinPartitions("start_month", "slab", "end_station_id", "start_station_id")
     .write.option("maxRecordsPerFile", block_rows).partitionBy("start_month", "slab").parquet(version))
    stored = read_by_stations(fact.sparkSession, version)
    ranges = [F.min(c).alias(f"least_{c}") for c in STATIONS] + [F.max(c).alias(f"greatest_{c}") for c in STATIONS]
    stored.groupBy("start_month", F.col("_metadata.file_path").alias("block")).agg(F.count(F.lit(1)).alias("rentals"), *ranges) \
        .write.parquet(f"{version}_blocks")
    append_pointer(fact.sparkSession, f"{path.rstrip('/')}/_current", [(version,)], "location string")


def current_version(spark: SparkSession, path: str) -> str:
    return read_pointer(spark, f"{path.rstrip('/')}/_current")[0]["location"]


def read_by_stations(spark: SparkSession, version: str) -> DataFrame:
    """The stored rows; a filter on either station skips all files whose range lacks it."""
    return spark.read.parquet(version).drop("slab").withColumn("start_month", F.col("start_month").cast("date"))


def block_reads(spark: SparkSession, version: str) -> DataFrame:
    """Per month, how many blocks there are and how many a search for one station has to read on average."""
    rows, blocks = read_by_stations(spark, version), spark.read.parquet(f"{version}_blocks")
    out = blocks.groupBy("start_month").agg(F.sum("rentals").alias("rentals"), F.count(F.lit(1)).alias("blocks"))
    for column, name in zip(STATIONS, ("start_reads", "end_reads"), strict=True):
        ids = rows.where(F.col(column).isNotNull()).select("start_month", F.col(column).alias("id")).distinct()
        # Stations of a month against blocks of the month; neither grows with a station's rentals.
        held = ids.join(blocks, "start_month").where(F.col("id").between(F.col(f"least_{column}"), F.col(f"greatest_{column}")))
        mean = held.groupBy("start_month", "id").count().groupBy("start_month").agg(F.avg("count").alias(name))
        out = out.join(mean, "start_month", "left")
    return out
