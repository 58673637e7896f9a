"""Every delivered version of each rental, in a stored table that takes in one delivery at a time.

A delivery adds one folder with the versions that it brought. Each row also names the version
that it replaces, so rows stored earlier are never rewritten. A ledger lists the folders; it is
written last, so a delivery whose write was stopped counts as not taken in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.config import DEFAULT, Config
from velostar.functions.rows import content_mark
from velostar.operators.joins import checked_broadcast
from velostar.sources.schemas import RAW_COLUMNS
from velostar.sources.sinks import append_pointer, read_pointer

LEDGER = "batch long, mark string, location string"


class HireVersions:
    """Versions stored under ``path``. Deliveries are numbered; 0 is the first full table."""

    def __init__(self, spark: SparkSession, path: str, cfg: Config = DEFAULT):
        self.spark, self.path, self.cfg = spark, path.rstrip("/"), cfg

    def ledger(self) -> list[tuple[int, str, str]]:
        """(delivery, mark of its rows, folder) of all that was taken in, in order."""
        return sorted((r["batch"], r["mark"], r["location"]) for r in read_pointer(self.spark, f"{self.path}/_ledger"))

    def take_in(self, trips: DataFrame, updates: DataFrame) -> list[int]:
        """Take in all deliveries that the table lacks, and return their numbers.

        If the rows of an earlier delivery have changed, or a delivery turns up late, it and all
        later ones are taken in anew, since each is compared with the one before.
        """
        first = trips.select(*RAW_COLUMNS, F.lit(None).cast("timestamp").alias("loaded_at"))
        columns = first.columns
        marks = {0: first.agg(content_mark(columns)).first()[0]}
        marks |= dict(updates.groupBy(F.col("load_batch").cast("long")).agg(content_mark(columns)).collect())
        taken = self.ledger()
        kept = []
        for done, wanted in zip(taken, sorted(marks)):
            if done[:2] != (wanted, marks[wanted]):
                break
            kept.append(done)
        missing = sorted(marks)[len(kept):]
        for batch in missing:
            rows = first if batch == 0 else updates.where(F.col("load_batch") == batch).select(*columns)
            location = f"{self.path}/v-{uuid.uuid4().hex[:12]}"
            self._new_versions(rows.distinct(), batch, kept).write.mode("errorifexists").parquet(location)
            kept.append((batch, marks[batch], location))
            append_pointer(self.spark, f"{self.path}/_ledger", kept, LEDGER)
        return missing

    def _new_versions(self, rows: DataFrame, batch: int, earlier: list[tuple]) -> DataFrame:
        """Rows that differ from the rental's last version, with the delivery that brought that one."""
        new = rows.withColumnRenamed("loaded_at", "known_from").withColumn("from_batch", F.lit(batch).cast("long"))
        if not earlier:
            return new.withColumn("replaces", F.lit(None).cast("long"))
        ids, _ = checked_broadcast(rows.select("rental_id"), cfg=self.cfg)
        last = self._read(earlier).where(F.col("to_batch").isNull()).join(ids, "rental_id", "left_semi")
        last = last.select("rental_id", F.struct(*RAW_COLUMNS).alias("_last"), F.col("from_batch").alias("replaces"))
        return new.join(last, "rental_id", "left").where(~F.struct(*RAW_COLUMNS).eqNullSafe(F.col("_last"))).drop("_last")

    def _read(self, ledger: list[tuple]) -> DataFrame:
        stored = self.spark.read.parquet(*[location for _, _, location in ledger])
        later = [location for batch, _, location in ledger if batch != ledger[0][0]]
        columns = [*RAW_COLUMNS, "from_batch", "known_from"]
        if not later:
            return stored.select(*columns, F.lit(None).cast("long").alias("to_batch"))
        # The first delivery replaces nothing, so only the small later ones are searched for ends.
        ends = self.spark.read.parquet(*later).where(F.col("replaces").isNotNull()).select(
            "rental_id", F.col("replaces").alias("from_batch"), F.col("from_batch").alias("to_batch"))
        small, _ = checked_broadcast(ends, cfg=self.cfg)
        return stored.select(*columns).join(small, ["rental_id", "from_batch"], "left").select(*columns, "to_batch")

    def read(self) -> DataFrame:
        """All versions; one is valid from delivery ``from_batch`` up to, not including, ``to_batch``."""
        return self._read(self.ledger())

    def as_of(self, batch: int) -> DataFrame:
        """The rentals as they stood after a delivery."""
        until = F.col("to_batch").isNull() | (F.col("to_batch") > batch)
        return self.read().where((F.col("from_batch") <= batch) & until).select(*RAW_COLUMNS)
