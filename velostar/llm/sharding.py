"""Shards of near-equal size through a fixed number of virtual slots.

Records are hashed into slots once and for all. Which shard holds a slot is written in a
small versioned map. To rebalance, the map is edited: only the records of moved slots move.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192
# Rows of a slot are numbered within it; a row's size counts this many bytes beside its text.
ROW_BYTES = 8

SlotMap = list[int]    # the shard of each slot


def record_sizes(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size in bytes, CRC-32 of the text (a null text is empty) and virtual slot."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("virtual_slot"))


def slot_loads(records: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and rows of each slot; as many entries as there are slots, at most."""
    return {r[0]: (r[1], r[2]) for r in records.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()}


def balanced_map(loads: dict[int, int], shards: int, slots: int = SLOTS) -> SlotMap:
    """Give the largest slots out first, each to the shard with the fewest bytes so far."""
    held = [(0, shard) for shard in range(shards)]
    owner = [0] * slots
    for slot in sorted(range(slots), key=lambda s: (-loads.get(s, 0), s)):
        total, shard = heapq.heappop(held)
        owner[slot] = shard
        heapq.heappush(held, (total + loads.get(slot, 0), shard))
    return owner


def rebalanced_map(owner: SlotMap, loads: dict[int, int], shards: int, tolerance: float = 0.01) -> SlotMap:
    """Edit a map for new loads or more shards: slots leave the fullest shard for the emptiest.

    Each move takes the largest slot that brings both nearer to the mean. It ends when the two
    differ by at most ``tolerance`` of the mean or no single move helps. A map for fewer shards
    is made anew by ``balanced_map``.
    """
    owner, total = list(owner), [0] * shards
    held: list[list[int]] = [[] for _ in range(shards)]
    for slot, shard in enumerate(owner):
        total[shard] += loads.get(slot, 0)
        held[shard].append(slot)
    while True:
        full, empty = max(range(shards), key=total.__getitem__), min(range(shards), key=total.__getitem__)
        gap = total[full] - total[empty]
        fits = [s for s in held[full] if 0 < 2 * loads.get(s, 0) <= gap]
        if gap <= tolerance * sum(total) / shards or not fits:
            return owner
        slot = max(fits, key=lambda s: (loads[s], -s))
        held[full].remove(slot)
        held[empty].append(slot)
        owner[slot] = empty
        total[full] -= loads[slot]
        total[empty] += loads[slot]


def save_map(spark: SparkSession, owner: SlotMap, folder: str, version: int) -> None:
    """Write one version of the map; an existing version is never changed."""
    rows = [(slot, shard) for slot, shard in enumerate(owner)]
    spark.createDataFrame(rows, "slot int, shard int").coalesce(1).write.mode("error").parquet(f"{folder}/map-{version}")


def load_map(spark: SparkSession, folder: str, version: int) -> SlotMap:
    return [r[0] for r in spark.read.parquet(f"{folder}/map-{version}").orderBy("slot").select("shard").collect()]


def assign_shards(records: DataFrame, owner: SlotMap, rows: dict[int, int]) -> DataFrame:
    """Add ``shard`` and ``slot``, a record's place in its shard, gapless from 0.

    ``rows`` has the number of records in each virtual slot. Places are numbered within
    virtual slots and moved up by the rows of the shard's earlier ones.
    """
    before, filled = [], {}
    for slot, shard in enumerate(owner):
        before.append((slot, shard, filled.get(shard, 0)))
        filled[shard] = filled.get(shard, 0) + rows.get(slot, 0)
    table = records.sparkSession.createDataFrame(before, "virtual_slot int, shard int, _before long")
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")) - 1
    return records.withColumn("_place", place).join(F.broadcast(table), "virtual_slot") \
        .withColumn("slot", F.col("_before") + F.col("_place")).drop("_before", "_place")
