"""Blocks of vectors: many rows of a table of vectors in one row, ready for numpy.

A search compares every query with every row. Both sides are stored in blocks first, and
Spark pairs the blocks, so what travels are a few large rows and never single pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostar.llm.workers import releasing
from velostar.session import materialize

# Rows of the searched table in one block, and queries in one block.
BLOCK_ROWS = 8192
QUERY_ROWS = 2048


def finite(vector: Column) -> Column:
    """Whether a vector is there and has neither null nor non-finite components."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & whole, F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a column as rows of a double matrix; shorter ones end in zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with as many columns as the wider one, filled up with zeros."""
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))


def in_blocks(rows: DataFrame, pack: Callable[[pa.Table], dict[str, np.ndarray]], schema: str,
              size: int, label: str) -> DataFrame:
    """Store ``rows`` in blocks of about ``size`` rows; ``pack`` turns a block's rows into arrays.

    Rows are dealt out evenly whatever they hold, so no id, label or vector can fill a block.
    Each block becomes one row with one binary column for each array.
    """
    count = max(1, -(-rows.count() // size))
    names = rows.columns

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            arrays = pack(pa.Table.from_batches(held).combine_chunks())
            yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in arrays.values()], names=list(arrays))

    return materialize(rows.select(*names).repartition(count).mapInArrow(releasing(packed), schema), label)


def search_blocks(blocks: DataFrame, queries: DataFrame, search: Callable[[dict, dict], dict[str, np.ndarray]],
                  schema: str) -> DataFrame:
    """Run ``search`` on every pair of a row block and a query block and return what it finds.

    Column names of the two sides must differ. Spark broadcasts the query blocks if they are
    small and otherwise reads them once for each row block.
    """
    sides = blocks.columns, queries.columns

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block, query = ({c: batch.column(c)[i].as_buffer() for c in side} for side in sides)
                arrays = search(block, query)
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays.values()], names=list(arrays))

    pairs = blocks.repartition(max(1, blocks.count())).crossJoin(queries)
    return pairs.mapInArrow(releasing(found), schema)


def first_by_score(found: DataFrame, group: list[str], other: str, limit: int) -> DataFrame:
    """The ``limit`` best rows of each group with their ``rank``; equal scores go by the smaller id."""
    best = Window.partitionBy(*group).orderBy(F.desc("score"), other)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)
