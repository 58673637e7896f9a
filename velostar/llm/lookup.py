"""Looks up what the whole corpus knows about hashed keys, batch by batch.

Each batch of documents asks for its distinct keys. Keys are dealt to ranges of the hash
space; whoever holds a range sees all batches' requests for it and answers in the order in
which they were asked. So a key costs one entry for each batch that has it, however often it
occurs, and no table of all keys has to be sent anywhere.
"""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text bytes for which one more range of keys is made.
RANGE_BYTES = 16 << 20
# A batch's own data travels beside its requests, in a row with this range.
OWN = -1


def packed(values: np.ndarray) -> bytes:
    """Arrays travel between tasks compressed: first bytes of all values, then second ones, and so on.

    The upper bytes of small numbers and of floats are much alike, and so take little room.
    """
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=3).compress(planes.tobytes())


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def packed_rising(values: np.ndarray) -> bytes:
    """The same for values in ascending order, of which only the steps are kept."""
    return packed(np.diff(values, prepend=values.dtype.type(0)))


def unpacked_rising(data: bytes, kind: type) -> np.ndarray:
    return np.cumsum(unpacked(data, kind), dtype=kind)


def ranges_for(docs: DataFrame) -> int:
    """Number of key ranges, so that one range's requests fit into a task's memory."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 + total // RANGE_BYTES


def cut(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Ends of the ranges' slices in ascending keys, with a leading 0."""
    edges = [(i << 64) // ranges for i in range(1, ranges)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(edges, np.uint64)), [len(keys)]]).astype(np.int64)
