"""Word boundaries and word hashes of whole Arrow text columns, computed on their bytes.

UTF-8 keeps every non-ASCII character in bytes from 0x80 up, so any word class that is
defined by ASCII characters can be cut on bytes. All functions work on a ``Texts`` value:
the texts of a batch laid end to end, with the offset at which each one starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from velostar.llm.workers import kept_for_one_task

# Text bytes that one step works on; a longer text is a step of its own.
STEP_BYTES = 2 << 20

_codes = np.arange(256)
# Words cut at white space: [^\x20\x09-\x0D]+
NOT_SPACE = (_codes != 0x20) & ((_codes < 0x09) | (_codes > 0x0D))
# Words of ASCII letters and digits and all non-ASCII characters.
ALNUM = ((_codes >= 0x30) & (_codes <= 0x39)) | ((_codes >= 0x61) & (_codes <= 0x7A)) \
    | ((_codes >= 0x41) & (_codes <= 0x5A)) | (_codes >= 0x80)
_LOWER = np.where((_codes >= 0x41) & (_codes <= 0x5A), _codes + 32, _codes).astype(np.uint8)

_ROOT = 0x9E3779B97F4A7C15          # odd, so that it has an inverse modulo 2**64
_ROOT_INVERSE = pow(_ROOT, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20250101).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = kept_for_one_task()


class Texts(NamedTuple):
    data: np.ndarray      # uint8, all texts end to end
    offsets: np.ndarray   # int64, one more than there are texts


class Spans(NamedTuple):
    starts: np.ndarray    # byte positions in data
    ends: np.ndarray
    first: np.ndarray     # index of each text's first span; one more than there are texts


def steps(batches: Iterator[pa.RecordBatch], text: str = "text",
          limit: int = STEP_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Slices of the batches with about ``limit`` text bytes each; a null text is empty."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        sizes = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))])
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(sizes, sizes[at] + limit, "right")) - 1)
            part = batch.slice(at, end - at)
            yield part, texts_of(column.slice(at, end - at))
            at = end


def texts_of(column: pa.Array) -> Texts:
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset: column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(data[offsets[0]: offsets[-1]], offsets - offsets[0])


def lower(texts: Texts) -> Texts:
    """A-Z in lower case; no other character changes."""
    return Texts(_LOWER[texts.data], texts.offsets)


def words(texts: Texts, member: np.ndarray = NOT_SPACE) -> Spans:
    """Maximal runs of member bytes; no run crosses from one text to the next."""
    inside = member[texts.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = texts.offsets[:-1] < texts.offsets[1:]
    heads, tails = texts.offsets[:-1][filled], texts.offsets[1:][filled] - 1
    begins[heads], ends[tails] = inside[heads], inside[tails]
    starts = np.flatnonzero(begins)
    return Spans(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, texts.offsets))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = max(n, STEP_BYTES + 1)
        for name, root in (("up", _ROOT), ("down", _ROOT_INVERSE)):
            steps_ = np.full(size, root, np.uint64)
            steps_[0] = 1
            _powers[name] = np.cumprod(steps_)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit value over all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _hash_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    # In place: these are the largest arrays of most tasks.
    sums[1:] = _BYTE_VALUES[data]
    sums[1:] *= up[: len(data)]
    np.cumsum(sums, out=sums)
    return sums, down


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, the same wherever the bytes stand."""
    sums, down = _hash_sums(data)
    return mix((sums[ends] - sums[starts]) * down[starts])


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """The same hash of every ``width`` neighbouring bytes."""
    sums, down = _hash_sums(data)
    return mix((sums[width:] - sums[:-width]) * down[: len(data) - width + 1])


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the index of one place of each, and every place's key index."""
    order = np.argsort(keys)
    ranked = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    back = np.empty(len(keys), np.int64)
    back[order] = np.cumsum(new) - 1
    return ranked[new], order[new], back


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each pair of start and length, end to end."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the spans' values for each text."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]
