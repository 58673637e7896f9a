"""Near duplicates by SimHash, searched with hierarchical indexes in Gray order.

Fingerprints that differ in at most d bits agree in at least two of d + 2 bit blocks, so
each fingerprint is routed once for every pair of blocks. Those that meet are sorted by
their rank in the Gray code, where neighbours share most bits. Groups of neighbours become
nodes that hold the bits all members share, and groups of nodes become upper nodes. The
search descends pairs of nodes: differences in shared bits count for all members, so a
pair is dropped as soon as they exceed d, and linked as a whole when even the bits that
aren't shared cannot exceed it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.llm import bytetext
from velostar.llm.components import forest
from velostar.llm.workers import releasing
from velostar.operators.graph import connected_components
from velostar.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
FAN_OUT = 8
# Pairs of nodes that are compared at once.
FRONTIER = 1 << 16


def _shingle_hashes(texts: bytetext.Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles and the number in each text."""
    texts = bytetext.lower(texts)
    words = bytetext.words(texts)
    lengths = words.ends - words.starts + 1
    joined = np.append(texts.data, np.uint8(0x20))[bytetext.ragged(words.starts, lengths)] if len(lengths) else texts.data[:0]
    ends = np.cumsum(lengths)
    joined[ends - 1] = 0x20
    count = np.diff(words.first)
    shingles = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    first = bytetext.ragged(words.first[:-1], shingles)
    last = first + np.repeat(np.minimum(count, width), shingles) - 1
    data, digest = joined.tobytes(), xxhash.xxh64_intdigest
    spans = zip((ends - lengths)[first].tolist(), (ends - 1)[last].tolist(), strict=True)
    return np.fromiter((digest(data[a:b], SEED) for a, b in spans), np.uint64, len(first)), shingles


def fingerprints_of(texts: bytetext.Texts, width: int = SHINGLE_WORDS) -> np.ndarray:
    """A bit is 1 if it is set in over half of the text's shingle hashes."""
    hashes, shingles = _shingle_hashes(texts, width)
    result = np.zeros(len(shingles), np.uint64)
    filled = shingles > 0
    if filled.any():
        at, most = (np.cumsum(shingles) - shingles)[filled], shingles[filled]
        # Bit by bit, as 64 counters for every shingle would take far more room than the text.
        for bit in map(np.uint64, range(64)):
            ones = np.add.reduceat((hashes >> bit) & np.uint64(1), at).astype(np.int64)
            result[filled] |= (2 * ones > most).astype(np.uint64) << bit
    return result


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) for every document; one without words, or a null text, has bits 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in bytetext.steps(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(fingerprints_of(texts, width).view(np.int64))], names=["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(releasing(run), "doc_id long, bits long")


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Place of each bit pattern in the Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits ^ (bits >> np.uint64(shift))
    return bits


def _parents(group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First child and number of children of each parent: up to FAN_OUT neighbours of one group."""
    place = np.arange(len(group))
    new = np.ones(len(group), bool)
    new[1:] = group[1:] != group[:-1]
    within = place - np.maximum.accumulate(np.where(new, place, 0))
    first = np.flatnonzero(within % FAN_OUT == 0)
    return first, np.diff(np.append(first, len(group)))


def near_pairs(group: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of linked fingerprints of one group; they connect all that are near each other.

    ``group`` must be ascending, and ``bits`` in Gray order within a group.
    """
    levels = [(bits, np.full(len(bits), ~np.uint64(0)), np.arange(len(bits)), np.ones(len(bits), np.int64))]
    while len(group) and (group[1:] == group[:-1]).any():
        first, count = _parents(group)
        pattern, shared = levels[-1][:2]
        differ = np.bitwise_or.reduceat(pattern, first) ^ np.bitwise_and.reduceat(pattern, first)
        levels.append((pattern[first], np.bitwise_and.reduceat(shared, first) & ~differ, first, count))
        group = group[first]
    roots = np.arange(len(group))
    found, work = [], [(len(levels) - 1, roots, roots)]
    while work:
        level, a, b = work.pop()
        if len(a) > FRONTIER:
            half = len(a) // 2
            work += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        pattern, shared, first, count = levels[level]
        common = shared[a] & shared[b]
        least = np.bitwise_count((pattern[a] ^ pattern[b]) & common)
        near = least <= max_bits
        a, b = a[near], b[near]
        if not level:
            found.append((a[a != b], b[a != b]))
            continue
        # Every pair below a and b is near: the first children stand for all.
        whole = least[near] + np.bitwise_count(~common[near]) <= max_bits
        for x, y in ((a[whole], a[whole]), (b[whole], b[whole])):
            below = bytetext.ragged(first[x], count[x])
            work.append((level - 1, np.repeat(first[y], count[y]), below))
            nested = below[:0] if level == 1 else below
            work.append((level - 1, nested, nested))
        work.append((level - 1, first[a[whole]], first[b[whole]]))
        a, b = a[~whole], b[~whole]
        # All pairs of children; each pair within one node once.
        left = np.repeat(np.arange(len(a)), count[a])
        child = bytetext.ragged(first[a], count[a])
        each = count[b][left]
        x, y = np.repeat(child, each), bytetext.ragged(first[b][left], each)
        keep = (np.repeat((a != b)[left], each)) | (x <= y)
        work.append((level - 1, x[keep], y[keep]))
        work = [w for w in work if len(w[1])]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _block_masks(max_bits: int) -> list[int]:
    edges = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [x | y for x, y in combinations(blocks, 2)]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between ``node`` ids that connect all fingerprints within ``max_bits``.

    ``prints`` holds each distinct ``bits`` once with its ``node``.
    """
    signed = [m - (1 << 64) if m >> 63 else m for m in _block_masks(max_bits)]
    routes = F.array(*[F.struct(F.lit(i).alias("route"), F.col("bits").bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(signed)])
    routed = prints.select("node", "bits", F.inline(routes)).repartition("route", "shared").sortWithinPartitions("route", "shared")

    def links(nodes: np.ndarray, bits: np.ndarray, run: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((gray_rank(bits), run))
        a, b = near_pairs(run[order], bits[order], max_bits)
        child, root = forest(nodes[order][a], nodes[order][b])
        return pa.RecordBatch.from_arrays([pa.array(child, pa.int64()), pa.array(root, pa.int64())], names=["a", "b"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None    # the last run of a batch may go on in the next one
        for batch in batches:
            rows = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            if kept is not None:
                rows = [np.concatenate(pair) for pair in zip(kept, rows, strict=True)]
            new = np.flatnonzero((np.diff(rows[2]) != 0) | (np.diff(rows[3]) != 0)) + 1
            done = new[-1] if len(new) else 0
            run = np.zeros(len(rows[0]), np.int64)
            run[new] = 1
            if done:
                yield links(rows[0][:done], rows[1][:done].view(np.uint64), np.cumsum(run[:done]))
            kept = [r[done:] for r in rows]
        if kept is not None and len(kept[0]):
            yield links(kept[0], kept[1].view(np.uint64), np.zeros(len(kept[0]), np.int64))

    return routed.select("node", "bits", "route", "shared").mapInArrow(releasing(search), "a long, b long")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, bits, component_id) for every document.

    The component is the smallest doc_id that links of at most ``max_bits`` bits reach. Documents
    with equal bits count as one node, so a large group of copies adds no work to the search.
    """
    prints = materialize(fingerprints(docs, width), "fingerprints")
    nodes = prints.groupBy("bits").agg(F.min("doc_id").alias("node"))
    component = connected_components(near_links(nodes, max_bits))
    groups = nodes.join(component, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "bits").select("doc_id", "bits", "component_id")
