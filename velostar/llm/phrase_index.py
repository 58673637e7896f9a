"""Benchmark decontamination with a distributed positional inverted index.

The index is stored as segments, one row for a few megabytes of documents. A segment lists,
for every term that the benchmark uses, the places where it occurs. A phrase is looked up
from its rarest term: that term's places, less its offset in the phrase, are candidate
starts, which the next rarer terms' lists then thin out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.llm import bytetext
from velostar.llm.workers import releasing
from velostar.session import materialize

PHRASE_WORDS = 10
# Places by which a word may be off in a proximity match.
SLACK = 3
# Benchmark text that is searched for, and sent to all executors, at a time.
BLOCK_BYTES = 4 << 20

INDEX_SCHEMA = "doc_ids binary, first binary, terms binary, places binary"
HIT_SCHEMA = "doc_id long, n_words long, hits array<struct<start:int,end:int>>, items array<string>, near_items array<string>"


class Phrases:
    """The windows of some benchmark items, as numbers of sorted distinct terms."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int):
        texts = bytetext.lower(bytetext.texts_of(pa.array([text for _, text in items], pa.string())))
        words = bytetext.words(texts, bytetext.ALNUM)
        self.terms, _, numbers = bytetext.distinct(bytetext.span_hashes(texts.data, words.starts, words.ends))
        count = np.diff(words.first)
        windows = np.where(count >= width, count - width + 1, np.minimum(count, 1))
        start = bytetext.ragged(words.first[:-1], windows)
        self.items = [None if item is None else str(item) for item, _ in items]
        self.item = np.repeat(np.arange(len(items)), windows)
        self.lengths = np.repeat(np.minimum(count, width), windows)
        offsets = np.minimum(np.arange(width), self.lengths[:, None] - 1)
        # A shorter phrase repeats its last word.
        self.words = numbers[start[:, None] + offsets]
        self.offsets = offsets


def build_index(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """One row for each segment of documents: their ids, word offsets, and the terms' places."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in bytetext.steps(batches):
            texts, known = bytetext.lower(texts), shared.value
            words = bytetext.words(texts, bytetext.ALNUM)
            hashes = bytetext.span_hashes(texts.data, words.starts, words.ends)
            term = np.zeros(len(hashes), np.int64)
            if len(known):
                term = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                place = np.flatnonzero(known[term] == hashes)
            else:
                place = term[:0]
            postings = np.sort(term[place] << 32 | place)
            columns = (batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64), words.first.astype(np.int64),
                       np.bincount(postings >> 32, minlength=len(known)).astype(np.int32), postings.astype(np.uint32))
            yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], names=["doc_ids", "first", "terms", "places"])

    return docs.select("doc_id", "text").mapInArrow(releasing(run), INDEX_SCHEMA)


def intersect(phrases: Phrases, counts: np.ndarray, places: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, start) of every occurrence, each word at most ``slack`` places off."""
    postings = np.repeat(np.arange(len(counts)), counts) << 32 | places
    before = np.cumsum(counts) - counts
    rarity = np.argsort(counts[phrases.words], axis=1, kind="stable")
    number = np.flatnonzero(counts[phrases.words].min(axis=1, initial=1 << 40) > 0)
    term, offset = phrases.words[number, rarity[number, 0]], phrases.offsets[number, rarity[number, 0]]
    start = places[bytetext.ragged(before[term], counts[term])].astype(np.int64) - np.repeat(offset, counts[term])
    number = np.repeat(number, counts[term])
    inside = start >= 0
    number, start = number[inside], start[inside]
    for k in range(1, phrases.words.shape[1]):
        wanted = (phrases.words[number, rarity[number, k]] << 32) + start + phrases.offsets[number, rarity[number, k]]
        found = np.searchsorted(postings, wanted - slack)
        there = postings[np.minimum(found, len(postings) - 1)]
        hit = (found < len(postings)) & (there <= wanted + slack) & (there >> 32 == wanted >> 32)
        number, start = number[hit], start[hit]
    return number, start


def search(index: DataFrame, phrases: Phrases) -> DataFrame:
    """Every indexed document with its exact word spans and the items found exactly or nearly."""
    shared = index.sparkSession.sparkContext.broadcast(phrases)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                docs, first = np.frombuffer(row["doc_ids"], np.int64), np.frombuffer(row["first"], np.int64)
                counts, places = np.frombuffer(row["terms"], np.int32).astype(np.int64), np.frombuffer(row["places"], np.uint32)
                spans: list[list] = [[] for _ in docs]
                items: list[set] = [set() for _ in docs]
                near: list[set] = [set() for _ in docs]
                for slack, into in ((0, items), (SLACK, near)):
                    number, start = intersect(wanted, counts, places, slack) if len(places) else (docs[:0], docs[:0])
                    end = start + wanted.lengths[number]
                    doc = np.searchsorted(first, start, "right") - 1
                    own = end <= first[np.minimum(doc + 1, len(docs))]
                    for d, a, b, n in zip(doc[own].tolist(), start[own].tolist(), end[own].tolist(), number[own].tolist(), strict=True):
                        into[d].add(wanted.items[wanted.item[n]])
                        if not slack:
                            spans[d].append((a - int(first[d]), b - int(first[d])))
                yield pa.RecordBatch.from_arrays([
                    pa.array(docs), pa.array(np.diff(first)),
                    pa.array([[{"start": a, "end": b} for a, b in _merged(s)] for s in spans], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    pa.array([sorted(i - {None}) for i in items], pa.list_(pa.string())),
                    pa.array([sorted(n - i - {None}) for n, i in zip(near, items, strict=True)], pa.list_(pa.string()))],
                    names=["doc_id", "n_words", "hits", "items", "near_items"])

    return index.mapInArrow(releasing(run), HIT_SCHEMA)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def find_benchmark(docs: DataFrame, benchmark: DataFrame, width: int = PHRASE_WORDS) -> DataFrame:
    """Every document with the benchmark phrases of ``width`` words that it contains.

    Returns doc_id, n_words, n_hit (words inside an exact occurrence), items (ids as sorted
    strings) and near_items (found only with words up to SLACK places off). An item with fewer
    words is one phrase; an item or document without words, or null, matches nothing. An item
    with a null id marks words but isn't listed. A large benchmark is searched in blocks.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    block = F.pmod(F.xxhash64(F.col("item_id").cast("string"), "text"), F.lit(blocks))
    found = None
    for number in range(blocks):
        items = benchmark.where(block == number).select("item_id", "text").distinct().collect()
        phrases = Phrases([(i, t) for i, t in items], width)
        hits = search(materialize(build_index(docs, phrases.terms), "phrase-index"), phrases)
        found = hits if found is None else found.unionByName(hits)
    if blocks > 1:
        together = {c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hits", "items", "near_items")}
        found = found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), *together.values())
    covered = F.size(F.array_distinct(F.flatten(F.transform("hits", lambda s: F.sequence(s["start"], s["end"] - 1)))))
    return found.select("doc_id", "n_words", covered.cast("long").alias("n_hit"), "items", "near_items")
