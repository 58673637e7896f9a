"""Removes text that repeats an earlier document, by merging Burrows-Wheeler transforms.

Every string of MATCH bytes holds an anchor: the 16 bytes in it with the smallest hash. Equal
strings have equal anchors, so only text around anchors that several documents share can
repeat. Text is cut into passages, one for each anchor's neighbourhood. Of equal passages the
smallest document's stands for all; the others repeat it whole. Where different passages share
an anchor, they are dealt to ranges of the anchors' hashes. Each batch of documents is a shard:
it sorts the suffixes of its own passages and sends their Burrows-Wheeler transform.

A range merges its shards' transforms without sorting suffixes again. An interleaving of all
suffixes by their first h bytes becomes one by h + 5 bytes when each suffix is preceded by the
five bytes that the transform has before it and the result is dealt out by these. Places where
either differs are where common prefixes end. After MATCH bytes, each interval between such
places is one repeated string, and its smallest document keeps it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.llm import bytetext, lookup
from velostar.llm.workers import releasing, releasing_group
from velostar.session import materialize

MATCH = 50
ANCHOR = 16
# Bytes that one round of merging adds; MATCH is a multiple.
WORD = 5
# Starts of matches that an anchor can serve.
REACH = MATCH - ANCHOR + 1
# Text for which one more range of anchors is asked about, and strings that one range merges.
RANGE_BYTES = 16 << 20
RANGE_STRINGS = 60_000
STEP = 1 << 20
# Strings are told apart by these bits of their anchor's hash and by 60 bits of their own.
ANCHOR_BITS = np.uint64(((1 << 36) - 1) << 28)
# Match starts whose anchors are found at once; places in a block must fit into 24 bits.
BLOCK = 1 << 22

_ROWS = "batch long, range int, a binary, b binary, c binary"


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["batch", "range", "a", "b", "c"])


def _least_places(hashes: np.ndarray) -> np.ndarray:
    """Place of the smallest of each REACH neighbouring hashes."""
    # The hash's upper bits decide, then the place; minima of ever longer stretches.
    least = (hashes >> np.uint64(24) << np.uint64(24)) | np.arange(len(hashes), dtype=np.uint64)
    n, span = len(hashes) - REACH + 1, 1
    while 2 * span <= REACH:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return (np.minimum(least[:n], least[REACH - span: REACH - span + n]) & np.uint64((1 << 24) - 1)).astype(np.int64)


class Passages:
    """Neighbourhoods of anchors: runs of match starts that have the same anchor."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        n = len(data) - MATCH + 1
        self.starts = self.counts = np.zeros(0, np.int64)
        self.anchors = np.zeros(0, np.uint64)
        if n <= 0:
            return
        hashes = bytetext.window_hashes(data, ANCHOR)
        at = np.concatenate([first + _least_places(hashes[first: first + BLOCK + REACH - 1]) for first in range(0, n, BLOCK)])
        whole = np.ones(n + MATCH, bool)
        for end in offsets[1:].tolist():
            whole[max(0, end - MATCH + 1): end] = False
        start = np.flatnonzero(whole[:n])
        anchor = at[start]
        new = np.ones(len(start), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)
        first = np.flatnonzero(new)
        self.starts, self.counts = start[first], np.diff(np.append(first, len(start)))
        # Anchors have small hashes by choice; mixed again, they fill the key ranges evenly.
        self.anchors = bytetext.mix(hashes[anchor[first]] + np.uint64(1))


class Strings:
    """The distinct passages of a batch, and the smallest document that has each of them."""

    def __init__(self, docs: np.ndarray, offsets: np.ndarray, data: np.ndarray):
        passages = Passages(data, offsets)
        self.starts, self.ends, self.anchors = passages.starts, passages.starts + passages.counts + MATCH - 1, passages.anchors
        text = bytetext.mix(bytetext.span_hashes(data, self.starts, self.ends))
        keys = (self.anchors & ANCHOR_BITS) | (text & ~ANCHOR_BITS)
        more = (text >> np.uint64(32)).astype(np.uint32)
        order = np.argsort(keys)
        ranked = keys[order], more[order]
        # Equal strings that other ones part are only asked about twice.
        new = _begins(*ranked)
        self.keys, self.more, self.place = ranked[0][new], ranked[1][new], order[new]
        self.string = np.empty(len(keys), np.int64)
        self.string[order] = np.cumsum(new) - 1
        self.doc = docs[np.searchsorted(offsets, self.starts, "right") - 1]
        self.least = np.full(len(self.keys), np.iinfo(np.int64).max)
        np.minimum.at(self.least, self.string, self.doc)


def _begins(*columns: np.ndarray) -> np.ndarray:
    """Where a sorted row differs from the one before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _own_text(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    docs, sizes = np.frombuffer(row["a"], np.int64), np.frombuffer(row["b"], np.int64)
    return docs, np.concatenate([[0], np.cumsum(sizes)]), lookup.unpacked(row["c"], np.uint8)


def _texts(limit: int):
    """Batches of documents with ``limit`` bytes of text each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch, texts in bytetext.steps(batches, limit=limit):
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            yield _rows([(number, lookup.OWN, ids.tobytes(), np.diff(texts.offsets).tobytes(), lookup.packed(texts.data))])
            number += 1

    return run


def _ask(ranges: int):
    """Each batch's distinct passages, dealt to ranges of their anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                strings = Strings(*_own_text(row))
                edges = _edges(strings.keys, ranges)
                yield _rows([(row["batch"], r, lookup.packed(strings.keys[a:b]), strings.more[a:b].tobytes(), lookup.packed(strings.least[a:b]))
                             for r, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if b > a])

    return run


def _edges(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Ends of the ranges' slices in ascending keys; equal anchors stay together."""
    starts = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64) & ANCHOR_BITS
    return np.concatenate([[0], np.searchsorted(keys, starts), [len(keys)]]).astype(np.int64)


def first_holders(keys: np.ndarray, more: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which strings an earlier document has whole, and which others may share a part with another document."""
    order = np.argsort(keys)
    keys, more, docs = keys[order], more[order], docs[order]
    new = _begins(keys, more)
    string, first = np.cumsum(new) - 1, np.flatnonzero(new)
    least = np.minimum.reduceat(docs, first)
    repeated, merged = np.empty(len(keys), bool), np.empty(len(keys), bool)
    late = docs > least[string]
    anchor = _begins(keys[first] & ANCHOR_BITS)
    group = np.flatnonzero(anchor)
    # If one document is the first to have all of an anchor's strings, no other one has anything to tell.
    several = (np.minimum.reduceat(least, group) < np.maximum.reduceat(least, group))[np.cumsum(anchor) - 1]
    repeated[order], merged[order] = late, several[string] & ~late
    return repeated, merged


def _answer(rows: pa.Table) -> pa.Table:
    """Two bits for each string that a batch asked about."""
    keys = [lookup.unpacked(x, np.uint64) for x in rows.column("a").to_pylist()]
    more = np.concatenate([np.frombuffer(x, np.uint32) for x in rows.column("b").to_pylist()])
    docs = np.concatenate([lookup.unpacked(x, np.int64) for x in rows.column("c").to_pylist()])
    ends = np.cumsum([len(k) for k in keys])
    repeated, merged = first_holders(np.concatenate(keys), more, docs)
    parts = [slice(e - len(k), e) for k, e in zip(keys, ends, strict=True)]
    return pa.table({"batch": rows.column("batch"), "range": rows.column("range"),
                     "a": pa.array([np.packbits(repeated[p]).tobytes() for p in parts], pa.binary()),
                     "b": pa.array([np.packbits(merged[p]).tobytes() for p in parts], pa.binary()),
                     "c": pa.array([b""] * len(parts), pa.binary()),
                     "merged": pa.array([int(merged[p].sum()) for p in parts], pa.int64())})


def sorted_suffixes(letters: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Starts of all suffixes by group, then bytes, then string. Strings end with 0."""
    size = len(letters)
    place = np.arange(size)
    ends = np.flatnonzero(letters == 0)
    string = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1))
    left = ends[string] - place
    padded = np.concatenate([letters, np.zeros(8, letters.dtype)])
    key, depth = group.astype(np.uint64), 5
    for k in range(depth):
        key = key << np.uint64(8) | np.where(left > k, padded[k: k + size], 0).astype(np.uint64)
    order = np.argsort(key)
    new = _begins(key[order])
    place, rank = np.arange(size), np.empty(size, np.int64)
    while True:
        # A suffix's rank is the place of the first one that equals it so far.
        first = np.flatnonzero(new)
        times = np.diff(np.append(first, len(new)))
        rank[order[place]] = np.repeat(place[first], times)
        place = place[np.repeat(times > 1, times)]
        if not len(place):
            return order
        open_ = order[place]
        # Suffixes of one rank have all ended, and go by string, or all go on.
        following = np.where(left[open_] >= depth, rank[np.minimum(open_ + depth, size - 1)], string[open_])
        key = rank[open_].astype(np.uint64) << np.uint64(32) | following.astype(np.uint64)
        by_key = np.argsort(key)
        order[place], new = open_[by_key], _begins(key[by_key])
        depth *= 2


def _shards(asked_ranges: int, ranges: int):
    """Each batch's passages that may repeat in part, as one transform for each range."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("range").to_pylist()
        docs, offsets, data = _own_text(rows[0])
        strings = Strings(docs, offsets, data)
        edges = _edges(strings.keys, asked_ranges)
        asked = [b - a for a, b in zip(edges, edges[1:], strict=False) if b > a]
        repeated, merged = (np.concatenate([np.unpackbits(np.frombuffer(r[c], np.uint8), count=n) for r, n in zip(rows[1:], asked, strict=True)] + [np.zeros(0, np.uint8)]) > 0
                            for c in "ab")
        whole = repeated[strings.string] | (strings.doc > strings.least[strings.string])
        covered = _joined_spans(strings.starts[whole], strings.ends[whole])
        # All documents but the first lose an equal passage whole, so only that one's is merged.
        kept = np.flatnonzero(merged[strings.string] & ~whole)
        chosen = np.flatnonzero(merged)
        chosen = chosen[np.argsort(_dealt(strings.anchors[strings.place[chosen]], ranges), kind="stable")]
        back = np.zeros(len(merged), np.uint32)
        back[chosen] = np.arange(len(chosen))
        result = [(rows[0]["batch"], lookup.OWN, lookup.packed_rising(strings.starts[kept].astype(np.uint32)), lookup.packed(back[strings.string[kept]]), lookup.packed(covered))]
        if len(chosen):
            place, least = strings.place[chosen], strings.least[chosen]
            starts, lengths = strings.starts[place], strings.ends[place] - strings.starts[place] + 1
            dealt = _dealt(strings.anchors[place], ranges)
            letters = np.zeros(int(lengths.sum()), np.uint8)
            ends = np.cumsum(lengths)
            letters[bytetext.ragged(ends - lengths, lengths - 1)] = data[bytetext.ragged(starts, lengths - 1)] + 1
            group = np.repeat(dealt, lengths)
            order = sorted_suffixes(letters, group)
            before = letters[order - 1]      # a string's first suffix is preceded by an end
            counts = (lengths - MATCH).astype(np.uint8)
            sizes, numbers = np.bincount(group, minlength=ranges), np.bincount(dealt, minlength=ranges)
            to = s = 0
            for i in np.flatnonzero(sizes).tolist():
                result.append((rows[0]["batch"], i, lookup.packed(before[to: to + sizes[i]]), lookup.packed(counts[s: s + numbers[i]]), lookup.packed(least[s: s + numbers[i]])))
                to, s = to + sizes[i], s + numbers[i]
        return pa.Table.from_batches([_rows(result)])

    return run


def _dealt(anchors: np.ndarray, ranges: int) -> np.ndarray:
    return np.searchsorted(np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64), anchors, "right")


def _joined_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Ascending spans, joined where they overlap or touch: all starts, then all ends."""
    if not len(starts):
        return np.zeros(0, np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > ends[:-1]
    first = np.flatnonzero(new)
    return np.concatenate([starts[first], ends[np.append(first[1:], len(starts)) - 1]])


def _words_before(before: np.ndarray, previous: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The WORD bytes before each suffix as a number, and the suffix that starts with them."""
    one = before.astype(np.uint64)
    second = previous[previous]
    two = one | one[previous] << np.uint64(8)
    fourth = second[second]
    return two | two[second] << np.uint64(16) | one[fourth] << np.uint64(32), previous[fourth]


def _word_order(words: np.ndarray) -> np.ndarray:
    """Places of the words in ascending order; equal ones stay in order."""
    if len(words) >= 1 << 24:
        return np.argsort(words, kind="stable")
    return (np.sort(words << np.uint64(24) | np.arange(len(words), dtype=np.uint64)) & np.uint64((1 << 24) - 1)).astype(np.int32)


def merge_transforms(transforms: list[np.ndarray], counts: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest owner of each string's matches, string by string.

    ``transforms`` holds the shards' bytes before each sorted suffix, 0 before a string;
    ``counts`` and ``owners`` hold the match starts and the owner of all shards' strings.
    """
    before = np.concatenate(transforms)
    previous = np.empty(len(before), np.int32)    # the suffix that starts one byte earlier
    ends, first = [], 0
    for shard in transforms:
        previous[first + np.argsort(shard, kind="stable")] = np.arange(first, first + len(shard), dtype=np.int32)
        ends.append(np.arange(first, first + int((shard == 0).sum())))
        first += len(shard)
    words, earlier = _words_before(before, previous)
    # Walk all strings backwards at once, to learn how many bytes of each suffix matter.
    suffix, left = np.concatenate(ends), counts + MATCH - 1
    matters, start_of = np.zeros(len(before), np.uint8), np.zeros(len(before), np.int32)
    base, string = np.cumsum(counts) - counts, np.arange(len(counts))
    while len(suffix):
        suffix, left = previous[suffix], left - 1
        matters[suffix] = MATCH - np.maximum(0, left - counts[string] + 1)
        words[suffix[left < WORD]] = 0
        match = left < counts[string]
        start_of[suffix[match]] = (base[string] + left)[match]
        going = left > 0
        suffix, left, string = suffix[going], left[going], string[going]
    merged, interval = np.arange(len(before), dtype=np.int32), np.zeros(len(before), np.int32)
    for depth in range(WORD, MATCH + 1, WORD):
        word = words[merged]
        order = _word_order(word)
        # Intervals are numbered, so that those of suffixes now apart can be compared.
        word, interval, merged = word[order], interval[order], earlier[merged[order]]
        kept = (word > 0) & (matters[merged] >= depth)
        word, interval, merged = word[kept], interval[kept], merged[kept]
        differs = _begins(word, interval)
        # A suffix unlike all others doesn't repeat, and neither does any that it ends.
        shared = ~(differs & np.append(differs[1:], True))
        interval, merged = np.cumsum(differs, dtype=np.int32)[shared], merged[shared]
    result = np.repeat(owners, counts)
    if len(merged):
        place, differs = start_of[merged], _begins(interval)
        least = np.minimum.reduceat(result[place], np.flatnonzero(differs))
        result[place] = least[np.cumsum(differs) - 1]
    return result, base


def _merge(rows: pa.Table) -> pa.Table:
    """For each shard's strings, runs of match starts with the same smallest document."""
    transforms = [lookup.unpacked(x, np.uint8) for x in rows.column("a").to_pylist()]
    each = [lookup.unpacked(x, np.uint8).astype(np.int64) for x in rows.column("b").to_pylist()]
    counts, owners = np.concatenate(each), np.concatenate([lookup.unpacked(x, np.int64) for x in rows.column("c").to_pylist()])
    least, base = merge_transforms(transforms, counts, owners)
    new = np.ones(len(least), bool)
    new[1:] = least[1:] != least[:-1]
    new[base] = True
    run = np.flatnonzero(new)
    length = np.diff(np.append(run, len(least))).astype(np.uint8)
    runs = np.diff(np.searchsorted(run, np.append(base, len(least)))).astype(np.uint8)
    strings = np.concatenate([[0], np.cumsum([len(e) for e in each])])
    cuts = np.concatenate([[0], np.cumsum(runs.astype(np.int64))])[strings]
    return pa.table({"batch": rows.column("batch"), "range": rows.column("range"),
                     "a": pa.array([lookup.packed(runs[a:b]) for a, b in zip(strings, strings[1:], strict=False)], pa.binary()),
                     "b": pa.array([lookup.packed(length[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()),
                     "c": pa.array([lookup.packed(least[run[a:b]]) for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())})


def _remove(rows: pa.Table) -> pa.Table:
    """Cuts the covered bytes out of a batch's texts."""
    rows = sorted(rows.to_pylist(), key=lambda r: r["range"])
    text, places, answers = rows[0], rows[1], rows[2:]
    docs, offsets, data = _own_text(text)
    starts, string = lookup.unpacked_rising(places["a"], np.uint32).astype(np.int64), lookup.unpacked(places["b"], np.uint32).astype(np.int64)
    change = np.zeros(len(data) + 1, np.int32)
    whole = lookup.unpacked(places["c"], np.int64)
    np.add.at(change, whole[: len(whole) // 2], 1)
    np.add.at(change, whole[len(whole) // 2:], -1)
    if answers:
        runs = np.concatenate([lookup.unpacked(r["a"], np.uint8) for r in answers]).astype(np.int64)
        length = np.concatenate([lookup.unpacked(r["b"], np.uint8) for r in answers]).astype(np.int64)
        least = np.concatenate([lookup.unpacked(r["c"], np.int64) for r in answers])
        first = np.cumsum(runs) - runs
        within = np.cumsum(length) - length
        within -= np.repeat(within[first], runs)
        run = bytetext.ragged(first[string], runs[string])
        start = np.repeat(starts, runs[string]) + within[run]
        doc = np.repeat(docs[np.searchsorted(offsets, starts, "right") - 1], runs[string])
        earlier = least[run] < doc
        np.add.at(change, start[earlier], 1)
        np.add.at(change, (start + length[run] + MATCH - 1)[earlier], -1)
    covered = np.cumsum(change[:-1]) > 0
    begins = covered.copy()
    begins[1:] &= ~covered[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = covered[heads]
    kept = np.concatenate([[0], np.cumsum(~covered)])[offsets]
    rest = data[~covered].tobytes()
    rest = [rest[a:b] for a, b in zip(kept.tolist(), kept[1:].tolist(), strict=False)]
    return pa.table({"doc_id": docs, "n_bytes": np.diff(offsets), "n_removed": bytetext.sums_by_text(covered.astype(np.int64), offsets),
                     "n_spans": bytetext.sums_by_text(begins.astype(np.int64), offsets),
                     "kept_sha256": [hashlib.sha256(r).hexdigest() for r in rest], "kept": pa.array(rest, pa.binary())})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove each byte inside a string of MATCH bytes that a smaller doc_id has as well.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and kept,
    the bytes that remain; they can end within a character. Texts are compared as given, not
    as cut. A null text is empty. Documents with the same doc_id don't shorten each other.
    """
    asked_ranges = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES
    own = materialize(docs.select("doc_id", "text").mapInArrow(releasing(_texts(STEP)), _ROWS), "texts")
    queries = own.mapInArrow(releasing(_ask(asked_ranges)), _ROWS)
    answers = materialize(queries.groupBy("range").applyInArrow(releasing_group(_answer), f"{_ROWS}, merged long"), "first-holders")
    ranges = 1 + (answers.agg(F.sum("merged")).first()[0] or 0) // RANGE_STRINGS
    shards = materialize(own.unionByName(answers.drop("merged")).groupBy("batch").applyInArrow(releasing_group(_shards(asked_ranges, ranges)), _ROWS), "transforms")
    merged = shards.where(F.col("range") != lookup.OWN).groupBy("range").applyInArrow(releasing_group(_merge), _ROWS)
    places = shards.where(F.col("range") == lookup.OWN)
    # The text comes first, then its passages' places, then the answers.
    together = own.withColumn("range", F.lit(lookup.OWN - 1)).unionByName(places).unionByName(merged)
    return together.groupBy("batch").applyInArrow(releasing_group(_remove), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
