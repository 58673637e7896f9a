"""Best-fit packing of documents into fixed-length token sequences.

Packing runs in supersteps. Documents are ranked by length, longest first. In each
superstep all documents of one length look for their successor among the gaps: the
smallest gap that still holds them. Where several want the same gap, ranks decide: the
r-th document gets the r-th gap. The gaps shrink, and the next superstep follows.

Lengths are whole numbers up to the sequence length, so documents of one length are
interchangeable and gaps of one size as well. The sweeps therefore work on runs (length,
first rank, count), whose number depends on the sequence length and not on the data; the
documents themselves stay distributed and only look up their run.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostar.llm import bytetext
from velostar.llm.workers import kept_between_tasks, releasing
from velostar.session import materialize

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
# Documents of one length are ranked in this many parts, so that no length is one task's.
RANK_PARTS = 64
# Distinct text chunks whose ids a worker remembers before it starts afresh.
REMEMBERED_CHUNKS = 100_000

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The tokenizer's JSON text, read by Spark so that any store will do, or from disk."""
    if "://" in path:
        return "\n".join(r[0] for r in spark.read.text(path, wholetext=True).collect())
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_ranks(tokenizer: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE whose ids follow the order of its merges."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    model = json.loads(tokenizer)["model"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    ids = [model["vocab"][a + b] for a, b in merges]
    if ids != sorted(ids):
        raise ValueError("the tokenizer's ids do not follow the order of its merges")
    singles = {c: model["vocab"][c] for c in byte_of}
    merged = {a + b: i for (a, b), i in zip(merges, ids, strict=True)}
    return {bytes(byte_of[c] for c in token): i for token, i in (singles | merged).items()}


def _encoding(tokenizer: str):
    """One encoder for each worker process, and the ids of chunks that it has encoded."""
    key = zlib.crc32(tokenizer.encode())
    worker = kept_between_tasks(__name__)
    if worker.get("key") != key:
        import tiktoken

        worker.update(key=key, known={}, encode=tiktoken.Encoding(
            "byte-bpe", pat_str=_SPLIT, mergeable_ranks=byte_ranks(tokenizer), special_tokens={}).encode_ordinary)
    return worker["encode"], worker["known"]


def _chunk_starts(texts: bytetext.Texts) -> np.ndarray:
    """Places where the tokenizer always splits: a space before a visible character.

    Lead bytes of non-ASCII white space (C2, E1, E2, E3) don't count as visible.
    """
    follows = np.zeros(256, bool)
    follows[0x21:0x7F] = follows[0xC3:0xE1] = follows[0xE4:] = True
    cut = np.zeros(len(texts.data), bool)
    cut[:-1] = (texts.data[:-1] == 0x20) & follows[texts.data[1:]]
    cut[texts.offsets[1:-1][texts.offsets[1:-1] < len(cut)] - 1] &= False
    cut[texts.offsets[:-1][texts.offsets[:-1] < len(cut)]] = True
    return np.flatnonzero(cut)


def token_ids(texts: bytetext.Texts, tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """All texts' token ids end to end, and the offset of each text.

    Each distinct chunk of the texts is encoded once and its ids are copied to its places.
    """
    encode, known = _encoding(tokenizer)
    starts = _chunk_starts(texts)
    if not len(starts):
        return np.zeros(0, np.uint32), np.zeros(len(texts.offsets), np.int64)
    ends = np.append(starts[1:], len(texts.data))
    keys, places, chunk = bytetext.distinct(bytetext.span_hashes(texts.data, starts, ends))
    if len(known) > REMEMBERED_CHUNKS:
        known.clear()
    raw, found = texts.data.tobytes(), []
    for key, a, b in zip(keys.tolist(), starts[places].tolist(), ends[places].tolist(), strict=True):
        ids = known.get(key)
        if ids is None:
            ids = known[key] = encode(raw[a:b].decode("utf-8"))
        found.append(ids)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))
    each = lengths[chunk]
    ids = flat[bytetext.ragged((np.cumsum(lengths) - lengths)[chunk], each)]
    before = np.concatenate([[0], np.cumsum(each)])
    return ids, before[np.searchsorted(starts, texts.offsets)]


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut every document's ids, with the end id behind them, into pieces of ``capacity``.

    Only a document with more ids is cut; its first piece takes what is left over. A null
    text is an empty one and yields the end id alone. ``docs`` needs ``doc_id`` and ``text``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in bytetext.steps(batches):
            ids, offsets = token_ids(texts, shared.value)
            rows = []
            for doc, a, b in zip(batch.column(0).to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                own = np.append(ids[a:b], END_OF_TEXT).astype("<u4")
                end = len(own) % capacity or capacity
                start = piece = 0
                while start < len(own):
                    rows.append((doc, piece, start, end - start, zlib.crc32(own[start:end].tobytes())))
                    start, end, piece = end, end + capacity, piece + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(releasing(cut), PIECE_SCHEMA)


def best_fit_runs(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Supersteps over the counted lengths: (length, first rank, end rank, sequence, offset).

    The document of rank r in a run goes to sequence ``sequence + r - first rank``.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)   # gap size: (first sequence, count)
    runs, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            gap = next((g for g in range(length, capacity + 1) if gaps.get(g)), None)
            if gap is None:
                # No gap holds them: open just enough sequences for all that remain.
                gap, new = capacity, -(-left // (capacity // length))
                gaps[capacity].append((opened, new))
                opened += new
            sequence, free = gaps[gap].pop()
            taken = min(free, left)
            if taken < free:
                gaps[gap].append((sequence + taken, free - taken))
            if gap > length:
                gaps[gap - length].append((sequence, taken))
            runs.append((length, rank, rank + taken, sequence, capacity - gap))
            rank, left = rank + taken, left - taken
    return runs


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    ``pieces`` is read three times and should be a stored table. Rows that are equal are
    packed one by one; an empty table gives an empty one.
    """
    spark = pieces.sparkSession
    part = F.pmod(F.xxhash64(*[F.col(c) for c in pieces.columns]), F.lit(RANK_PARTS)).cast("int")
    parted = pieces.withColumn("_part", part)
    # At most capacity x RANK_PARTS rows, whatever the size of the data.
    sizes = parted.groupBy("length", "_part").count().collect()
    counts: dict[int, int] = defaultdict(int)
    befores = []
    for length, number, n in sorted(sizes):
        befores.append((length, number, counts[length]))
        counts[length] += n
    runs = best_fit_runs(counts, capacity)
    before = spark.createDataFrame(befores, "length long, _part int, _before long")
    plan = spark.createDataFrame(runs, "length long, _from long, _to long, _sequence long, offset long")
    within = Window.partitionBy("length", "_part").orderBy("doc_id")
    ranked = parted.withColumn("_row", F.row_number().over(within)) \
        .join(F.broadcast(before), ["length", "_part"]) \
        .withColumn("_rank", F.col("_before") + F.col("_row") - 1)
    placed = ranked.join(F.broadcast(plan), "length") \
        .where((F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
    return placed.select(*pieces.columns, (F.col("_sequence") + F.col("_rank") - F.col("_from")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents with their place in the packed sequences."""
    return pack(materialize(tokenized_pieces(docs, tokenizer, capacity), "pieces"), capacity)
