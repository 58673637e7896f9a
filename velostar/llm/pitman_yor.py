"""Language model of hierarchical Pitman-Yor processes, seated as Chinese restaurants.

Each word has a restaurant for the words that follow it. They share a parent, which serves
words without a context. Its parent spells words letter by letter: a restaurant for each
context of three letters, whose parent is the one for two, then one, then none. Every table
that opens in a restaurant seats one customer in its parent. Gibbs sampling draws the number
of tables again and again, given the parent's current predictions, and the predictions of
several draws are averaged. The restaurants of pairs are seated given a first seating of all
words; their tables are then the customers of the final one.

Letters fall into a fixed set of classes, so that the spelling model has a fixed largest size
whatever the corpus. Counts of words and of pairs are looked up in the whole corpus and are
never gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.llm import bytetext, lookup
from velostar.llm.workers import releasing, releasing_group
from velostar.session import StoredTable, materialize, small_batches

DISCOUNT = 0.75
STRENGTH = 1.0
BURN_IN, SAMPLES = 10, 10
# Probability that the next token is the end, before any text is seen.
END_PRIOR = 0.01
END_KEY = np.uint64(0x5E9D)

BOUNDARY, CLASSES = 26, 39
ORDER = 4

_ROWS = "batch long, range int, a binary, b binary, c binary, d binary, e binary"
_TOTALS = ("tokens", "types", "customers", "tables", "spelt")
# Customers of a word and their tables in all samples: whole numbers take less room than a mean.
_SEATED = np.dtype([("customers", np.uint64), ("tables", np.uint64)])
# Steps in which a power of ten of a parent's prediction is sent.
PARENT_STEPS = 1000.0
# Tables of pairs travel to the ranges of their words in rows with this batch.
TABLES = -1
# Executors and workers both hold a batch of texts in memory.
BATCH_BYTES = "4m"


def _letter_classes() -> np.ndarray:
    """a-z, boundary, digits, other ASCII, lead bytes in two classes, the rest in eight."""
    codes = np.arange(256)
    kind = np.full(256, 28)
    kind[0x61:0x7B] = codes[:26]
    kind[0x30:0x3A] = 27
    kind[0x80:0xC0] = 31 + (codes[0x80:0xC0] & 7)
    kind[0xC0:], kind[0xC3] = 30, 29
    return kind


LETTER_CLASS = _letter_classes()


def _word_hashes(data: np.ndarray, words: bytetext.Spans) -> np.ndarray:
    """Hashes of all words, a stretch of text at a time: hashing takes 40 bytes of memory for each byte."""
    cuts = np.searchsorted(words.starts, np.arange(0, len(data) + bytetext.STEP_BYTES, bytetext.STEP_BYTES))
    return np.concatenate([np.zeros(0, np.uint64), *[
        bytetext.span_hashes(data[words.starts[a]: words.ends[b - 1]], words.starts[a:b] - words.starts[a], words.ends[a:b] - words.starts[a])
        for a, b in zip(cuts, cuts[1:], strict=False) if b > a]])


def _spelling(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of every letter with its context, the word's end included, and each word's last place."""
    lengths = ends - starts + ORDER - 1
    last = np.cumsum(lengths)
    letters = np.full(int(lengths.sum()) + ORDER - 1, BOUNDARY, np.int64)
    own = bytetext.ragged(last - lengths + ORDER - 1, ends - starts)
    letters[own] = LETTER_CLASS[data[bytetext.ragged(starts, ends - starts)]]
    codes = letters[: len(letters) - ORDER + 1].copy()
    for k in range(1, ORDER):
        codes = codes * CLASSES + letters[k: len(letters) - ORDER + 1 + k]
    # Between two words stand three boundaries; only the first is an event.
    real = np.ones(len(codes), bool)
    for k in range(1, ORDER - 1):
        real[last - k] = False
    return np.where(real, codes, -1), last


def _sample_tables(customers: np.ndarray, pull: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables for so many customers of one dish; ``pull`` is the weight of a new table.

    The first customers are seated one by one, later ones in blocks that double the number
    seated: while a block is seated, the chance of a new table hardly changes.
    """
    tables = (customers > 0).astype(np.float64)
    seated, left = 1, np.flatnonzero(customers > 1)
    customers, pull = customers[left], pull[left]
    while len(left):
        block = 1 if seated < 16 else seated
        coming = np.minimum(customers - seated, block)
        chance = pull / (pull + seated + (coming - 1) / 2 - DISCOUNT * tables[left] + 1e-12)
        tables[left] += rng.binomial(coming.astype(np.int64), np.clip(chance, 0, 1))
        seated += block
        more = customers > seated
        left, customers, pull = left[more], customers[more], pull[more]
    return tables


def spelling_model(counts: np.ndarray, seed: int = 7) -> np.ndarray:
    """Averaged log10 probability of each letter class after each context of three."""
    rng = np.random.default_rng(seed)
    levels = [counts.astype(np.float64).reshape(-1, CLASSES)]
    for _ in range(ORDER - 1):
        above = np.minimum(levels[-1], 1).reshape(CLASSES, -1, CLASSES) if levels[-1].shape[0] > 1 else levels[-1][None]
        levels.append(above.sum(0))
    tables = [np.minimum(level, 1) for level in levels]
    total = np.zeros_like(levels[0])
    for sweep in range(BURN_IN + SAMPLES):
        guess = np.full((1, CLASSES), 1 / CLASSES)
        for k in reversed(range(ORDER)):
            customers, parent = levels[k], np.tile(guess, (levels[k].shape[0] // guess.shape[0], 1))
            pull = (STRENGTH + DISCOUNT * tables[k].sum(1, keepdims=True)) * parent
            filled = customers > 0
            tables[k] = np.zeros_like(customers)
            tables[k][filled] = _sample_tables(customers[filled], pull[filled], rng)
            new = STRENGTH + DISCOUNT * tables[k].sum(1, keepdims=True)
            guess = (customers - DISCOUNT * tables[k] + new * parent) / (STRENGTH + customers.sum(1, keepdims=True))
        for k in range(ORDER - 1):
            levels[k + 1] = tables[k].reshape(CLASSES, -1, CLASSES).sum(0)
        if sweep >= BURN_IN:
            total += guess
    return np.log10(total / SAMPLES).ravel()


def _count_spellings(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each letter class follows each context, and each byte occurs, in distinct words."""
    size = CLASSES ** ORDER

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size + 256, np.int64)
        for _, texts in bytetext.steps(batches, limit=2 * bytetext.STEP_BYTES):
            texts = bytetext.lower(texts)
            words = bytetext.words(texts)
            places = bytetext.distinct(_word_hashes(texts.data, words))[1]
            starts, ends = words.starts[places], words.ends[places]
            codes, _ = _spelling(texts.data, starts, ends)
            seen[:size] += np.bincount(codes[codes >= 0], minlength=size)
            seen[size:] += np.bincount(texts.data[bytetext.ragged(starts, ends - starts)], minlength=256)
        cell = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(seen[cell])], names=["cell", "n"])

    counts = np.zeros(size + 256, np.int64)
    for cell, n in docs.select("text").mapInArrow(releasing(run), "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        counts[cell] = n
    return counts[:size], counts[size:]


def _frequent_first(level: np.ndarray) -> np.ndarray:
    """Words in the order in which a batch numbers them: small numbers for common ones take little room."""
    return np.argsort(-level.astype(np.int64), kind="stable")


def _ask(docs: DataFrame, ranges: int, spelling: np.ndarray, letter: np.ndarray) -> DataFrame:
    """Each batch's distinct words with their spelling scores, and its documents' tokens."""
    shared = docs.sparkSession.sparkContext.broadcast((spelling.astype(np.float32), letter.astype(np.float32)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        after, within = shared.value
        number = TaskContext.get().partitionId() << 32
        for batch, texts in bytetext.steps(batches, limit=2 * bytetext.STEP_BYTES):
            learnt = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            texts = bytetext.lower(texts)
            words = bytetext.words(texts)
            keys, places, word = bytetext.distinct(np.append(_word_hashes(texts.data, words), END_KEY))
            tokens = np.diff(words.first)
            doc = np.repeat(np.arange(len(tokens)), tokens)
            end = word[-1]
            counted = np.bincount(word[:-1][learnt[doc]], minlength=len(keys))
            counted[end] += learnt.sum()
            real = places < len(words.starts)
            starts, ends = words.starts[places[real]], words.ends[places[real]]
            codes, last = _spelling(texts.data, starts, ends)
            score = np.concatenate([[0], np.cumsum(np.where(codes < 0, 0, after[codes]).astype(np.float64))])
            inside = np.concatenate([[0], np.cumsum(within[texts.data[bytetext.ragged(starts, ends - starts)]], dtype=np.float64)])
            spelt = np.full(len(keys), np.log10(END_PRIOR))
            spelt[real] = np.diff(score[np.concatenate([[0], last])]) + np.diff(inside[np.concatenate([[0], np.cumsum(ends - starts)])]) + np.log10(1 - END_PRIOR)
            level = np.log2(np.bincount(word)).astype(np.uint8)
            short = np.empty(len(keys), np.uint32)
            short[_frequent_first(level)] = np.arange(len(keys))
            edges = lookup.cut(keys, ranges)
            rows = [(number, lookup.OWN, batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).tobytes(), np.stack([tokens, learnt]).astype(np.int64).tobytes(),
                     lookup.packed(short[word]), lookup.packed(level), b"")]
            rows += [(number, i, lookup.packed_rising(keys[a:b]), lookup.packed(counted[a:b].astype(np.uint32)), b"", b"", lookup.packed(spelt[a:b].astype(np.float32)))
                     for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if b > a]
            yield from _table(rows).to_batches()
            number += 1

    return docs.select("doc_id", "text", "learnt").mapInArrow(releasing(run), _ROWS)


def _table(rows: list[tuple]) -> pa.Table:
    types = (pa.int64(), pa.int32(), *[pa.binary()] * 5)
    columns = zip(*rows, strict=True) if rows else [[]] * 7
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["batch", "range", *"abcde"])


def _joined(parts: list[bytes], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *[lookup.unpacked(x, kind) for x in parts]])


def _seat_words(ranges: int, seed: int = 11):
    """Seats all customers of one range of words; answers with counts, served weights, numbers, tables and spellings.

    At first all tokens are customers, and words come with their keys. A word's number is its
    place in the range, times the number of ranges, plus the range. Later the tables of pairs are
    the customers; then the first answers stand for the requests.
    """

    def run(rows: pa.Table) -> pa.Table:
        number, rows = rows.column("range")[0].as_py(), rows.to_pylist()
        pairs, rows = [r for r in rows if r["batch"] == TABLES], [r for r in rows if r["batch"] != TABLES]
        spelt = _joined([r["e"] for r in rows], np.float32)
        if rows[0]["c"]:
            asked = [lookup.unpacked_rising(r["c"], np.uint64) // np.uint64(ranges) for r in rows]
            _, places, word = bytetext.distinct(np.concatenate(asked))
            counts = _joined([r["a"] for r in rows], np.uint32)[places].astype(np.float64)
        else:
            asked = [lookup.unpacked_rising(r["a"], np.uint64) for r in rows]
            _, places, word = bytetext.distinct(np.concatenate(asked))
            counts = np.bincount(word, _joined([r["b"] for r in rows], np.uint32), len(places))
        customers, opened = counts, np.zeros(len(places))
        if pairs:
            customers, opened = (np.bincount(np.concatenate([lookup.unpacked_rising(r[at], np.uint32) for r in pairs]), _joined([r[n] for r in pairs], kind), len(places))
                                 for at, n, kind in (("a", "b", np.uint32), ("c", "d", np.uint64)))
        base = 10.0 ** spelt[places].astype(np.float64)
        rng, tables, seated = np.random.default_rng(seed), np.minimum(customers, 1), np.zeros(len(places), _SEATED)
        seated["customers"] = customers
        for _ in range(SAMPLES):
            # A range has an even share of all words, and so of all tables.
            pull = (STRENGTH + DISCOUNT * tables.sum() * ranges) * base
            tables = _sample_tables(customers, pull, rng)
            seated["tables"] += tables.astype(np.uint64)
        numbers = (np.arange(len(places)) * ranges + number).astype(np.uint64)
        answer = counts.astype(np.uint32), seated, numbers, opened.astype(np.uint64)
        ends = np.cumsum([len(a) for a in asked])
        result = _table([(r["batch"], number, *[(lookup.packed_rising if x is numbers else lookup.packed)(x[word[e - len(a): e]]) for x in answer], r["e"]) for r, a, e in zip(rows, asked, ends, strict=True)])
        # Totals of the range, once.
        for name, total in zip(_TOTALS, (counts.sum(), (counts > 0).sum(), customers.sum(), seated["tables"].sum() / SAMPLES, base[counts > 0].sum()), strict=True):
            result = result.append_column(name, pa.array([float(total)] + [0.0] * (len(asked) - 1)))
        return result

    return run


class _Batch:
    """A batch's tokens in order, with what the corpus knows about its words."""

    def __init__(self, own: dict, answers: list[dict], totals: dict[str, float], ranges: int):
        self.docs = np.frombuffer(own["a"], np.int64)
        self.length, learnt = np.frombuffer(own["b"], np.int64).reshape(2, -1)
        word = _frequent_first(lookup.unpacked(own["d"], np.uint8))[lookup.unpacked(own["c"], np.uint32)]
        self.count, seated, opened, spelt = (_joined([r[c] for r in answers], t) for c, t in zip("abde", (np.uint32, _SEATED, np.uint64, np.float32), strict=True))
        spelt = spelt.astype(np.float64)
        weight = (seated["customers"] - DISCOUNT * (seated["tables"] / SAMPLES)).astype(np.float32)
        self.opened = opened / SAMPLES
        self.number = np.concatenate([lookup.unpacked_rising(r["c"], np.uint64) for r in answers])
        # Each text is followed by its end, which is also the context of the next text's first word.
        self.first = np.concatenate([[0], np.cumsum(self.length + 1)])
        self.word = np.full(self.first[-1], word[-1])
        self.word[bytetext.ragged(self.first[:-1], self.length)] = word[:-1]
        self.before = np.concatenate([word[-1:], self.word[:-1]])
        self.learnt = np.repeat(learnt, self.length + 1)
        fresh = (STRENGTH + DISCOUNT * totals["tables"]) / (STRENGTH + totals["customers"])
        known = np.log10(weight / (STRENGTH + totals["customers"]) + fresh * 10.0 ** spelt + 1e-300)
        self.spelt = np.where(self.count > 0, known, np.log10(fresh) + spelt)
        self.served = np.where(self.count > 0, known, np.log10(fresh * max(1 - totals["spelt"], 1e-12)))
        # Only pairs of learnt words can have been learnt.
        self.paired = np.flatnonzero((self.count[self.before] > 0) & (self.count[self.word] > 0))
        both = self.number[self.before[self.paired]], self.number[self.word[self.paired]]
        keys, places, pair = bytetext.distinct(bytetext.mix(bytetext.mix(both[0]) + both[1]))
        # Within a range pairs go by their words' numbers, so that they and their predictions take little room.
        self.edges = lookup.cut(keys, ranges)
        order = np.lexsort((both[0][places], both[1][places], np.repeat(np.arange(ranges), np.diff(self.edges))))
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        self.places, self.pair = places[order], back[pair]
        self.numbers = both[0][self.places], both[1][self.places]


def _ask_pairs(ranges: int, totals: dict[str, float]):
    """A batch's distinct pairs of words: both numbers, the count, and the parent's prediction."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("range").to_pylist()
        batch = _Batch(rows[0], rows[1:], totals, ranges)
        counted = np.bincount(batch.pair, batch.learnt[batch.paired], len(batch.places)).astype(np.uint32)
        # A thousandth of a power of ten is close enough for the weight of a new table.
        parent = np.round(-PARENT_STEPS * batch.served[batch.word[batch.paired[batch.places]]]).clip(0, 65535).astype(np.uint16)
        before, word = batch.numbers
        return _table([(rows[0]["batch"], i, lookup.packed(before[a:b]), lookup.packed_rising(word[a:b]), lookup.packed(counted[a:b]), lookup.packed(parent[a:b]), b"")
                       for i, (a, b) in enumerate(zip(batch.edges, batch.edges[1:], strict=False)) if b > a])

    return run


def _seat_pairs(ranges: int, seed: int = 13):
    """Seats one range of pairs; answers with served weights, and sends the tables to both words' ranges."""

    def run(rows: pa.Table) -> pa.Table:
        number, rows = rows.column("range")[0].as_py(), rows.to_pylist()
        sizes = [len(lookup.unpacked(r["c"], np.uint32)) for r in rows]
        before = _joined([r["a"] for r in rows], np.uint64)
        word = np.concatenate([lookup.unpacked_rising(r["b"], np.uint64) for r in rows])
        keys, places, pair = bytetext.distinct(bytetext.mix(bytetext.mix(before) + word))
        customers = np.bincount(pair, _joined([r["c"] for r in rows], np.uint32), len(keys))
        parent = 10.0 ** (_joined([r["d"] for r in rows], np.uint16)[places] / -PARENT_STEPS)
        before, word = before[places].astype(np.int64), word[places].astype(np.int64)
        contexts, _, context = bytetext.distinct(before)
        rng, tables = np.random.default_rng(seed), np.minimum(customers, 1)
        seated = SAMPLES * tables
        # A single customer always has one table, so only the others are drawn.
        drawn = np.flatnonzero(customers > 1)
        near, seats, total = context[drawn], tables[drawn], np.zeros(len(drawn))
        alone = np.bincount(context, tables, len(contexts)) - np.bincount(near, seats, len(contexts))
        for _ in range(SAMPLES):
            # A range has an even share of the other pairs of each context.
            others = (alone + np.bincount(near, seats, len(contexts)))[near] - seats
            seats = _sample_tables(customers[drawn], (STRENGTH + DISCOUNT * (seats + ranges * others)) * parent[drawn], rng)
            total += seats
        tables[drawn], seated[drawn] = seats, total
        weight = (customers - DISCOUNT * (seated / SAMPLES)).astype(np.float32)
        ends = np.cumsum(sizes)
        result = [(r["batch"], ranges + number, lookup.packed(weight[pair[e - n: e]]), b"", b"", b"", b"") for r, n, e in zip(rows, sizes, ends, strict=True)]
        words, _, at = bytetext.distinct(word)
        sent = (words, np.bincount(at, tables, len(words)).astype(np.uint32)), (contexts, np.bincount(context, seated, len(contexts)).astype(np.uint64))
        dealt = []
        for numbers, values in sent:
            order = np.argsort(numbers % ranges, kind="stable")
            edges = np.searchsorted((numbers % ranges)[order], np.arange(ranges + 1))
            dealt.append(((numbers // ranges)[order].astype(np.uint32), values[order], edges))
        for i in np.unique(np.concatenate([words, contexts]) % ranges).tolist():
            result.append((TABLES, i, *[pack(x[edges[i]: edges[i + 1]]) for *both, edges in dealt for pack, x in zip((lookup.packed_rising, lookup.packed), both, strict=True)], b""))
        return _table(result)

    return run


def _score(ranges: int, totals: dict[str, float]):
    """Adds up the tokens of each document of a batch."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("range").to_pylist()
        batch = _Batch(rows[0], [r for r in rows[1:] if r["range"] < ranges], totals, ranges)
        weight = np.zeros(len(batch.word))
        weight[batch.paired] = _joined([r["a"] for r in rows if r["range"] >= ranges], np.float32)[batch.pair]
        count, opened = batch.count[batch.before].astype(np.float64), batch.opened[batch.before]
        back, share = (STRENGTH + DISCOUNT * opened) / (STRENGTH + count), weight / (STRENGTH + count)
        served, spelt = (np.where(share > 0, np.log10(share + back * 10.0 ** own[batch.word]), np.log10(back) + own[batch.word]) for own in (batch.served, batch.spelt))
        known = batch.count[batch.word].astype(np.float64)
        plain = np.log10(known + 1) - np.log10(totals["tokens"] + totals["types"] + 1)
        per_doc = [bytetext.sums_by_text(v, batch.first) for v in ((known > 0).astype(np.int64), plain, served, spelt)]
        return pa.table({"doc_id": batch.docs, "n_tokens": batch.length + 1, "n_known": per_doc[0], "base_score": per_doc[1], "score": per_doc[2], "spelt_score": per_doc[3]})

    return run


def score_documents(docs: DataFrame, learnt) -> DataFrame:
    """Log10 probability of every whole text, from the documents where ``learnt`` is true.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (add-one word frequencies),
    score and spelt_score (this model). Both scores know the same outcomes: each word that was
    learnt, and an unknown word. The last one also asks for an unknown word's letters. Tokens are words cut at white space, A-Z in lower case, and the end. A
    null text has the end alone. Without any text to learn from, every word is unknown.
    """
    docs = docs.select("doc_id", "text", F.coalesce(learnt, F.lit(False)).alias("learnt"))
    ranges = lookup.ranges_for(docs)
    with small_batches(docs.sparkSession, BATCH_BYTES):
        counts, letters = _count_spellings(docs.where("learnt"))
        in_class = np.bincount(LETTER_CLASS, letters + 1.0, CLASSES)
        asked = _ask(docs, ranges, spelling_model(counts), np.log10((letters + 1) / in_class[LETTER_CLASS]))
        asked = StoredTable(asked.withColumn("kind", F.when(F.col("range") == lookup.OWN, "own").otherwise("words")), "word-requests", "kind")
    own = asked.part("own")

    def seated(customers: DataFrame) -> tuple[StoredTable, DataFrame, dict[str, float]]:
        answers = StoredTable(customers.groupBy("range").applyInArrow(
            releasing_group(_seat_words(ranges)), ", ".join([_ROWS, *[f"{name} double" for name in _TOTALS]])), "word-answers")
        sums = answers.rows.agg(*[F.sum(name).alias(name) for name in _TOTALS]).first()
        return answers, answers.rows.drop(*_TOTALS), {name: sums[name] or 0.0 for name in _TOTALS}

    # Each table is emptied as soon as later ones hold all that is still needed.
    first, answers, totals = seated(asked.part("words"))
    asked.empty("words")
    pairs = own.unionByName(answers).groupBy("batch").applyInArrow(releasing_group(_ask_pairs(ranges, totals)), _ROWS)
    pairs = materialize(pairs.groupBy("range").applyInArrow(releasing_group(_seat_pairs(ranges)), _ROWS), "pair-answers")
    _, answers, totals = seated(answers.unionByName(pairs.where(F.col("batch") == TABLES)))
    first.empty()
    together = own.unionByName(answers).unionByName(pairs.where(F.col("batch") != TABLES))
    scored = together.groupBy("batch").applyInArrow(releasing_group(_score(ranges, totals)),
                                                  "doc_id long, n_tokens long, n_known long, base_score double, score double, spelt_score double")
    return scored.withColumn("train_tokens", F.lit(int(totals["tokens"])).cast("long"))
