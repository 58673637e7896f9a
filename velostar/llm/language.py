"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of some labelled text. A
document is read from left to right in the longest phrases that the automaton knows; text
of the same language needs fewer of them. The phrases a letter, weighted by the bits that
name a place in the labelled text, estimate the cross entropy. The smallest one wins.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostar.llm import bytetext
from velostar.llm.workers import kept_between_tasks, releasing
from velostar.session import materialize

UNKNOWN = "und"
# Whole labelled texts are learnt for each language until they have so many bytes, texts of at
# most MODEL_TEXT_BYTES first. That is the bound of the sample.
SAMPLE_BYTES = 32 << 10
MODEL_TEXT_BYTES = 4 << 10
# Labelled texts of each language that are looked at.
SAMPLE_DOCUMENTS = 128
# Documents are parsed in parts of so many bytes, side by side, which are then joined up.
LANE_BYTES = 512

_letters = bytetext.ALNUM & ~((np.arange(256) >= 0x30) & (np.arange(256) <= 0x39))


def letters_only(texts: bytetext.Texts) -> bytetext.Texts:
    """Lower-case letters, with one space for anything between them."""
    data = bytetext.lower(texts).data.copy()
    # Capitals of Latin-1 stand 32 below their small letters, behind the lead byte C3.
    capital = np.flatnonzero((data[1:] >= 0x80) & (data[1:] < 0x9F) & (data[:-1] == 0xC3)) + 1
    data[capital] += 0x20
    letter = _letters[data]
    data[~letter] = 0x20
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    return bytetext.Texts(data[kept], np.concatenate([[0], np.cumsum(kept)])[texts.offsets])


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of the text; state 0 starts."""
    follow, link, length = [{}], [-1], [0]
    last = 0
    for byte in text:
        new = len(follow)
        follow.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and byte not in follow[at]:
            follow[at][byte] = new
            at = link[at]
        if at >= 0:
            target = follow[at][byte]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(follow)
                follow.append(dict(follow[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at >= 0 and follow[at].get(byte) == target:
                    follow[at][byte] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return follow


def learn(labelled: DataFrame) -> dict[str, bytes]:
    """Sample text of each language: whole texts of the documents whose ids have the smallest hashes.

    Texts over MODEL_TEXT_BYTES are only learnt, shortest first, where a language has no
    others. Rows without text or language are left out.
    """
    size = F.octet_length("text")
    labelled = labelled.where("text is not null and lang is not null") \
        .select("lang", "text", F.xxhash64("doc_id").alias("place"), F.when(size > MODEL_TEXT_BYTES, size).otherwise(0).alias("excess"))
    first = Window.partitionBy("lang").orderBy("excess", "place")
    samples: dict[str, list[bytes]] = {}
    chosen = labelled.drop("text").withColumn("n", F.row_number().over(first)).where(F.col("n") <= SAMPLE_DOCUMENTS)
    for lang, text in labelled.join(F.broadcast(materialize(chosen, "language-samples")), ["lang", "place", "excess"], "left_semi") \
            .orderBy("lang", "excess", "place").select("lang", "text").toLocalIterator():
        own = samples.setdefault(lang, [])
        if sum(map(len, own)) < SAMPLE_BYTES:
            own.append(letters_only(bytetext.texts_of(pa.array([text]))).data.tobytes())
    return {lang: b"\n".join(own) for lang, own in sorted(samples.items())}


class Parser:
    """All languages' automata in one table: a row for each state, a column for each symbol."""

    def __init__(self, samples: dict[str, bytes]):
        used = sorted(set(b"".join(samples.values())) - {0x0A})
        self.symbol = np.full(256, len(used), np.int32)
        self.symbol[used] = np.arange(len(used))
        self.bits = np.array([math.log2(max(2, len(s))) for s in samples.values()])
        tables, roots, base = [], [], 0
        for text in samples.values():
            follow = suffix_automaton(text)
            table = np.full((len(follow), len(used) + 1), -1, np.int32)
            for state, own in enumerate(follow):
                for byte, target in own.items():
                    if byte != 0x0A:
                        table[state, self.symbol[byte]] = base + target
            tables.append(table)
            roots.append(base)
            base += len(follow)
        self.table = np.concatenate(tables) if tables else np.zeros((1, 1), np.int32)
        self.roots = np.array(roots, np.int32)[:, None]

    def _follow(self, state: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next states, and where a phrase ended before the symbol."""
        follow = self.table[state, symbol]
        ended = follow < 0
        # A new phrase starts with this symbol; one that the language lacks is a phrase.
        fresh = self.table[self.roots, symbol]
        return np.where(ended, np.where(fresh < 0, self.roots, fresh), follow), ended

    def phrases(self, texts: bytetext.Texts) -> np.ndarray:
        """Phrases that each text needs in each language: (languages, texts).

        All parts of the texts are parsed at once, as if each began at the start state. Then
        the state that the part before really ended in goes on into the next one, until both
        parses are in the same state; from there on they agree.
        """
        sizes = np.diff(texts.offsets)
        lanes = -(-sizes // LANE_BYTES)
        within = bytetext.ragged(np.zeros(len(lanes), np.int64), lanes) * LANE_BYTES
        start = np.repeat(texts.offsets[:-1], lanes) + within
        length = np.minimum(np.repeat(sizes, lanes) - within, LANE_BYTES)
        order = np.argsort(-length, kind="stable")
        active = np.searchsorted(-length[order], -np.arange(LANE_BYTES), "left")
        symbols = self.symbol[texts.data]
        state = np.repeat(self.roots, len(start), axis=1)
        count = np.zeros(state.shape, np.int32)
        begin = start[order]
        for at, n in enumerate(active.tolist()):
            if not n:
                break
            state[:, :n], ended = self._follow(state[:, :n], symbols[begin[:n] + at])
            count[:, :n] += ended
        back = np.argsort(order)
        count, state = count[:, back], state[:, back]
        entered = np.repeat(self.roots, len(start), axis=1)      # the state each part was parsed from
        language, lane = np.nonzero(np.repeat((within > 0)[None], len(self.roots), axis=0))
        while len(lane):
            old, new = entered[language, lane], state[language, lane - 1]
            entered[language, lane] = new
            at, apart = np.zeros(len(lane), np.int64), np.flatnonzero(old != new)
            while len(apart):
                symbol = symbols[start[lane[apart]] + at[apart]]
                for parse, step in ((old, -1), (new, 1)):
                    parse[apart], ended = self._follow_in(language[apart], parse[apart], symbol)
                    count[language[apart], lane[apart]] += step * ended
                at[apart] += 1
                apart = apart[(old[apart] != new[apart]) & (at[apart] < length[lane[apart]])]
            # A part that now ends in another state changes where the next one is entered.
            moved = (old != new) & (at == length[lane])
            state[language[moved], lane[moved]] = new[moved]
            following = moved & (np.append(within, 0)[lane + 1] > 0)
            language, lane = language[following], lane[following] + 1
        result = np.ones((len(self.roots), len(sizes)))
        np.add.at(result, (slice(None), np.repeat(np.arange(len(sizes)), lanes)), count)
        return result

    def _follow_in(self, language: np.ndarray, state: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same as :meth:`_follow` for single parses of a language each."""
        root = self.roots[language, 0]
        follow, fresh = self.table[state, symbol], self.table[root, symbol]
        return np.where(follow < 0, np.where(fresh < 0, root, fresh), follow), follow < 0


def _parser(samples: dict[str, bytes]) -> Parser:
    """One parser for each worker process."""
    key = zlib.crc32(b"".join(samples.values()))
    worker = kept_between_tasks(__name__)
    if worker.get("key") != key:
        worker.update(key=key, parser=Parser(samples))
    return worker["parser"]


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any alphabet; a null text has none."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """(doc_id, lang_pred, score) of every document from its whole text.

    The score is the part of the runner-up's phrases that the winner saves, from 0 (a tie,
    which the first language by name wins) to 1. A null text or one without a letter is
    ``und``, with score 0, and so is every text if there is nothing to learn from.
    """
    names = list(samples)
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = _parser(shared.value)
        for batch, texts in bytetext.steps(batches):
            known = batch.column(2).to_numpy(zero_copy_only=False).astype(bool) & bool(names)
            best, score = np.zeros(len(known), np.int64), np.zeros(len(known))
            if names:
                bits = parser.phrases(letters_only(texts)) * parser.bits[:, None]
                best = bits.argmin(axis=0)
                if len(names) > 1:
                    first, second = np.partition(bits, 1, axis=0)[:2]
                    score = 1 - first / np.maximum(second, 1e-9)
                else:
                    score += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([names[b] if k else UNKNOWN for b, k in zip(best.tolist(), known.tolist(), strict=True)], pa.string()),
                 pa.array(np.where(known, score, 0.0))], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text", has_letter(F.col("text")).alias("has_letter")).mapInArrow(releasing(run), "doc_id long, lang_pred string, score double")
