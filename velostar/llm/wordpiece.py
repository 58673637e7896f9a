"""Word-piece counts by a linear longest-match automaton.

A trie of the vocabulary is walked once over each word. Where no child fits, a failure link
leads to the node of what remains after the longest pieces so far are popped, and the number
of popped pieces is known beforehand. So a word's length in greedy longest-match pieces
comes out without building them, in time linear in its letters.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from velostar.llm import bytetext
from velostar.llm.workers import releasing

WORD_END = "</w>"
# A word's last byte is a symbol of its own, since many pieces exist only at a word's end.
LAST = 256

Piece = tuple[int, ...]


def piece(text: bytes, ends_word: bool = False) -> Piece:
    return (*text[:-1], text[-1] + LAST * ends_word)


def read_vocabulary(tokenizer: str) -> set[Piece]:
    """Pieces of a byte-level tokenizer's JSON text."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    parsed = json.loads(tokenizer)
    special = {t["content"] for t in parsed.get("added_tokens", ())}
    pieces = ((t.removesuffix(WORD_END), t.endswith(WORD_END)) for t in parsed["model"]["vocab"] if t not in special)
    return {piece(bytes(byte_of[c] for c in p), last) for p, last in pieces if p and all(c in byte_of for c in p)}


class Automaton:
    """Children, failure links and popped-piece counts of each trie node; node 0 is the root.

    ``finish`` is the number of pieces that remain to be popped when a word ends at a node.
    A link or count of -1 says that no pieces fit.
    """

    def __init__(self, vocabulary: set[Piece]):
        children: list[dict[int, int]] = [{}]
        is_piece = [False]
        for symbols in sorted(vocabulary):
            node = 0
            for byte in symbols:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    is_piece.append(False)
                node = children[node][byte]
            is_piece[node] = node != 0
        fail, popped = [-1] * len(children), [0] * len(children)
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, node in children[parent].items():
                    below.append(node)
                    if is_piece[node]:
                        fail[node], popped[node] = 0, 1
                        continue
                    at, pops = fail[parent], popped[parent]
                    while at >= 0 and byte not in children[at]:
                        at, pops = fail[at], pops + popped[at]
                    if at >= 0:
                        fail[node], popped[node] = children[at][byte], pops
            level = below
        finish = [0] * len(children)
        for node in range(1, len(children)):
            at, pops = node, 0
            while at > 0:
                at, pops = fail[at], pops + popped[at]
            finish[node] = pops if at == 0 else -1
        self.fail, self.popped, self.finish = (np.array(x, np.int32) for x in (fail, popped, finish))
        self.edges = np.array([(n, b, c) for n, own in enumerate(children) for b, c in own.items()], np.int32).reshape(-1, 3)
        self._table = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_table": None}

    def _children(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """A row of children for each node that has any (row 0 is for those without), then
        keys and targets of the edges for last bytes, in order."""
        if self._table is None:
            last = self.edges[:, 1] >= LAST
            inside, ending = self.edges[~last], self.edges[last]
            inner = np.unique(inside[:, 0])
            row = np.zeros(len(self.fail), np.int32)
            row[inner] = np.arange(1, len(inner) + 1)
            table = np.full((len(inner) + 1, LAST), -1, np.int32)
            table[row[inside[:, 0]], inside[:, 1]] = inside[:, 2]
            keys = ending[:, 0].astype(np.int64) * LAST + ending[:, 1] - LAST
            order = np.argsort(keys)
            self._table = row, table, np.append(keys[order], np.iinfo(np.int64).max), np.append(ending[order, 2], -1)
        return self._table

    def _walk(self, here: np.ndarray, pieces: np.ndarray, byte: np.ndarray, last: bool) -> np.ndarray:
        """The next node of each word; words that are stuck pop pieces until the byte fits."""
        row, table, keys, targets = self._children()

        def child(node: np.ndarray, byte: np.ndarray) -> np.ndarray:
            if not last:
                return table[row[node], byte]
            key = node.astype(np.int64) * LAST + byte
            at = np.searchsorted(keys, key)
            return np.where(keys[at] == key, targets[at], -1)

        here = here.copy()
        follow = np.where(here < 0, -1, child(here, byte))
        stuck = np.flatnonzero((follow < 0) & (here >= 0))
        while len(stuck):
            pieces[stuck] += self.popped[here[stuck]]
            here[stuck] = self.fail[here[stuck]]
            stuck = stuck[here[stuck] >= 0]
            follow[stuck] = child(here[stuck], byte[stuck])
            stuck = stuck[follow[stuck] < 0]
        return follow

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of each word, all words walked side by side; 0 for a word that no pieces fit."""
        order = np.argsort(starts - ends, kind="stable")    # longest first, so that a prefix stays active
        starts, ends = starts[order], ends[order]
        before_last = ends - starts - 1
        node, pieces = np.zeros(len(starts), np.int32), np.zeros(len(starts), np.int64)
        still = np.searchsorted(-before_last, -np.arange(before_last[0] if len(starts) else 0), "left")
        for at, active in enumerate(still.tolist()):
            node[:active] = self._walk(node[:active], pieces[:active], data[starts[:active] + at], False)
        node = self._walk(node, pieces, data[ends - 1], True)
        left = np.where(node < 0, -1, self.finish[node])
        result = np.empty(len(starts), np.int64)
        result[order] = np.where(left < 0, 0, pieces + left)
        return result


def count_tokens(docs: DataFrame, vocabulary: set[Piece]) -> DataFrame:
    """(doc_id, n_words, n_tokens, n_unknown) of every document.

    Words are cut at white space, with A-Z in lower case. A word that no pieces fit is one
    unknown token. A null or empty text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Automaton(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in bytetext.steps(batches):
            texts = bytetext.lower(texts)
            words = bytetext.words(texts)
            pieces = shared.value.count(texts.data, words.starts, words.ends)
            unknown = (pieces == 0).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(words.first)), pa.array(bytetext.sums_by_text(pieces + unknown, words.first)),
                 pa.array(bytetext.sums_by_text(unknown, words.first))], names=["doc_id", "n_words", "n_tokens", "n_unknown"])

    return docs.select("doc_id", "text").mapInArrow(releasing(run), "doc_id long, n_words long, n_tokens long, n_unknown long")
