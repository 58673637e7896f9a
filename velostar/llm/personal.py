"""Personal data, found by patterns and a skip-chain conditional random field.

Patterns with checks find e-mail addresses, IP addresses, card numbers and phone numbers.
Tokens that look similar but fail the checks, such as a phone number without its plus sign,
become further nodes of a graph, one for each thing however often it occurs. Neighbours in
the text are linked, and so are all tokens that repeat or resemble each other, however far
apart. Loopy message passing then spreads the labels that are certain, so that a document
labels one thing one way.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.llm import bytetext
from velostar.llm.workers import releasing

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
# Documents that the potentials are learnt from.
SAMPLE_DOCUMENTS = 4000
# Log potential of equal labels on two tokens that repeat or resemble each other.
SKIP_WEIGHT = 8.0
# Messages that change by less have settled.
SETTLED = 1e-3
# Digits that two numbers must share at either end to resemble each other.
SHARED_DIGITS = 8

_local = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_domain = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_dotted = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_card = re.compile(r"[0-9](?:[ -]?[0-9])+")
_phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_account = re.compile(r"[A-Za-z0-9_%+-][A-Za-z0-9._%+-]{3,}")
_not_digit = re.compile(r"[^0-9]")


class Span(NamedTuple):
    start: int
    end: int
    kind: int


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _local:
            start -= 1
        domain = _domain.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield Span(start, free, 0)
        at = text.find("@", max(free, at + 1))


def _addresses(text: str) -> Iterator[Span]:
    for run in _dotted.finditer(text):
        parts = run[0].split(".")
        ends = np.cumsum([len(p) + 1 for p in parts]) + run.start() - 1
        for i in range(0, len(parts) - 3, 4):
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts[i: i + 4]):
                yield Span(int(ends[i]) - len(parts[i]), int(ends[i + 3]), 1)


def pattern_spans(text: str) -> list[Span]:
    """Leftmost matches of each kind that don't overlap and pass the kind's check."""
    found = list(_emails(text)) + list(_addresses(text))
    for m in _card.finditer(text):
        digits = _not_digit.sub("", m[0]) if m.end() - m.start() < 64 else ""
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append(Span(m.start(), m.end(), 2))
    found += [Span(m.start(), m.end(), 3) for m in _phone.finditer(text) if 9 <= len(_not_digit.sub("", m[0])) <= 15]
    return sorted(found, key=lambda s: (s.start, s.kind))


def loose_spans(text: str, certain: list[Span]) -> list[Span]:
    """Numbers of 9 to 19 digits and account names of found addresses, outside certain spans."""
    accounts = {text[s.start: text.index("@", s.start)].lower() for s in certain if s.kind == 0}
    found = [m.span() for m in _card.finditer(text) if 9 <= len(_not_digit.sub("", m[0][:64])) <= 19]
    if accounts:
        found += [m.span() for m in _account.finditer(text) if m[0].rstrip(".").lower() in accounts]
    free, taken = [], sorted((s.start, s.end) for s in certain)
    at = reach = 0
    for start, end in sorted(found):
        while at < len(taken) and taken[at][0] < end:
            reach, at = max(reach, taken[at][1]), at + 1
        if start >= reach:
            free.append(Span(start, start + len(text[start:end].rstrip(".")), NONE))
            reach = end
    return free


def feature(text: str, span: Span) -> str:
    """What a token looks like, without the mark that its pattern asks for."""
    token = text[span.start: span.end]
    digits = _not_digit.sub("", token)
    return f"{len(digits)}:{'a' if '@' in token else '.' if token.count('.') == 3 else ' ' if len(digits) < len(token) else ''}:{bool(digits) and luhn(digits)}"


class Potentials(NamedTuple):
    tokens: dict[str, np.ndarray]   # log potentials of the labels, for each feature
    unseen: np.ndarray
    chain: np.ndarray               # of each pair of neighbouring labels


def learn(docs: DataFrame) -> Potentials:
    """Log potentials from the labels that the patterns give in a bounded sample.

    About SAMPLE_DOCUMENTS documents with a digit or an @ sign, those whose ids have the
    smallest hashes.
    """
    count = docs.count()
    share = min(1.0, SAMPLE_DOCUMENTS / max(count, 1))
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    pairs, alone, chain = Counter(), Counter(), np.ones((NONE + 1, NONE + 1))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).to_pylist():
                certain = pattern_spans(text)
                spans = sorted(certain + loose_spans(text, certain))
                if spans:
                    yield pa.RecordBatch.from_pydict({"looks": [[feature(text, s) for s in spans]], "kinds": [[s.kind for s in spans]]})

    sample = docs.where((order <= math.ceil((1 << 30) * share)) & F.col("text").rlike("[0-9@]")).select("text")
    seen = sample.mapInArrow(releasing(features), "looks array<string>, kinds array<long>")
    steps = seen.select(F.inline(F.arrays_zip("looks", "kinds"))).groupBy("looks", "kinds").count()
    for look, kind, n in steps.collect():
        pairs[look, kind] += n
        alone[look] += n
    follow = seen.select(F.explode(F.zip_with("kinds", F.slice("kinds", 2, F.size("kinds")), lambda a, b: a * (NONE + 1) + b)).alias("pair"))
    for pair, n in follow.where("pair is not null").groupBy("pair").count().collect():
        chain[divmod(pair, NONE + 1)] += n
    prior = np.array([sum(n for (_, k), n in pairs.items() if k == kind) + 1.0 for kind in range(NONE + 1)])
    prior /= prior.sum()
    tokens = {look: np.log((np.array([pairs[look, k] for k in range(NONE + 1)]) + prior) / (n + 1)) for look, n in alone.items()}
    chain /= chain.sum()
    # A look that the sample lacks counts as seen once, without a label.
    return Potentials(tokens, np.log((np.eye(NONE + 1)[NONE] + prior) / 2), np.log(chain / np.outer(chain.sum(1), chain.sum(0))))


def _keys(text: str, span: Span) -> tuple[str, ...]:
    """What a token shares with those that repeat or resemble it: its name, and its first and last digits."""
    token = text[span.start: span.end]
    digits = _not_digit.sub("", token)
    name = digits if _card.fullmatch(token) else token.partition("@")[0].lower()
    if len(digits) < SHARED_DIGITS or span.kind == 0:
        return (name,)
    return name, "<" + digits[:SHARED_DIGITS], ">" + digits[-SHARED_DIGITS:]


def _pass_messages(own: np.ndarray, ends: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Beliefs of all nodes once the messages along the links have settled."""
    source, target = np.concatenate([ends[:, 0], ends[:, 1]]), np.concatenate([ends[:, 1], ends[:, 0]])
    weight = np.concatenate([weight, weight.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(ends))
    message, belief = np.zeros((len(source), own.shape[1])), own.copy()
    live, step, rounds = np.arange(len(source)), 0.5, 0    # damped, for loops
    while len(live):
        sent = np.logaddexp.reduce((belief[source[live]] - message[back[live]])[:, :, None] + weight[live], axis=1)
        change = step * (sent - sent.max(axis=1, keepdims=True) - message[live])
        message[live] += change
        np.add.at(belief, target[live], change)
        moved = live[np.abs(change).max(axis=1) > SETTLED]
        again, reached = np.zeros(len(source), bool), np.zeros(len(own), bool)
        again[moved], reached[target[moved]] = True, True
        live = np.flatnonzero(again | reached[source])
        rounds += 1
        if rounds > len(own):
            # Every label has had time to cross the graph; what still swings is calmed.
            step *= 0.9
    return belief


def consistent_labels(text: str, spans: list[Span], potentials: Potentials) -> np.ndarray:
    """Most likely label of each token after loopy message passing; certain ones stay.

    Tokens of one name are one node. A certain token speaks to each token that shares a key
    with it. Other nodes that share a key are linked through a common node for that key,
    whose links weigh as much as those between all pairs would.
    """
    kinds = np.array([s.kind for s in spans])
    certain: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(NONE + 1))
    nodes: dict[tuple[str, ...], int] = {}
    node = np.full(len(spans), -1)
    for i, span in enumerate(spans):
        keys = _keys(text, span)
        if span.kind == NONE:
            node[i] = nodes.setdefault(keys, len(nodes))
        else:
            for key in keys:
                certain[key][span.kind] += SKIP_WEIGHT
    loose = node >= 0
    size = np.bincount(node[loose], minlength=len(nodes))
    sharing = defaultdict(list)
    for keys, at in nodes.items():
        for key in keys:
            sharing[key].append(at)
    groups = sorted({tuple(group) for group in sharing.values() if len(group) > 1})
    own = np.zeros((len(nodes) + len(groups), NONE + 1))
    for i in np.flatnonzero(loose).tolist():
        own[node[i]] += potentials.tokens.get(feature(text, spans[i]), potentials.unseen)
    for keys, at in nodes.items():
        own[at] += size[at] * sum(certain[key] for key in keys if key in certain)
    # Neighbours whose label is known, or is the same by name, need no message.
    left, right = node[:-1], node[1:]
    for to, known, chain in ((right, (left < 0) & (right >= 0), potentials.chain[kinds[:-1]]),
                             (left, (left >= 0) & (right < 0), potentials.chain.T[kinds[1:]]),
                             (left, (left >= 0) & (left == right), np.diag(potentials.chain)[None].repeat(len(left), 0))):
        np.add.at(own, to[known], chain[known])
    apart = (left >= 0) & (right >= 0) & (left != right)
    ends, times = np.unique(np.stack([left[apart], right[apart]], axis=1), axis=0, return_counts=True)
    links, weight = [ends], [times[:, None, None] * potentials.chain]
    for hub, group in enumerate(groups, len(nodes)):
        members = np.array(group)
        links.append(np.stack([members, np.full(len(group), hub)], axis=1))
        pairs = size[members] * (size[members].sum() - size[members])
        weight.append(SKIP_WEIGHT * pairs[:, None, None] * np.eye(NONE + 1))
    belief = _pass_messages(own, np.concatenate(links), np.concatenate(weight))
    return np.where(loose, belief.argmax(axis=1)[node], kinds)


def find_spans(text: str, potentials: Potentials) -> tuple[list[Span], list[Span]]:
    """Spans from patterns, and those that the random field adds."""
    certain = pattern_spans(text)
    loose = loose_spans(text, certain)
    if not loose:
        return certain, []
    spans = sorted(certain + loose)
    labels = consistent_labels(text, spans, potentials)
    return certain, [s._replace(kind=int(k)) for s, k in zip(spans, labels, strict=True) if s.kind == NONE and k != NONE]


SPAN = "struct<start:int,end:int,kind:string>"
_marks = np.isin(np.arange(256), [*b"0123456789@"])


def _found(batches: Iterator[pa.RecordBatch], potentials: Potentials) -> Iterator[tuple[pa.RecordBatch, list]]:
    """The batches with each text's certain and added spans; None for a text without a digit or @."""
    for batch, texts in bytetext.steps(batches):
        marked = bytetext.sums_by_text(_marks[texts.data].astype(np.int64), texts.offsets) > 0
        column = batch.column(batch.schema.get_field_index("text"))
        yield batch, [find_spans(column[i].as_py(), potentials) if look else None for i, look in enumerate(marked.tolist())]


def personal_data(docs: DataFrame, potentials: Potentials) -> DataFrame:
    """(doc_id, base, added) of every document: arrays of spans in code points.

    ``base`` comes from the patterns, ``added`` from the random field. A null text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(potentials)
    kinds = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _found(batches, shared.value):
            spans = [[[{"start": s.start, "end": s.end, "kind": KINDS[s.kind]} for s in f[i]] if f else [] for f in found] for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(x, kinds) for x in spans]], names=["doc_id", "base", "added"])

    return docs.select("doc_id", "text").mapInArrow(releasing(run), f"doc_id long, base array<{SPAN}>, added array<{SPAN}>")


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind; overlapping spans become one."""
    parts, at = [], 0
    for span in sorted(spans):
        if span.start >= at:
            parts += [text[at: span.start], f"[{KINDS[span.kind].upper()}]"]
        at = max(at, span.end)
    return "".join(parts) + text[at:]


def mask(docs: DataFrame, potentials: Potentials) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in brackets."""
    shared = docs.sparkSession.sparkContext.broadcast(potentials)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _found(batches, shared.value):
            at = batch.schema.get_field_index("text")
            texts = [masked(old, certain + added) if (certain + added) else old for old, (certain, added) in
                     zip(batch.column(at).to_pylist(), (f or ([], []) for f in found), strict=True)]
            columns = list(batch.columns)
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(releasing(run), docs.schema)
