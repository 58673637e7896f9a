"""Repairs the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and
an assistant's turn. Edits are laid out as a lattice: a node is a number of turns read and
the role written last, an edge is an edit with its cost. Two Dijkstra searches, one from
each end, meet in the middle. They finish all crossings of equal cost, and of these the one
whose edit letters come first in the alphabet wins.

Conversations may be of any length. Turns are stored in order, in pieces; a conversation's
letters are found from a few bytes for each turn, and texts are only read piece by piece.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.session import materialize

# What may follow each state, by role initial: nothing yet, a system, a user's, an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
SOUND = (NOTHING, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
RIGHT_PAIRS = {"su", "ua", "au"}

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
WHITE_SPACE = " \t\n\x0b\x0c\r"
# Turns in one stored piece, and turns in one search.
PIECE_TURNS = 512
SEARCH_TURNS = 64

Turn = tuple[str, bool]      # role initial ("" if it must be deleted), truncated


def _edits(turn: Turn, state: int) -> Iterator[tuple[str, int, int]]:
    """(letter, next state, cost) of every edit of a turn."""
    initial, truncated = turn
    yield "D", state, DELETE_COST
    if initial:
        if initial in FOLLOWS[state]:
            yield "K", FOLLOWS[state][initial], TRUNCATED_COST * truncated
        for role in ROLES:
            if role in FOLLOWS[state]:
                yield "R", FOLLOWS[state][role], REROLE_COST + TRUNCATED_COST * truncated


def _lattice(turns: tuple[Turn, ...]) -> tuple[dict, dict]:
    """Edges that leave and that enter each node (turns read, state), as (letter, other node, cost)."""
    leaving = {(i, s): [] for i in range(len(turns) + 1) for s in FOLLOWS}
    entering = {node: [] for node in leaving}
    for i, state in leaving:
        ways = [("I", (i, FOLLOWS[state][role]), INSERT_COST) for role in ROLES if role in FOLLOWS[state]]
        if i < len(turns):
            ways += [(letter, (i + 1, after), cost) for letter, after, cost in _edits(turns[i], state)]
        for letter, node, cost in ways:
            leaving[i, state].append((letter, node, cost))
            entering[node].append((letter, (i, state), cost))
    return leaving, entering


@lru_cache(100_000)
def cheapest_edits(turns: tuple[Turn, ...], start: int, goals: tuple[int, ...]) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits that lead from ``start`` to one of ``goals``.

    Edges without a cost always read a turn, so nodes of equal cost are settled in the order
    of turns; a node's letters are then final when it is settled.
    """
    leaving, entering = _lattice(turns)
    best = {(0, start): (0, "")}, {(len(turns), s): (0, "") for s in goals}
    heaps = [(0, 0, (0, start))], [(0, -len(turns), node) for node in best[1]]
    settled: tuple[set, set] = set(), set()
    shortest = None
    while heaps[0] and heaps[1] and (shortest is None or heaps[0][0][0] + heaps[1][0][0] <= shortest):
        side = 0 if heaps[0][0][0] <= heaps[1][0][0] else 1
        cost, _, node = heapq.heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side].add(node)
        letters = best[side][node][1]
        for letter, other, more in (entering if side else leaving)[node]:
            label = cost + more, letter + letters if side else letters + letter
            if other not in best[side] or label < best[side][other]:
                best[side][other] = label
                heapq.heappush(heaps[side], (label[0], -other[0] if side else other[0], other))
            if other in best[1 - side]:
                total = label[0] + best[1 - side][other][0]
                shortest = total if shortest is None else min(shortest, total)
    crossings = [(best[0][n][0] + best[1][n][0], best[0][n][1] + best[1][n][1]) for n in best[0].keys() & best[1].keys()]
    return min(crossings, default=None)


def repair(turns: list[Turn]) -> tuple[int, str]:
    """Cost and letters of a whole conversation's cheapest edits.

    Long ones are searched in parts, from every state in which the part before can end.
    """
    reached = {NOTHING: (0, "")}
    parts = [tuple(turns[i: i + SEARCH_TURNS]) for i in range(0, len(turns), SEARCH_TURNS)] or [()]
    for number, part in enumerate(parts, 1):
        ends = [(s,) for s in FOLLOWS] if number < len(parts) else [SOUND]
        after = {}
        for goals in ends:
            ways = [(cost + way[0], letters + way[1]) for start, (cost, letters) in reached.items()
                    if (way := cheapest_edits(part, start, goals))]
            if ways:
                after[goals[0]] = min(ways)
        reached = after
    return reached[SOUND[0]]


def ordered_pieces(rows: DataFrame) -> DataFrame:
    """Store all turns in order, in pieces of one conversation each.

    Ranges are cut by turn and text as well, so a long conversation spreads over many tasks.
    """
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    last = F.right(F.rtrim(text, F.lit(WHITE_SPACE)), F.lit(1))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "_begin", "_same", "_row"]
    turns = rows.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"), last.alias("last"),
        F.substring(text, 1, 64).alias("_begin"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("_same"),
        F.monotonically_increasing_id().alias("_row"))
    ranged = turns.repartitionByRange(*order).sortWithinPartitions(*order) \
        .select("conv_id", "turn", "role", "last", F.col("_same").alias("same"), "text", F.monotonically_increasing_id().alias("piece"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, places = batch.column("conv_id").to_numpy(), batch.column("piece").to_numpy()
            starts = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))
            starts = np.union1d(starts, np.arange(0, len(ids), PIECE_TURNS))
            offsets = pa.array(np.append(starts, len(ids)), pa.int32())
            lists = {c: pa.ListArray.from_arrays(offsets, batch.column(c)) for c in ("turn", "role", "last", "same", "text")}
            yield pa.RecordBatch.from_arrays([pa.array(ids[starts]), pa.array(places[starts]), *lists.values()],
                                             names=["conv_id", "piece", *lists])

    schema = "conv_id long, piece long, turn array<long>, role array<string>, last array<string>, same array<string>, text array<string>"
    return materialize(ranged.mapInArrow(pieces, schema), "conversation-pieces")


def _by_conversation(pieces: DataFrame, *order: str | Column) -> DataFrame:
    return pieces.repartition("conv_id").sortWithinPartitions("conv_id", "piece", *order)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def find_edits(pieces: DataFrame) -> DataFrame:
    """One row for each piece: its edit letters and the state before them.

    A conversation's first piece also holds its counts of faults, its cost and all its letters.
    """
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, group in groupby(_rows(batches), key=lambda r: r["conv_id"]):
            held = [(r["piece"], len(r["role"]), r["turn"], r["role"], r["last"], r["same"]) for r in group]
            numbers = {t for h in held for t in h[2] if t is not None}
            seen, turns, initials = set(), [], []
            blank = duplicate = truncated = 0
            for _, _, _, roles, lasts, sames in held:
                for role, last, same in zip(roles, lasts, sames, strict=True):
                    initials.append(role[:1])
                    first_fault = "blank" if not last else "duplicate" if same in seen else "truncated" if last not in ".!?" else ""
                    blank += first_fault == "blank"
                    duplicate += first_fault == "duplicate"
                    truncated += first_fault == "truncated"
                    seen.add(same)
                    turns.append(("" if first_fault in ("blank", "duplicate") else role[:1] or "-", first_fault == "truncated"))
            cost, letters = repair(turns)
            counts = {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, "blank": blank, "duplicate": duplicate,
                      "truncated": truncated, "illegal": sum(a + b not in RIGHT_PAIRS for a, b in zip(initials, initials[1:])),
                      "cost": cost, "audit": letters}
            out, at, turn, state = [], 0, 0, NOTHING
            for number, (piece, size, *_) in enumerate(held, 1):
                begin, before, left = at, state, size
                while at < len(letters) and (left or number == len(held)):
                    left -= letters[at] != "I"
                    turn, state = _step(letters[at], turns, turn, state)
                    at += 1
                out.append({"conv_id": conv_id, "piece": piece, "before": before, "letters": letters[begin:at]} | (counts if number == 1 else {}))
            yield pa.RecordBatch.from_pylist(out, schema=EDITS)

    outlines = pieces.select("conv_id", "piece", "turn", F.transform("role", lambda r: F.left(r, F.lit(1))).alias("role"), "last", "same")
    return materialize(_by_conversation(outlines).mapInArrow(solve, EDITS_SCHEMA), "conversation-edits")


def _step(letter: str, turns: list[Turn], turn: int, state: int) -> tuple[int, int]:
    if letter == "K":
        state = FOLLOWS[state][turns[turn][0]]
    elif letter in "RI":
        state = FOLLOWS[state][_new_role(state)]
    return turn + (letter != "I"), state


def _new_role(state: int) -> str:
    """The only one of user and assistant that may follow."""
    return next(r for r in ROLES if r in FOLLOWS[state])


EDITS_SCHEMA = ("conv_id long, piece long, before int, letters string, gaps long, blank long, duplicate long, truncated long, "
                "illegal long, cost long, audit string")
EDITS = pa.schema([(n, {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[t]) for n, t in (c.split() for c in EDITS_SCHEMA.split(", "))])


def _edited(piece: dict, edits: dict) -> Iterator[tuple[str, str]]:
    """(role, text) of a piece's turns after its edits."""
    turns, state = iter(zip(piece["role"], piece["text"], strict=True)), edits["before"]
    for letter in edits["letters"]:
        role, text = (None, "") if letter == "I" else next(turns)
        if letter == "D":
            continue
        new = role[:1] if letter == "K" else _new_role(state)
        state = FOLLOWS[state][new]
        yield role if letter == "K" else ROLES[new], text


def _repaired(pieces: DataFrame, edits: DataFrame, finish, schema: str) -> DataFrame:
    """Bring each piece's texts and edits together and pass every conversation's turns to ``finish``."""
    both = pieces.select("conv_id", "piece", "role", "text", F.lit(None).cast("int").alias("before"), F.lit(None).cast("string").alias("letters")) \
        .unionByName(edits.select("conv_id", "piece", "before", "letters"), allowMissingColumns=True)

    def turns(group: Iterator[dict]) -> Iterator[tuple[str, str]]:
        for edit in group:
            yield from _edited(next(group), edit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, group in groupby(_rows(batches), key=lambda r: r["conv_id"]):
            yield from finish(conv_id, turns(group))

    return _by_conversation(both, F.asc_nulls_last("before")).mapInArrow(run, schema)


def repaired_turns(pieces: DataFrame, edits: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text): the repaired conversations, with turns numbered from 0."""
    def finish(conv_id: int, turns: Iterator[tuple[str, str]]) -> Iterator[pa.RecordBatch]:
        for number, (role, text) in enumerate(turns):
            yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "turn": number, "role": role, "text": text}])
    return _repaired(pieces, edits, finish, "conv_id long, turn long, role string, text string")


def repaired_digests(pieces: DataFrame, edits: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): digest of the ``role:text`` lines, read one after another."""
    def finish(conv_id: int, turns: Iterator[tuple[str, str]]) -> Iterator[pa.RecordBatch]:
        digest = hashlib.sha256()
        for number, (role, text) in enumerate(turns):
            digest.update(f"{chr(10) * (number > 0)}{role}:{text}".encode())
        yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "repaired_sha256": digest.hexdigest()}])
    return _repaired(pieces, edits, finish, "conv_id long, repaired_sha256 string")


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``conv_id, turn, role, text``.

    Turns are read by number (null first), then role, then text. Each turn's first fault
    counts: ``blank``, ``duplicate`` (role and text occurred earlier) or ``truncated`` (no end
    mark). ``audit`` has a letter for each edit: Keep, Rerole, Delete, Insert. A null role or
    text is read as one space; rows without a conv_id take no part; equal rows are duplicates
    of the first; an empty table gives an empty one.
    """
    pieces = ordered_pieces(rows)
    edits = find_edits(pieces)
    return edits.where("audit is not null").drop("piece", "before", "letters").join(repaired_digests(pieces, edits), "conv_id")
