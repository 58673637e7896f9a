"""Conversation repair against dynamic programming over whole edit strings."""

from __future__ import annotations

import hashlib
import random

from velostar.llm import conversation_repair as repair
from velostar.llm import workers

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """(cost, letters, repaired turns) of ``turns`` given as (role, text, must be deleted, truncated)."""
    def insert(ways):
        for _ in range(4):
            for state, (cost, letters, out) in list(ways.items()):
                for new in set(FOLLOWS[state]) - {"s"}:
                    better(ways, new, (cost + 2, letters + "I", [*out, (NAMES[new], "")]))
        return ways

    def better(ways, state, way):
        if state not in ways or way[:2] < ways[state][:2]:
            ways[state] = way

    ways = insert({"": (0, "", [])})
    for role, text, doomed, truncated in turns:
        after = {}
        for state, (cost, letters, out) in ways.items():
            better(after, state, (cost + 3, letters + "D", out))
            if not doomed:
                if role[:1] and role[:1] in FOLLOWS[state]:
                    better(after, role[:1], (cost + truncated, letters + "K", [*out, (role, text)]))
                for new in set(FOLLOWS[state]) - {"s"}:
                    better(after, new, (cost + 2 + truncated, letters + "R", [*out, (NAMES[new], text)]))
        ways = insert(after)
    return min(ways[s] for s in ("", "a") if s in ways)


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    chance = random.Random(3)
    for size in [0, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 12, 20, 63, 64, 65, 130, 300] * 4:
        turns = [(chance.choice(["user", "assistant", "assistant", "system", "tool", ""]), "x", chance.random() < 0.2, chance.random() < 0.2)
                 for _ in range(size)]
        found = repair.repair([("" if doomed else role[:1] or "-", truncated) for role, _, doomed, truncated in turns])
        assert found == cheapest(turns)[:2]


def plain_repair(rows):
    """Counts, cost, letters and digest of one conversation's (turn, role, text) rows."""
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    seen, faults, turns = set(), [], []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
        turns.append((role, text, faults[-1] in ("blank", "duplicate"), faults[-1] == "truncated"))
    numbers = {t for t, _, _ in rows if t is not None}
    cost, letters, out = cheapest(turns)
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, letters,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()), out


def test_conversations_with_odd_rows_are_repaired_in_pieces(spark, monkeypatch):
    """All turns here are made up, many of them damaged on purpose."""
    monkeypatch.setattr(repair, "PIECE_TURNS", 7)
    workers.ship_package(spark)
    chance = random.Random(8)
    texts = ["Hello there.", "Yes!", "And then", "", " \n", None, "Why?  ", "Ça va…", "No."]
    rows = [(c, chance.choice([None, *range(size)]), chance.choice(["user", "assistant", "system", None]), chance.choice(texts) if chance.random() < 0.5 else f"Turn {i}.")
            for c, size in enumerate([1, 2, 3, 5, 8, 90]) for i in range(size)]
    rows += [(10, 0, "user", "long " * 50_000), (10, 1, "assistant", "Fine."), (None, 1, "user", "Nobody's turn.")]
    rows += [(11, 4, "user", "Again.")] * 40
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, piece string, same int").repartition(3)
    found = {r.conv_id: tuple(r)[1:] for r in repair.repair_conversations(table).collect()}
    want = {c: plain_repair([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows} - {None}}
    assert found == {c: w[0] for c, w in want.items()}

    pieces = repair.ordered_pieces(table)
    turns = repair.repaired_turns(pieces, repair.find_edits(pieces)).collect()
    assert sorted(map(tuple, turns)) == sorted((c, n, *turn) for c, w in want.items() for n, turn in enumerate(w[1]))


def test_no_conversations_give_no_rows(spark):
    workers.ship_package(spark)
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.repair_conversations(empty).collect() == []
