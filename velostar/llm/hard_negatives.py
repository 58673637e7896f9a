"""Hard negatives for contrastive training, by threshold joins on an inverted index.

For an anchor and one of its positives, hard negatives are the best-scoring rows of other
labels within a window of scores below the positive's. Each block of rows is joined with the
anchors under a score threshold:

- Dimensions are ordered by weight. A row is listed only under its first ones: the rest is
  left out once the norm of what remains can't reach the threshold for any anchor.
- Scores add up dimension by dimension. A pair is dropped when its partial score and the
  norms of what remains stay below the threshold.
- The threshold starts at the upper end of the windows and is lowered for those anchors
  whose windows aren't full, down to the windows' lower end at most.

So the result is exact. Scores are inner products of whole numbers, exact up to 2**53.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.llm import vectors
from velostar.session import materialize

# Parts of the way from the upper to the lower end of the windows at which thresholds lie.
LOWERED = (1 / 16, 1 / 4, 1.0)
# Dimensions whose lists are read between two prunings.
DIMENSIONS = 16
# Anchors that are joined at once.
JOINED = 128
# More than the rounding of sums of squares can take off a bound.
SLACK = 1 + 1e-9

BLOCK_SCHEMA = "ids binary, labels binary, values binary"
QUERY_SCHEMA = "query_ids binary, query_labels binary, query_values binary, lows binary, highs binary"


def remaining_norms(values: np.ndarray) -> np.ndarray:
    """Norm of each row from every dimension on, with a last column of zeros."""
    squares = np.zeros((len(values), values.shape[1] + 1))
    squares[:, :-1] = np.cumsum((values * values)[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(squares) * SLACK


def threshold_join(rows: np.ndarray, norms: np.ndarray, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, score) of all pairs whose inner product is at least the query's ``least``.

    ``norms`` are the rows' remaining norms. Both sides have their weightiest dimensions first.
    """
    width = rows.shape[1]
    query_norms = remaining_norms(queries)
    # From this dimension on, a row can't reach any threshold by what remains of it.
    listed = (norms[:, :-1] * query_norms[:, :-1].max(axis=0) >= least.min()).sum(axis=1) if least.min() > 0 else np.full(len(rows), width)
    live = np.argsort(-listed, kind="stable")
    live = live[: np.count_nonzero(listed)]
    partial = np.zeros((len(queries), len(live)))
    added = np.zeros(len(live), np.int64)                # dimensions in each row's partial scores
    for at in range(0, width, DIMENSIONS):
        # Rows are ordered by the length of their listing, so a dimension's list is a prefix.
        to, end = min(at + DIMENSIONS, width), np.count_nonzero(listed[live] > at)
        partial[:, :end] += queries[:, at:to] @ rows[live[:end], at:to].T
        added[:end] = to
        hopeful = partial + query_norms[:, added] * norms[live, added] >= least[:, None]
        kept = hopeful.any(axis=0)
        live, partial, added, hopeful = live[kept], partial[:, kept], added[kept], hopeful[:, kept]
    query, place = np.nonzero(hopeful)
    row, score = live[place], partial[query, place]
    short = np.flatnonzero(added[place] < width)
    for part in np.array_split(short, 1 + len(short) // 100_000):
        score[part] = np.einsum("ij,ij->i", queries[query[part]], rows[row[part]])
    kept = score >= least[query]
    return query[kept], row[kept], score[kept]


def fill_windows(block: dict, query: dict, same_label: bool, limit: int) -> dict[str, np.ndarray]:
    """The block's ``limit`` best rows in every window of every query, of its own or of other labels."""
    ids, labels = np.frombuffer(block["ids"], np.int64), np.frombuffer(block["labels"], np.int64)
    query_ids, query_labels = np.frombuffer(query["query_ids"], np.int64), np.frombuffer(query["query_labels"], np.int64)
    rows, queries = vectors.same_width(np.frombuffer(block["values"]).reshape(len(ids), -1),
                                       np.frombuffer(query["query_values"]).reshape(len(query_ids), -1))
    weightiest = np.argsort(-(rows * rows).sum(axis=0), kind="stable")
    rows, queries = rows[:, weightiest], queries[:, weightiest]
    norms = remaining_norms(rows)
    # No score lies outside the product of two norms.
    bound = remaining_norms(queries)[:, :1] * norms[:, 0].max()
    lows = np.maximum(np.frombuffer(query["lows"]).reshape(len(query_ids), -1), -bound)
    highs = np.minimum(np.frombuffer(query["highs"]).reshape(len(query_ids), -1), bound)
    usable = lows <= highs
    low, high = np.where(usable, lows, np.inf).min(axis=1), np.where(usable, highs, np.inf).min(axis=1)
    found = []
    waiting = np.flatnonzero(usable.any(axis=1))
    for share in LOWERED:
        unfilled = []
        for part in np.array_split(waiting, 1 + len(waiting) // JOINED):
            if not len(part):
                continue
            least = high[part] - (high[part] - low[part]) * share if share < 1 else low[part]
            who, row, score = threshold_join(rows, norms, queries[part], least)
            fit = ((labels[row] == query_labels[part[who]]) == same_label) & (ids[row] != query_ids[part[who]])
            who, score, other = who[fit], score[fit], ids[row[fit]]
            order = np.lexsort((other, -score, who))
            who, score, other = who[order], score[order], other[order]
            # A copy of a row counts once.
            new = np.ones(len(who), bool)
            new[1:] = (who[1:] != who[:-1]) | (score[1:] != score[:-1]) | (other[1:] != other[:-1])
            who, score, other = who[new], score[new], other[new]
            full, best = np.ones(len(part), bool), []
            for window in range(lows.shape[1]):
                inside = np.flatnonzero((score >= lows[part[who], window]) & (score <= highs[part[who], window]))
                first = inside[np.arange(len(inside)) - np.searchsorted(who[inside], who[inside]) < limit]
                counts = np.bincount(who[first], minlength=len(part))
                full &= (counts == limit) | (least <= lows[part, window]) | ~usable[part, window]
                best.append((first, np.full(len(first), window)))
            first, window = (np.concatenate(c) for c in zip(*best, strict=True))
            done = full[who[first]]
            first, window = first[done], window[done]
            found.append((query_ids[part[who[first]]], window.astype(np.int32), other[first], score[first].astype(np.int64)))
            unfilled.append(part[~full])
        waiting = np.concatenate([waiting[:0], *unfilled])
    columns = zip(*found, strict=True) if found else ([np.zeros(0, t)] for t in (np.int64, np.int32, np.int64, np.int64))
    return dict(zip(("anchor_id", "window", "vec_id", "score"), map(np.concatenate, columns), strict=True))


def _packed(prefix: str, scale: float):
    def pack(rows):
        column = lambda name: rows[name].combine_chunks()
        arrays = {f"{prefix}ids": column("vec_id").to_numpy(), f"{prefix}labels": column("label").to_numpy(),
                  f"{prefix}values": np.floor(scale * vectors.matrix(column("vector")))}
        if "windows" in rows.column_names:
            windows = column("windows")
            edges = np.tile([np.inf, -np.inf], (len(windows), max(1, int(windows.value_lengths().to_numpy().max())), 1))
            lengths = windows.value_lengths().to_numpy()
            flat = windows.flatten()
            edges[np.arange(edges.shape[1]) < lengths[:, None]] = np.stack([flat.field("low").to_numpy(), flat.field("high").to_numpy()], axis=1)
            arrays |= {"lows": edges[:, :, 0].copy(), "highs": edges[:, :, 1].copy()}
        return arrays
    return pack


def mine_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), scale: float = 256.0) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` needs ``vec_id``, ``label`` and ``embedding``. Components are scaled and rounded
    down to whole numbers. An anchor's positives are its best-scoring other rows of the same
    label; a positive's negatives are the best of other labels whose score lies within
    ``window`` per cent of the positive's. Equal scores go by the smaller id. Where there are
    fewer rows than asked for, all are returned; a positive with a negative score has none.

    Rows with a null id or label, or a vector that is null or has null or non-finite
    components, take no part. Shorter vectors count as ending in zeros. Copies of a row count
    once; of several anchor rows with one id the least asks. An empty table gives an empty one.
    """
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & vectors.finite(F.col("embedding"))) \
        .select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector"), is_anchor.alias("asks"))
    blocks = vectors.in_blocks(usable.drop("asks"), _packed("", scale), BLOCK_SCHEMA, vectors.BLOCK_ROWS, "labelled-vectors")
    anchors = materialize(usable.where("asks").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"), "anchors")

    def best(asking: DataFrame, same_label: bool, limit: int) -> DataFrame:
        queries = vectors.in_blocks(asking, _packed("query_", scale), QUERY_SCHEMA, vectors.QUERY_ROWS, "anchor-windows")
        found = vectors.search_blocks(blocks, queries, lambda b, q: fill_windows(b, q, same_label, limit),
                                      "anchor_id long, window int, vec_id long, score long").distinct()
        return vectors.first_by_score(found, ["anchor_id", "window"], "vec_id", limit)

    whole = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = materialize(best(anchors.withColumn("windows", whole), True, positives), "positives")
    low, high = window
    edges = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", (F.col("score") * low / 100).alias("low"), (F.col("score") * high / 100).alias("high")))).alias("windows"))
    asking = anchors.join(edges, anchors["vec_id"] == edges["anchor_id"]).drop("anchor_id")
    far = best(asking, False, negatives)
    return near.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")) \
        .join(far.select("anchor_id", "window", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")), ["anchor_id", "window"]) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
