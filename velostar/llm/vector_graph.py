"""Approximate nearest neighbours by cosine, through one pruned neighbour graph for each shard.

Rows are dealt to shards. Each shard links its vectors in a directed graph: a greedy search
for a new vector proposes neighbours, and pruning keeps a near one only if no kept neighbour
is clearly nearer to it, so that edges point in different directions. A query walks every
shard's graph with a beam of the best vectors seen so far, and the shards' finds are ranked
together by their exact cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.llm import vectors

# Edges that leave a vector, vectors that a search keeps in sight, and the factor by which
# a kept neighbour must be nearer to another one to make that one's edge superfluous.
EDGES = 32
BEAM = 64
RELAXATION = 1.2
# Vectors of the beam whose edges are followed in one step.
EXPANDED = 4
# Vectors that are linked with each other before the first search.
SEEDS = 64
INSERTED = 512

SHARD_SCHEMA = "ids binary, first binary, values binary, graph binary"
QUERY_SCHEMA = "query_ids binary, query_values binary"


def normalised(values: np.ndarray) -> np.ndarray:
    """Vectors of length 1; each is first scaled by a power of two, so that no square overflows."""
    scaled = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, initial=0))[1][:, None])
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` and the same row of ``b``, in double precision."""
    a, b = (np.ldexp(m, -np.frexp(np.abs(m).max(axis=1, initial=0))[1][:, None]) for m in (a, b))
    return np.einsum("ij,ij->i", a, b) / np.sqrt(np.einsum("ij,ij->i", a, a) * np.einsum("ij,ij->i", b, b))


def prune(points: np.ndarray, owners: np.ndarray, candidates: np.ndarray, edges: int = EDGES,
          relaxation: float = RELAXATION) -> np.ndarray:
    """Out-edges for each owner, chosen from its row of candidates (-1: none)."""
    vectors_ = points[candidates]
    apart = 2 - 2 * np.einsum("ijk,ik->ij", vectors_, points[owners])
    apart[(candidates < 0) | (candidates == owners[:, None])] = np.inf
    between = 2 - 2 * vectors_ @ vectors_.transpose(0, 2, 1)
    rows, kept = np.arange(len(owners)), np.full((len(owners), edges), -1, np.int32)
    left = apart.copy()
    for edge in range(edges):
        nearest = left.argmin(axis=1)
        open_ = np.isfinite(left[rows, nearest])
        if not open_.any():
            break
        kept[open_, edge] = candidates[rows, nearest][open_]
        covered = relaxation * between[rows, nearest] <= apart
        covered[rows, nearest] = True
        left[covered & open_[:, None]] = np.inf
    return kept


def beam_search(points: np.ndarray, graph: np.ndarray, entry: int, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """For each query the ``beam`` nearest vectors that a walk from ``entry`` meets, nearest first.

    All queries walk at once. A walk ends when every vector in its beam has been expanded.
    """
    count = len(queries)
    seen = np.zeros((count, len(points) + 1), bool)       # the last column stands for no vector
    ids = np.full((count, beam), -1, np.int32)
    near = np.full((count, beam), -np.inf, np.float32)
    expanded = np.ones((count, beam), bool)
    ids[:, 0], near[:, 0], expanded[:, 0] = entry, queries @ points[entry], False
    seen[:, entry] = seen[:, -1] = True
    walking = np.arange(count)
    while len(walking):
        # Vectors in the beam are sorted, so the first ones not yet expanded are the nearest.
        todo = ~expanded[walking]
        chosen = todo & (np.cumsum(todo, axis=1) <= EXPANDED)
        expanded[walking] |= chosen
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :EXPANDED]
        sources = np.where(np.take_along_axis(chosen, order, 1), np.take_along_axis(ids[walking], order, 1), -1)
        met = np.where(sources[:, :, None] >= 0, graph[sources], -1).reshape(len(walking), -1)
        # A vector met twice in one step counts once.
        met.sort(axis=1)
        met[:, 1:][met[:, 1:] == met[:, :-1]] = -1
        fresh = ~seen[walking[:, None], met]
        row, column = np.nonzero(fresh)
        new = met[row, column]
        seen[walking[row], new] = True
        found = np.full(met.shape, -np.inf, np.float32)
        found[row, column] = np.einsum("ij,ij->i", points[new], queries[walking[row]])
        all_near = np.concatenate([near[walking], found], axis=1)
        best = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
        near[walking] = np.take_along_axis(all_near, best, 1)
        ids[walking] = np.take_along_axis(np.concatenate([ids[walking], np.where(fresh, met, -1)], axis=1), best, 1)
        done = np.concatenate([expanded[walking], ~fresh], axis=1)
        expanded[walking] = np.take_along_axis(done, best, 1)
        walking = walking[~expanded[walking].all(axis=1)]
    return ids


def _link_back(points: np.ndarray, graph: np.ndarray, sources: np.ndarray) -> None:
    """Add the reverse of the sources' edges; a vector with too many edges is pruned again."""
    targets = graph[sources]
    source, target = np.repeat(sources, targets.shape[1]), targets.ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    for turn in range(int(place.max(initial=-1)) // EDGES + 1):
        now = place // EDGES == turn
        owners, row = np.unique(target[now], return_inverse=True)
        more = np.full((len(owners), EDGES), -1, np.int32)
        more[row, place[now] % EDGES] = source[now]
        for part in np.array_split(np.arange(len(owners)), -(-len(owners) // INSERTED)):
            graph[owners[part]] = prune(points, owners[part], np.concatenate([graph[owners[part]], more[part]], axis=1))


def build_graph(points: np.ndarray) -> np.ndarray:
    """Out-edges of every vector (-1: none). Vectors come in batches, each searched on the graph so far.

    The entry of every search is vector 0.
    """
    graph = np.full((len(points) + 1, EDGES), -1, np.int32)      # the last row belongs to no vector
    seeds = np.arange(min(SEEDS, len(points)))
    graph[seeds] = prune(points, seeds, np.tile(seeds.astype(np.int32), (len(seeds), 1)))
    at = len(seeds)
    while at < len(points):
        batch = np.arange(at, min(2 * at, at + INSERTED, len(points)))
        graph[batch] = prune(points, batch, beam_search(points, graph, 0, points[batch]))
        _link_back(points, graph, batch)
        at = batch[-1] + 1
    return graph


def pack_shard(rows: pa.Table) -> dict[str, np.ndarray]:
    """A shard's distinct vectors with their graph; equal vectors share a place and keep all ids.

    The vector nearest to the mean comes first: it is the entry of every search.
    """
    ids, values = rows["vec_id"].combine_chunks().to_numpy(), vectors.matrix(rows["vector"].combine_chunks())
    values, owner = np.unique(values, axis=0, return_inverse=True)
    points = normalised(values)
    middle = int((points @ points.mean(axis=0)).argmax())
    order = np.random.default_rng(len(points)).permutation(len(points))
    order = np.concatenate([[middle], order[order != middle]])
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    held = np.unique(np.stack([place[owner.ravel()], ids], axis=1), axis=0)
    first = np.searchsorted(held[:, 0], np.arange(len(order) + 1))
    return {"ids": held[:, 1].copy(), "first": first.astype(np.int64), "values": values[order],
            "graph": build_graph(points[order].astype(np.float32))}


def search_shard(shard: dict, query: dict, neighbours: int) -> dict[str, np.ndarray]:
    """The shard's nearest rows for each query, ``neighbours`` and one more in case the query is among them."""
    ids, first = np.frombuffer(shard["ids"], np.int64), np.frombuffer(shard["first"], np.int64)
    values = np.frombuffer(shard["values"]).reshape(len(first) - 1, -1)
    query_ids = np.frombuffer(query["query_ids"], np.int64)
    values, queries = vectors.same_width(values, np.frombuffer(query["query_values"]).reshape(len(query_ids), -1))
    points, units = normalised(values).astype(np.float32), normalised(queries).astype(np.float32)
    graph = np.frombuffer(shard["graph"], np.int32).reshape(-1, EDGES)
    met = np.concatenate([beam_search(points, graph, 0, part) for part in np.array_split(units, -(-len(units) // INSERTED))])
    row, column = np.nonzero(met >= 0)
    node = met[row, column]
    score = cosines(queries[row], values[node])
    # Of equal vectors only the smallest ids can be among a query's nearest.
    copies = np.minimum(first[node + 1] - first[node], neighbours + 1)
    row, score = np.repeat(row, copies), np.repeat(score, copies)
    other = ids[np.repeat(first[node] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())]
    keep = other != query_ids[row]
    row, score, other = row[keep], score[keep], other[keep]
    # An id with several vectors counts once, by the nearest one.
    order = np.lexsort((-score, other, row))
    new = np.ones(len(order), bool)
    new[1:] = (row[order][1:] != row[order][:-1]) | (other[order][1:] != other[order][:-1])
    row, score, other = row[order][new], score[order][new], other[order][new]
    order = np.lexsort((other, -score, row))
    row, score, other = row[order], score[order], other[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < neighbours
    return {"query_id": query_ids[row[keep]], "vec_id": other[keep], "score": score[keep]}


def nearest_neighbours(rows: DataFrame, is_query: Column, neighbours: int = 5, shard_rows: int = vectors.BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest rows found for each query row, by cosine.

    ``rows`` needs ``vec_id`` and ``embedding``. Every row is indexed but those whose vector is
    null, zero or has null or non-finite components; they take no part. Shorter vectors count
    as ending in zeros. A row is never its own neighbour, nor is another row with its id. Of
    several query rows with one id the one with the least vector asks. Equal scores go by the
    smaller id. An empty table gives an empty one.
    """
    there = rows.where(F.col("vec_id").isNotNull() & vectors.finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)) \
        .select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks"))
    shards = vectors.in_blocks(there.select("vec_id", "vector"), pack_shard, SHARD_SCHEMA, shard_rows, "vector-graphs")
    asking = there.where("asks").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    queries = vectors.in_blocks(asking, lambda t: {
        "query_ids": t["vec_id"].combine_chunks().to_numpy(), "query_values": vectors.matrix(t["vector"].combine_chunks())},
        QUERY_SCHEMA, vectors.QUERY_ROWS, "vector-queries")
    found = vectors.search_blocks(shards, queries, lambda s, q: search_shard(s, q, neighbours),
                                  "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return vectors.first_by_score(found, ["query_id"], "vec_id", neighbours).select("query_id", "rank", "vec_id", "score")
