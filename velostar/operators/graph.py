"""The station network: weighted PageRank and connected components.

Rentals are first reduced to weighted station-pair edges (combined map-side); the
iterations then run as DataFrame joins over edges and one row per station, with
lineage cut in checkpoint storage every few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostar.operators.analyses import one_way_trips
from velostar.session import materialize


def station_edges(fact: DataFrame) -> DataFrame:
    """Directed edges ``(src, dst, w)``: one-way rentals per station pair."""
    return (one_way_trips(fact)
            .groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))
            .agg(F.count(F.lit(1)).cast("double").alias("w")))


def station_flow_rank(fact: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                      check_every: int = 5) -> DataFrame:
    """Weighted PageRank of stations; dangling stations spread their rank evenly.

    Each round is r'(v) = d * c(v) + (1 - d * sum(c)) / N, where c(v) is the rank
    flowing into v along out-weight-normalised edges. Because ranks sum to 1, the
    teleport and dangling terms together equal (1 - d * sum(c)) / N, so no separate
    pass over dangling nodes is needed. Runs until the L1 change is below ``tol``; each
    round shrinks it by the factor ``damping``, so that point is always reached.
    """
    edges = materialize(station_edges(fact))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    norm = materialize(edges.join(out_w, "src").select(
        "src", "dst", (F.col("w") / F.col("out_weight")).alias("p")))
    nodes = materialize(edges.select(F.col("src").alias("station_id"))
                        .union(edges.select(F.col("dst").alias("station_id"))).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select("station_id", F.lit(None).cast("double").alias("rank"))
    ranks = nodes.select("station_id", F.lit(1.0 / n).alias("rank"))
    # The normalising sum runs over one row per station, a set bounded by the network.
    everything = Window.partitionBy()
    while True:
        prev = ranks
        for _ in range(check_every):
            contrib = (norm.join(ranks.withColumnRenamed("station_id", "src"), "src")
                       .groupBy(F.col("dst").alias("station_id"))
                       .agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
            u = nodes.join(contrib, "station_id", "left").select(
                "station_id", (F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("u"))
            ranks = u.select("station_id",
                             (F.col("u") + (F.lit(1.0) - F.sum("u").over(everything)) / n).alias("rank"))
        ranks = materialize(ranks)
        delta = (ranks.join(prev.withColumnRenamed("rank", "prev"), "station_id")
                 .agg(F.sum(F.abs(F.col("rank") - F.col("prev"))).alias("d")).first()["d"])
        if delta < tol:
            return ranks


def _least_neighbour(links: DataFrame) -> DataFrame:
    """(node, least): the smallest of a node and its neighbours, combined before the shuffle."""
    return links.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; the component is its smallest node.

    ``links`` has columns ``a`` and ``b``; repeated links and loops are allowed. The loop
    runs until no link changes, which takes a number of rounds logarithmic in the size of
    the largest component. Each round is stored, so that a lost executor costs one round.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "links")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        # Large star: every larger neighbour links to the smallest one.
        large = both.join(_least_neighbour(both), "node").where("other > node") \
            .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        # Small star: every smaller neighbour, and the node itself, links to the smallest one.
        least = _least_neighbour(large)
        small = large.join(least, "node").where("other <> least") \
            .select(F.col("other").alias("node"), F.col("least").alias("other")) \
            .unionByName(least.select("node", F.col("least").alias("other"))).distinct()
        links = materialize(small, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select("node", F.col("other").alias("component"))
        seen = state


def route_graph_components(fact: DataFrame) -> DataFrame:
    """Connected groups of stations linked by one-way rentals, named by their smallest station id.

    A station that only has links within a group of others needs few rounds, however long the
    chain between them.
    """
    pairs = materialize(station_edges(fact).select("src", "dst"), "station-pairs")
    stations = pairs.select(F.col("src").alias("station_id")).union(pairs.select("dst")).distinct()
    found = connected_components(pairs.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    grouped = stations.join(found, stations["station_id"] == found["node"], "left") \
        .select("station_id", F.coalesce("component", "station_id").alias("component_id"))
    return grouped.withColumn("component_size", F.count(F.lit(1)).over(Window.partitionBy("component_id")))
