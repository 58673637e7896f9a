"""Daily van rebalancing between structurally imbalanced stations.

Bikes pile up at sink stations and drain from source stations, so vans carry bikes
from sinks to sources. Each station's daily quantity is its lifetime net flow per
active day, rounded up and capped by its docks. Moves are matched greedily by
distance in rounds: candidates come only from neighbouring cells of a spatial grid
(an equi-join on cell keys, never all station pairs); in each round every sink
offers its remaining bikes to its nearest source with room, each source accepts
offers nearest first up to its need, and the grid widens when a round adds nothing.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostar.functions.geo import great_circle_km
from velostar.session import materialize

NEIGHBOURS = [(di, dj) for di in (-1, 0, 1) for dj in (-1, 0, 1)]


def daily_imbalance(dim_station: DataFrame, active_days: int) -> DataFrame:
    """Structural stations with valid capacity and a position, with their daily need
    (sources, positive) or surplus (sinks, negative), capped by docks."""
    qty = F.least(F.ceil(F.abs(F.col("net_outflow")) / F.lit(max(active_days, 1))), F.col("docks_count"))
    return (dim_station.where(F.col("is_structural_imbalance") & ~F.col("has_capacity_error")
                              & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                              & (F.col("net_outflow") != 0))
            .select("station_id", "latitude", "longitude", "flow_role",
                    qty.cast("long").alias("qty")).where(F.col("qty") > 0))


def _cells(df: DataFrame, size: float) -> DataFrame:
    return df.withColumn("ci", F.floor(F.col("latitude") / size)).withColumn("cj", F.floor(F.col("longitude") / size))


def rebalancing_plan(dim_station: DataFrame, fact: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Van moves (pickup sink -> drop-off source) with bikes per day and distance.

    Rounds go on until no sink has bikes left or no source has room. A round either moves
    bikes or widens the grid, which soon covers the globe, so the plan is always complete.
    """
    active_days = fact.agg(F.count_distinct(F.to_date("start_date"))).first()[0] or 0
    need = materialize(daily_imbalance(dim_station, active_days), "rebalance-need")
    sinks = need.where(F.col("flow_role") == "sink").select(
        F.col("station_id").alias("pick"), F.col("latitude").alias("plat"), F.col("longitude").alias("plon"),
        F.col("qty").alias("supply"))
    sources = need.where(F.col("flow_role") == "source").select(
        F.col("station_id").alias("drop"), F.col("latitude").alias("dlat"), F.col("longitude").alias("dlon"),
        F.col("qty").alias("demand"))
    moves = None
    size = cell_deg
    for rnd in count():
        if sinks.limit(1).count() == 0 or sources.limit(1).count() == 0:
            break
        s = _cells(sinks.withColumnRenamed("plat", "latitude").withColumnRenamed("plon", "longitude"), size)
        d = _cells(sources.withColumnRenamed("dlat", "latitude").withColumnRenamed("dlon", "longitude"), size)
        s = s.select("pick", F.col("latitude").alias("plat"), F.col("longitude").alias("plon"), "supply",
                     F.explode(F.array(*[F.struct((F.col("ci") + di).alias("ci"), (F.col("cj") + dj).alias("cj"))
                                         for di, dj in NEIGHBOURS])).alias("c"))
        s = s.select("pick", "plat", "plon", "supply", F.col("c.ci").alias("ci"), F.col("c.cj").alias("cj"))
        d = d.select("drop", F.col("latitude").alias("dlat"), F.col("longitude").alias("dlon"), "demand",
                     "ci", "cj")
        cand = s.join(d, ["ci", "cj"]).select(
            "pick", "drop", "supply", "demand",
            great_circle_km(F.col("plat"), F.col("plon"), F.col("dlat"), F.col("dlon")).alias("km"))
        best = cand.withColumn("_r", F.row_number().over(
            Window.partitionBy("pick").orderBy("km", "drop"))).where(F.col("_r") == 1)
        before = F.coalesce(F.sum("supply").over(
            Window.partitionBy("drop").orderBy("km", "pick").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        alloc = best.select("pick", "drop", "km", F.least(
            F.col("supply"), F.greatest(F.col("demand") - before, F.lit(0))).alias("bikes"))
        alloc = materialize(alloc.where(F.col("bikes") > 0).withColumn("round", F.lit(rnd)), "rebalance-round")
        if alloc.limit(1).count() == 0:
            size *= 2
            if size > 360:
                break
            continue
        moves = alloc if moves is None else moves.unionByName(alloc)
        taken = alloc.groupBy("pick").agg(F.sum("bikes").alias("t"))
        given = alloc.groupBy("drop").agg(F.sum("bikes").alias("g"))
        sinks = materialize(sinks.join(taken, "pick", "left").select(
            "pick", "plat", "plon", (F.col("supply") - F.coalesce(F.col("t"), F.lit(0))).alias("supply"))
            .where(F.col("supply") > 0), "rebalance-sinks")
        sources = materialize(sources.join(given, "drop", "left").select(
            "drop", "dlat", "dlon", (F.col("demand") - F.coalesce(F.col("g"), F.lit(0))).alias("demand"))
            .where(F.col("demand") > 0), "rebalance-sources")
    if moves is None:
        spark = fact.sparkSession
        return spark.createDataFrame([], "pickup_station_id long, dropoff_station_id long, bikes long, "
                                         "distance_km double, round long")
    return (moves.groupBy("pick", "drop").agg(F.sum("bikes").alias("bikes"), F.min("km").alias("km"),
                                              F.min("round").alias("round"))
            .select(F.col("pick").alias("pickup_station_id"), F.col("drop").alias("dropoff_station_id"),
                    F.col("bikes").cast("long").alias("bikes"), F.col("km").alias("distance_km"),
                    F.col("round").cast("long").alias("round"))
            .orderBy("round", "pickup_station_id", "dropoff_station_id"))
