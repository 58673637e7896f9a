"""How many rides bikes last between two visits to a workshop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostar.functions.rows import stacked
from velostar.operators.facts import customer_trips


def service_stretches(staged: DataFrame) -> DataFrame:
    """(bike_id, rides, closed) for every stretch of rides between two workshop visits.

    A visit closes the stretch since the bike's last visit, or since its first ride. What follows
    the last visit is the bike's one open stretch. A stretch may have no rides.

    Rides are numbered within a bike's day. Only visits and one row for each day go on to the
    bike's whole history, so a bike that is used heavily is never one task's.
    """
    own = ["bike_id", "rental_id", "start_date"]
    known = staged.where(F.col("bike_id").isNotNull())
    events = customer_trips(known).select(*own, F.lit(False).alias("visit")).unionByName(
        known.where("is_maintenance_trip").select(*own, F.lit(True).alias("visit"))).distinct()
    day = Window.partitionBy("bike_id", F.to_date("start_date")).orderBy("start_date", "rental_id")
    kept = events.select("*", F.sum(F.when(F.col("visit"), 0).otherwise(1)).over(day).alias("in_day"),
                         F.lead("rental_id").over(day).isNull().alias("ends_day")).where(F.col("visit") | F.col("ends_day"))
    history = Window.partitionBy("bike_id").orderBy("start_date", "rental_id")
    before = history.rowsBetween(Window.unboundedPreceding, -1)
    counted = kept.select(
        "bike_id", "start_date", "rental_id", "visit",
        (F.col("in_day") + F.coalesce(F.sum(F.when(F.col("ends_day"), F.col("in_day"))).over(before), F.lit(0))).alias("rides"))
    # The count never falls, so the last visit's is the greatest one of all visits so far.
    at_visit = F.when(F.col("visit"), F.col("rides"))
    ends = counted.select("bike_id", "visit", "rides", F.coalesce(F.max(at_visit).over(before), F.lit(0)).alias("at_last_visit"),
                          F.lead("rental_id").over(history).isNull().alias("ends_history"))
    since = F.col("rides") - F.col("at_last_visit")
    return ends.select("bike_id", stacked(
        ["rides", "closed"], (F.when(F.col("visit"), since), True),
        (F.when(F.col("ends_history"), F.when(F.col("visit"), 0).otherwise(since)), False))).where(F.col("rides").isNotNull())


def rides_until_workshop(staged: DataFrame, dim_bike: DataFrame) -> DataFrame:
    """Share of stretches that last longer than a number of rides, by bike category.

    This is the product-limit estimate: open stretches count as long as they have lasted.
    """
    counts = service_stretches(staged).groupBy("bike_id", "rides").agg(
        F.count_if("closed").alias("visits"), F.count(F.lit(1)).alias("stretches"))
    category = F.coalesce("model_category", F.lit("Unknown")).alias("model_category")
    lengths = counts.join(dim_bike.select("bike_id", "model_category"), "bike_id", "left").groupBy(category, "rides").agg(
        F.sum("visits").alias("visits"), F.sum("stretches").alias("stretches"))
    # One row for each length of a stretch from here on.
    longest_first = Window.partitionBy("model_category").orderBy(F.desc("rides"))
    at_risk = lengths.withColumn("at_risk", F.sum("stretches").over(longest_first)).where(F.col("visits") > 0)
    shortest_first = Window.partitionBy("model_category").orderBy("rides")
    return at_risk.select("model_category", "rides", "at_risk", "visits",
                          F.product(1 - F.col("visits") / F.col("at_risk")).over(shortest_first).alias("survival"))
