"""How many rentals are in progress at a time, by a sweep over their starts and ends.

No rental is copied into the hours it lasts: only its start and its end count, and the level
at the end of an hour is carried to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostar.functions.rows import stacked

HOUR = 3_600_000_000     # microseconds


def rental_spans(customer_trips: DataFrame) -> DataFrame:
    """(start_date, end_date) of every rental that lasts any time, each rental once."""
    return customer_trips.where(F.col("end_date") > F.col("start_date")) \
        .select("rental_id", "start_date", "end_date").distinct().select("start_date", "end_date")


def in_progress_by_hour(spans: DataFrame) -> DataFrame:
    """(hour, rentals, peak, average) for every UTC hour in which a span is in progress.

    A span runs from its start up to, but not at, its end, so one that ends at an instant
    makes room for one that starts then. ``average`` is the time in progress within the hour
    divided by one hour.

    Starts and ends are first counted by instant. Running levels are taken within minutes,
    then over the minutes of an hour, then over hours, so that no busy hour is one task's.
    """
    at = F.unix_micros("at")
    events = spans.select(stacked(["at", "begun", "over"], (F.col("start_date"), 1, 0), (F.col("end_date"), 0, 1)))
    instants = events.groupBy("at").agg(F.sum("begun").alias("begun"), F.sum("over").alias("over")) \
        .select(F.date_trunc("hour", "at").alias("hour"), F.date_trunc("minute", "at").alias("minute"), "at", "begun", "over",
                (F.lit(HOUR) - F.pmod(at, F.lit(HOUR))).alias("left"))
    level = F.sum(F.col("begun") - F.col("over")).over(Window.partitionBy("minute").orderBy("at"))
    sharp = F.col("at") == F.col("hour")
    minutes = instants.withColumn("level", level).groupBy("hour", "minute").agg(
        F.max("level").alias("top"), F.sum("begun").alias("begun"), F.sum("over").alias("over"),
        F.sum(F.col("left") * (F.col("begun") - F.col("over"))).alias("time"),
        F.sum(F.when(sharp, F.col("over")).otherwise(0)).alias("over_sharp"), F.max(sharp).alias("sharp"))
    before = F.coalesce(F.sum(F.col("begun") - F.col("over")).over(
        Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hours = minutes.withColumn("top", F.col("top") + before).groupBy("hour").agg(
        F.max("top").alias("top"), F.max("sharp").alias("sharp"), *[F.sum(c).alias(c) for c in ("begun", "over", "time", "over_sharp")])
    # One row for each hour of the history, however many rentals there are.
    history = Window.orderBy("hour")
    change = F.col("begun") - F.col("over")
    carried = hours.select("*", (F.sum(change).over(history) - change).alias("open"), F.lead("hour").over(history).alias("next"))
    hour = F.expr("interval 1 hour")
    busy = carried.where(F.col("open") + F.col("begun") - F.col("over_sharp") > 0).select(
        "hour", (F.col("open") + F.col("begun") - F.col("over_sharp")).alias("rentals"),
        # The opening level lasts into the hour unless something happens on its first instant.
        F.greatest(F.col("open") + F.col("top"), F.when(~F.col("sharp"), F.col("open"))).alias("peak"),
        (F.col("open") + F.col("time") / HOUR).alias("average"))
    closing = F.col("open") + change
    quiet = carried.where((closing > 0) & (F.col("next") > F.col("hour") + hour)).select(
        F.explode(F.sequence(F.col("hour") + hour, F.col("next") - hour, hour)).alias("hour"),
        closing.alias("rentals"), closing.alias("peak"), closing.cast("double").alias("average"))
    return busy.unionByName(quiet).select("hour", F.col("rentals").cast("long"), F.col("peak").cast("long"), "average")
