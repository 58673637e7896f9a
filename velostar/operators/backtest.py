"""How well the hourly station forecast would have done on past days.

All test days are predicted in one go. A day's prediction needs two things from the days before
it: the rentals of each station and hour on days of its class, which are running totals, and the
network's level, which follows from one row for each day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostar.functions.rows import stacked
from velostar.operators.modeling import day_classes
from velostar.session import materialize

WEEK = 7


def day_scale(day: dt.date, day_class: str, disrupted: bool, calendar: dict, totals: dict, weeks: int) -> float:
    """What one rental of the history stands for on ``day``, from earlier days of its class.

    ``calendar`` gives each date's class and whether it was disrupted, ``totals`` its departures.
    """
    start = day - dt.timedelta(days=WEEK * weeks)
    days = [d for d, (c, _) in calendar.items() if d < day and c == day_class]
    used = [(d, totals[d], calendar[d][1]) for d in days if d in totals]
    everything = sum(n for _, n, _ in used)
    if not everything:
        return 0.0
    mean = lambda ns: sum(ns) / len(ns) if ns else None
    usual, hit = (mean([n for _, n, dis in used if bool(dis) == which]) for which in (False, True))
    effect = hit / usual if disrupted and hit is not None and usual else 1.0
    return effect * sum(n for d, n, _ in used if d >= start) / max(sum(d >= start for d in days), 1) / everything


def hourly_predictions(fact: DataFrame, dim_date: DataFrame, test_days: int = 28, weeks: int = 8) -> DataFrame:
    """Predicted and actual rentals of each station, direction and hour of the last ``test_days`` days.

    Departures and arrivals both count in the hour in which the rental starts. Stations without
    a rental in that direction before the first test day are left out. ``naive`` is the count of the
    same hour a week earlier.
    """
    rentals = fact.select("rental_id", "start_date", "start_station_id", "end_station_id").distinct()
    sides = rentals.select(F.to_date("start_date").alias("date"), F.hour("start_date").alias("hour"), stacked(
        ["direction", "station_id"], ("departures", F.col("start_station_id")), ("arrivals", F.col("end_station_id"))))
    # Rows without a station only tell which day is the last.
    counts = materialize(sides.groupBy("direction", "station_id", "date", "hour").agg(F.count(F.lit(1)).alias("n")), "hourly-counts")
    known = counts.where(F.col("station_id").isNotNull())
    last = counts.agg(F.max("date")).first()[0]
    if last is None:
        raise ValueError("no rentals to learn from")
    first = last - dt.timedelta(days=test_days - 1)
    # One row for each day, however many rentals there are.
    calendar = {r["date"]: (r["day_class"], r["dis"]) for r in day_classes(dim_date).collect()}
    totals = dict(known.where("direction = 'departures'").groupBy("date").agg(F.sum("n")).collect())
    plan = []
    for i in range(-WEEK, test_days):
        day = first + dt.timedelta(days=i)
        day_class, disrupted = calendar.get(day, ("weekend" if day.isoweekday() > 5 else "weekday", False))
        plan.append((day, day_class, day in calendar, day_scale(day, day_class, bool(disrupted), calendar, totals, weeks) if i >= 0 else None))
    spark = fact.sparkSession
    days = F.broadcast(spark.createDataFrame(plan, "date date, day_class string, listed boolean, scale double"))
    history = F.broadcast(spark.createDataFrame([(d, c) for d, (c, _) in calendar.items() if d < first], "date date, day_class string"))
    cell = ["direction", "station_id", "hour"]
    before = known.where(F.col("date") < F.lit(first))
    learnt = before.join(history, "date").groupBy(*cell, "day_class").agg(F.sum("n").alias("learnt"))
    grid = before.select("direction", "station_id").distinct().select(
        "*", F.explode(F.sequence(F.lit(first - dt.timedelta(days=WEEK)), F.lit(last))).alias("date")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    filled = grid.join(known.where(F.col("date") >= F.lit(first - dt.timedelta(days=WEEK))), [*cell, "date"], "left") \
        .withColumn("n", F.coalesce("n", F.lit(0))).join(days, "date").join(learnt, [*cell, "day_class"], "left")
    since = F.sum(F.when(F.col("listed") & (F.col("date") >= F.lit(first)), F.col("n"))).over(
        Window.partitionBy(*cell, "day_class").orderBy("date").rowsBetween(Window.unboundedPreceding, -1))
    return filled.select(
        "date", *cell, F.col("n").alias("rentals"), F.lag("n", WEEK).over(Window.partitionBy(*cell).orderBy("date")).alias("naive"),
        ((F.coalesce("learnt", F.lit(0)) + F.coalesce(since, F.lit(0))) * F.col("scale")).alias("predicted")).where(F.col("date") >= F.lit(first))


def forecast_backtest(fact: DataFrame, dim_date: DataFrame, test_days: int = 28, weeks: int = 8) -> DataFrame:
    """Mean squared error of each station's hours for every test day, beside that of last week's counts."""
    error = lambda c: F.avg((F.col(c) - F.col("rentals")) * (F.col(c) - F.col("rentals")))
    return hourly_predictions(fact, dim_date, test_days, weeks).groupBy("date", "direction", "station_id").agg(
        F.sum("rentals").alias("rentals"), error("predicted").alias("mean_sq_error"), error("naive").cast("double").alias("naive_sq_error"))
