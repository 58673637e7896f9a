"""Exact medians of many groups, narrowed down in passes.

Sorting each group's values, or keeping a count for every value, costs about as much as the
rows themselves. Here a pass only counts rows in buckets of values. The next pass reads just
the rows in the bucket that holds a group's median, and cuts it finer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostar.config import DEFAULT, Config
from velostar.functions.numeric import hundredths, rounded_ratio
from velostar.operators.joins import checked_broadcast
from velostar.operators.marts import ROUTE_KEYS, route_trips
from velostar.session import materialize

# A day has 144,000 hundredths of a minute: at most 282 buckets of 512 values.
BUCKET_WIDTHS = (512, 1)


def lower_medians(rows: DataFrame, keys: list[str], value: str, widths: tuple[int, ...] = BUCKET_WIDTHS,
                  cfg: Config = DEFAULT) -> DataFrame:
    """``keys`` and ``median``: the least value with at least half of the group's values at or below it.

    ``value`` is a whole number; its nulls don't count, and groups without any other value are
    left out. A null key is a group like any other. ``widths`` are the widths of each pass's
    buckets, each a multiple of the next and the last one 1. ``rows`` is read once a pass.
    """
    if widths[-1] != 1 or any(wide % fine for wide, fine in zip(widths, widths[1:])):
        raise ValueError("each width must be a multiple of the next, and the last must be 1")
    values = rows.select(*keys, F.col(value).alias("_value")).where(F.col("_value").isNotNull())
    group = Window.partitionBy(*keys)
    left, carried, rank = values, [], F.ceil(F.sum("_n").over(group) / 2)
    for width in widths:
        bucket = F.floor(F.col("_value") / width)
        counts = left.groupBy(*keys, *carried, bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
        below = F.sum("_n").over(group.orderBy("_bucket")) - F.col("_n")
        holds_median = (F.col("_below") < F.col("_place")) & (F.col("_below") + F.col("_n") >= F.col("_place"))
        found = materialize(counts.select(*keys, "_bucket", "_n", rank.alias("_place"), below.alias("_below")).where(holds_median)
                            .select(*keys, "_bucket", (F.col("_place") - F.col("_below")).alias("_rank")), "median-buckets")
        if width > 1:
            wanted, _ = checked_broadcast(found.select(*[F.col(k).alias(f"_{k}") for k in keys], "_bucket", "_rank"), cfg=cfg)
            same = bucket == F.col("_bucket")
            for k in keys:
                same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
            left, carried, rank = values.join(wanted, same).select(*keys, "_value", "_rank"), ["_rank"], F.col("_rank")
    return found.select(*keys, F.col("_bucket").alias("median"))


def route_medians(fact: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Exact median minutes, at one decimal, of every route that has a known duration."""
    trips = route_trips(fact).withColumn("_hundredths", hundredths(F.col("duration_min")))
    return lower_medians(trips, ROUTE_KEYS, "_hundredths", cfg=cfg).select(
        *ROUTE_KEYS, rounded_ratio(F.col("median"), F.lit(100), 1).alias("median_duration_min"))
