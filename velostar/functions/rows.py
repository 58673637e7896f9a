"""Several rows from one in a single pass, and marks that tell whether rows changed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stacked(names: list[str], *rows: tuple) -> Column:
    """A generator that gives one row for each tuple of columns or constants, under ``names``."""
    return F.inline(F.array(*[F.struct(*[(v if isinstance(v, Column) else F.lit(v)).alias(n) for n, v in zip(names, row, strict=True)])
                              for row in rows]))


def row_mark(columns: list[str]) -> Column:
    """A 64-bit hash of a row; a null counts as a value of its own in each column."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def content_mark(columns: list[str]) -> Column:
    """Aggregate: tells whether two sets of rows are the same, whatever their order.

    Sums of both halves of the row hashes; they stay within 64 bits up to two billion rows
    a month and group, and fail rather than wrap round beyond.
    """
    mark = row_mark(columns)
    return F.concat_ws(":", F.count(F.lit(1)), F.sum(mark.bitwiseAND(F.lit(0xFFFFFFFF))), F.sum(F.shiftright(mark, 32)))
