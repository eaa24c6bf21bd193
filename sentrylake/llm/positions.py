"""Running totals over a seeded order, without one task per group.

Rows carry a uniform 64-bit draw.  Its top bits name one of 4,096 consecutive
ranges, so even a group that holds a third of a huge table is summed range by
range in parallel; a small table of range totals supplies each range's start.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_BITS = 12


def draw_range(draw: str) -> Column:
    """Range number of a signed 64-bit draw, in the order of its unsigned value."""
    return F.shiftrightunsigned(F.col(draw), 64 - RANGE_BITS)


def with_start(rows: DataFrame, groups: list[str], range_col: str, order: list[str],
               size: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``size`` over all earlier rows of the same group.

    Rows are ordered by ``range_col`` (at most 4,096 values per group, each
    holding about the same share of the rows) and then by ``order``.  Null
    group values form a group of their own.
    """
    earlier = (Window.unboundedPreceding, -1)
    totals = rows.groupBy(*groups, range_col).agg(F.sum(size).alias("_total"))
    ranges = Window.partitionBy(*groups).orderBy(range_col).rowsBetween(*earlier)
    starts = totals.select(*[F.col(g).alias(f"_{g}") for g in groups], F.col(range_col).alias("_range"),
                           F.coalesce(F.sum("_total").over(ranges), F.lit(0)).alias("_before"))
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups],
                  F.col(range_col) == F.col("_range"))
    inside = Window.partitionBy(*groups, range_col).orderBy(*order).rowsBetween(*earlier)
    return (rows.withColumn("_inside", F.coalesce(F.sum(size).over(inside), F.lit(0)))
            .join(starts, same)
            .withColumn(name, F.col("_before") + F.col("_inside"))
            .drop("_inside", "_before", "_range", *[f"_{g}" for g in groups]))
