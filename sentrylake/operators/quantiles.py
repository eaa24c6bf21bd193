"""Exact quantiles by counting, for values that no single task could hold.

A quantile is the value at a rank.  Its range is known at first from the least
and the greatest value.  Each pass cuts the range into equal pieces, counts the
rows in every piece and keeps the one piece that holds the rank, until all its
rows have one value.  Tasks only ever hold counts of pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

PIECES = 4096


def exact_quantiles(rows: DataFrame, value_col: str, quantiles: list[float], group_cols: list[str] | None = None,
                    pieces: int = PIECES) -> DataFrame:
    """(groups, quantile, value) with linear interpolation between the two nearest ranks.

    ``rows`` is read once per pass and should be stored.  Null values are left
    out; a group without values gives no rows.  Values must be finite.
    """
    groups = group_cols or []
    values = rows.select(*groups, F.col(value_col).cast("double").alias("_v")).where("_v is not null")
    wanted = (values.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_low"), F.max("_v").alias("_high"))
              .where("_n > 0")
              .withColumn("quantile", F.explode(F.array(*[F.lit(float(q)) for q in quantiles])))
              .withColumn("_place", F.col("quantile") * (F.col("_n") - 1)))
    ranks = materialize(wanted.select(*groups, "quantile", "_place", "_low", "_high", F.lit(0).cast("bigint").alias("_before"),
                                      F.explode(F.array_distinct(F.array(F.floor("_place"), F.ceil("_place")))).alias("_rank")),
                        "ranks")
    while ranks.where("_low < _high").limit(1).count():
        ranks = materialize(_narrowed(values, ranks, groups, pieces), "ranks")
    below, above = F.col("_rank") <= F.col("_place"), F.col("_rank") > F.col("_place")
    near = (ranks.groupBy(*groups, "quantile", "_place")
            .agg(F.max(F.when(below, F.col("_low"))).alias("_a"), F.max(F.when(above, F.col("_low"))).alias("_b")))
    part = F.col("_place") - F.floor("_place")
    between = (1 - part) * F.col("_a") + part * F.col("_b")
    return near.select(*groups, "quantile", F.when(F.col("_b").isNull() | (F.col("_a") == F.col("_b")), F.col("_a"))
                       .otherwise(between).alias("value"))


def _narrowed(values: DataFrame, ranks: DataFrame, groups: list[str], pieces: int) -> DataFrame:
    """``ranks`` with each open range replaced by the piece of it that holds the rank."""
    closed, still_open = ranks.where("_low = _high"), ranks.where("_low < _high")
    key = [*groups, "quantile", "_rank"]
    inside = (F.col("_v") >= F.col("_low")) & (F.col("_v") <= F.col("_high"))
    if groups:
        same = [values[name].eqNullSafe(still_open[name]) for name in groups]
        met = values.join(still_open, same).where(inside).select(*[still_open[name] for name in groups], "_v", *[
            name for name in ranks.columns if name not in groups])
    else:
        # Without groups there are two ranks per quantile, whatever the size of the table.
        met = values.join(F.broadcast(still_open), inside)
    piece = F.least(F.floor((F.col("_v") - F.col("_low")) / (F.col("_high") - F.col("_low")) * pieces), F.lit(pieces - 1))
    counted = (met.withColumn("_piece", piece).groupBy(*key, "_place", "_before", "_piece")
               .agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_low"), F.max("_v").alias("_high")))
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(*key).orderBy("_piece"))
    chosen = (counted.withColumn("_upto", upto)
              .where((F.col("_rank") < F.col("_upto")) & (F.col("_rank") >= F.col("_upto") - F.col("_n")))
              .withColumn("_before", F.col("_upto") - F.col("_n")))
    return closed.unionByName(chosen.select(closed.columns))
