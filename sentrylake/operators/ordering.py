"""Sorting helpers that keep ranking distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from ..session import materialize

# Incident order everywhere: risk descending, then newest first, then id.
def incident_order() -> list[Column]:
    return [F.col("risk_score").desc_nulls_last(), F.col("event_time").desc_nulls_last(),
            F.col("id").asc_nulls_last()]


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number rows 1..n in ``order`` without moving them to one partition.

    The frame is range-partitioned and sorted, the sorted result is
    checkpointed so both passes see the same partitions, each partition's row
    count is taken (one row per partition) and the running offsets are added
    to the position of each row within its partition.
    """
    ordered = df.orderBy(*order)
    # Positions are stored with the rows, so later passes see the same numbering.
    ordered = materialize(ordered.withColumn("_pid", F.spark_partition_id())
                                 .withColumn("_mid", F.monotonically_increasing_id()), "ranked")
    within = Window.partitionBy("_pid").orderBy("_mid")
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the partition count, not the data.
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    return (ordered.join(F.broadcast(offsets), "_pid")
                   .withColumn(name, (F.row_number().over(within) + F.col("_off")).cast("int"))
                   .drop("_pid", "_mid", "_off"))
