"""The seven anomaly-model features of each event in a batch.

Rarity and scope are relative to the batch, so they are computed with two
aggregations over the batch and joined back:

* event-type shares: a ``groupBy(event_type)`` whose result is as small as the
  type vocabulary.  It is stored first, so its size is known and the join
  broadcasts it if it is under the threshold; the batch then stays in place and
  a type that most events have heats no task;
* per-instant distinct resources and sources: ``groupBy(event_ts)`` with
  distinct counts.  Spark first combines on (instant, value), so a burst
  instant holding a large share of the batch is spread over many tasks; the
  join back on the instant is covered by adaptive skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.severity import severity_score
from ..session import materialize

FEATURE_COLUMNS = ["hour", "day_of_week", "severity_score", "event_rarity",
                   "resource_count", "multi_source", "scope"]


def event_type_frequency(batch: DataFrame) -> DataFrame:
    """(event_type, n, share) over the batch's non-null types."""
    counts = (batch.where(F.col("event_type").isNotNull())
                   .groupBy("event_type").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).scalar()
    return counts.select("event_type", "n", (F.col("n") / total).alias("share"))


def instant_scope(batch: DataFrame) -> DataFrame:
    """(event_ts, resource_count, multi_source) per exact instant."""
    return (batch.groupBy("event_ts")
                 .agg(F.countDistinct("resource_arn").alias("resource_count"),
                      F.countDistinct("source").alias("multi_source")))


def with_features(batch: DataFrame) -> DataFrame:
    """Batch rows (needing ``event_ts``) plus the feature columns."""
    shares = materialize(event_type_frequency(batch).select("event_type", "share"), "type-shares")
    scope = instant_scope(batch)
    return (batch
            .join(shares, "event_type", "left")
            .join(scope, "event_ts", "left")
            .withColumn("hour", F.hour("event_ts"))
            .withColumn("day_of_week", F.weekday("event_ts"))
            .withColumn("severity_score", severity_score(F.col("severity")))
            .withColumn("event_rarity", 1.0 - F.coalesce(F.col("share"), F.lit(0.0)))
            .withColumn("scope", (F.col("resource_count") + 2 * F.col("multi_source")) / 3.0)
            .drop("share"))


def event_features(batch: DataFrame) -> DataFrame:
    """One row per batch row: id, event_time and the seven features."""
    return with_features(batch).select(
        "id", F.col("event_ts").alias("event_time"), *FEATURE_COLUMNS)
