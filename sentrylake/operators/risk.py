"""Risk scoring, tiers and risk statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .features import with_features
from ..session import materialize
from .iforest import with_iforest_scores

# Weights of the documented risk formula (0..100).
SEVERITY_WEIGHT, ANOMALY_WEIGHT, RARITY_WEIGHT, SCOPE_WEIGHT = 40.0, 30.0, 20.0, 10.0

# Documented tiers: lower bound, name and response action, highest first.
RISK_TIERS = [
    (100.0, "Critical", "Auto-remediation + JIRA P0 ticket"),
    (70.0, "High", "JIRA ticket + Slack notification"),
    (40.0, "Medium", "Dashboard alert"),
    (None, "Low", "Log for review"),
]

SCORE_COLUMNS = ["id", "event_time", "source", "severity", "event_type", "resource_arn",
                 "account_id", "severity_score", "event_rarity", "scope", "anomaly_score",
                 "is_anomaly", "risk_score"]


def risk_score(severity_score: Column, is_anomaly: Column, event_rarity: Column, scope: Column) -> Column:
    """Weighted risk clipped to [0, 100]; null when severity or the flag is null."""
    raw = (SEVERITY_WEIGHT * severity_score + ANOMALY_WEIGHT * is_anomaly
           + RARITY_WEIGHT * event_rarity + SCOPE_WEIGHT * scope)
    return F.when(severity_score.isNotNull() & is_anomaly.isNotNull() & raw.isNotNull(),
                  F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0)))


def standin_anomaly_score(event_id: Column) -> Column:
    """Fixed stand-in for the forest's score, used to check downstream jobs exactly."""
    return (((event_id * 7) % 20) - 2).cast("double") / 16.0


def _scored(features: DataFrame) -> DataFrame:
    return (features
            .withColumn("risk_score", risk_score(F.col("severity_score"), F.col("is_anomaly"),
                                                 F.col("event_rarity"), F.col("scope")))
            .withColumn("severity", F.lower("severity"))
            .withColumn("event_time", F.col("event_ts")))


def score_events(batch: DataFrame, n_trees: int = 100, max_samples: int = 256, seed: int = 42,
                 contamination: float = 0.1) -> DataFrame:
    """Features, isolation-forest score and flag, and the risk of every batch row."""
    needed = [c for c in SCORE_COLUMNS if c not in ("anomaly_score", "is_anomaly", "risk_score", "event_time")]
    feats = with_features(batch.drop("anomaly_score"))
    feats = materialize(feats.select(*needed, "event_ts", "hour", "day_of_week", "resource_count",
                                     "multi_source"), "scored-features")
    out = _scored(with_iforest_scores(feats, n_trees, max_samples, seed, contamination))
    return out.select(*SCORE_COLUMNS)


def score_events_standin(batch: DataFrame) -> DataFrame:
    """As ``score_events`` with the stand-in anomaly score in place of the forest."""
    feats = (with_features(batch)
             .withColumn("anomaly_score", standin_anomaly_score(F.col("id")))
             .withColumn("is_anomaly", (F.col("anomaly_score") < 0).cast("int")))
    return _scored(feats).select(*SCORE_COLUMNS)


def tier_of(risk: Column) -> tuple[Column, Column]:
    tier = action = None
    for bound, name, act in RISK_TIERS:
        cond = risk.isNotNull() if bound is None else (risk >= bound)
        tier = F.when(cond, F.lit(name)) if tier is None else tier.when(cond, F.lit(name))
        action = F.when(cond, F.lit(act)) if action is None else action.when(cond, F.lit(act))
    return tier, action


def risk_tiers(scores: DataFrame) -> DataFrame:
    tier, action = tier_of(F.col("risk_score"))
    return scores.select("id", "risk_score", tier.alias("tier"), action.alias("action"))


def daily_tier_counts(scores: DataFrame) -> DataFrame:
    tier, _ = tier_of(F.col("risk_score"))
    return (scores.select(F.to_date("event_time").alias("day"), "source", tier.alias("tier"))
                  .groupBy("day", "source", "tier").agg(F.count(F.lit(1)).alias("n")))


def account_risk_summary(scores: DataFrame, min_risk: float = 60.0) -> DataFrame:
    return (scores.groupBy("account_id")
                  .agg(F.count(F.lit(1)).alias("n_events"),
                       F.count(F.when(F.col("risk_score") >= min_risk, 1)).alias("n_incidents"),
                       F.max("risk_score").alias("max_risk"),
                       F.countDistinct("resource_arn").alias("n_resources")))


def adaptive_thresholds(scores: DataFrame, window_days: int = 7,
                        quantiles: tuple[float, float] = (0.90, 0.99)) -> DataFrame:
    """Per day present, quantiles of the non-null risks of the ``window_days`` days before it.

    Risks are first counted per (day, value); only those counts are copied to
    the days whose window they fall in, and the exact weighted percentile is
    taken per target day.
    """
    dated = scores.select(F.to_date("event_time").alias("day"), "risk_score")
    days = dated.select("day").where(F.col("day").isNotNull()).distinct()
    per_value = (dated.where(F.col("risk_score").isNotNull() & F.col("day").isNotNull())
                      .groupBy("day", "risk_score").agg(F.count(F.lit(1)).alias("cnt")))
    spread = per_value.select(
        F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", window_days))).alias("day"),
        "risk_score", "cnt")
    q_lo, q_hi = quantiles
    agg = (spread.groupBy("day")
                 .agg(F.sum("cnt").alias("n"),
                      F.percentile("risk_score", F.array(F.lit(q_lo), F.lit(q_hi)), F.col("cnt")).alias("_q")))
    return (days.join(agg, "day", "left")
                .select("day", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                        F.col("_q")[0].alias("p90"), F.col("_q")[1].alias("p99")))


APPROX_QUANTILES = (0.1, 0.5, 0.9, 0.99)


def approx_risk_quantiles(scores: DataFrame, quantiles=APPROX_QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy) in bounded memory per task."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = scores.agg(F.count("risk_score").alias("n"),
                     F.percentile_approx("risk_score", qs, accuracy).alias("vals"))
    return (agg.select(F.posexplode(qs).alias("pos", "q"), "n", "vals")
               .select("q", "n", F.when(F.col("n") > 0, F.col("vals")[F.col("pos")]).alias("value")))
