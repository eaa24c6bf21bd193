"""Detection jobs: features, forest, risk, incidents and risk statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activity, features as feat
from ..operators import iforest, incidents, risk, store as store_ops
from ..operators.batch import select_batch
from ..sources.tables import read_event_store
from ..session import materialize
from .common import DEFAULT_MIN_RISK, MONTH_END, MONTH_HOURS, start, whole_store_batch
from .outputs import day_lists, write_incident_list


def count_by_source_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events per source and raw severity text."""
    start(spark)
    return store_ops.count_by_source_severity(read_event_store(spark, data_dir))


def event_type_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    batch, _ = whole_store_batch(spark, data_dir)
    return feat.event_type_frequency(batch)


def event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    batch, _ = whole_store_batch(spark, data_dir)
    return feat.event_features(batch)


def iforest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted node table of the 100-tree forest (seed 42) over the batch."""
    batch, _ = whole_store_batch(spark, data_dir)
    features = materialize(feat.event_features(batch), "iforest-fit-features")
    return iforest.fit_iforest(features)


def iforest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    batch, _ = whole_store_batch(spark, data_dir)
    return iforest.iforest_scores(feat.event_features(batch))


def score_events(spark: SparkSession, data_dir: str) -> DataFrame:
    batch, _ = whole_store_batch(spark, data_dir)
    return risk.score_events(batch)


def scores_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    batch, _ = whole_store_batch(spark, data_dir)
    return risk.score_events_standin(batch)


def incidents_standin_frame(spark: SparkSession, data_dir: str,
                            min_risk: float = DEFAULT_MIN_RISK) -> DataFrame:
    batch, _ = whole_store_batch(spark, data_dir)
    scored = risk.score_events_standin(batch).where(F.col("risk_score") >= float(min_risk))
    return incidents.incidents_from_scores(incidents.attach_stored_text(scored, batch), min_risk)


def incidents_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents_standin_frame(spark, data_dir)


def critical_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the batch with the forest, keep risk >= 60 and write the day's incident list."""
    batch, store = whole_store_batch(spark, data_dir)
    scored = risk.score_events(batch).where(F.col("risk_score") >= DEFAULT_MIN_RISK)
    found = materialize(incidents.incidents_from_scores(incidents.attach_stored_text(scored, batch),
                                                        DEFAULT_MIN_RISK))
    write_incident_list(spark, found, store_ops.latest_event_time(store), day_lists(spark))
    return found.orderBy(*incidents.incident_order())


def risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    batch, _ = whole_store_batch(spark, data_dir)
    return risk.risk_tiers(risk.score_events_standin(batch))


def daily_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    batch, _ = whole_store_batch(spark, data_dir)
    return risk.daily_tier_counts(risk.score_events_standin(batch))


def account_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    batch, _ = whole_store_batch(spark, data_dir)
    return risk.account_risk_summary(risk.score_events_standin(batch), DEFAULT_MIN_RISK)


def adaptive_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    batch, _ = whole_store_batch(spark, data_dir)
    return risk.adaptive_thresholds(risk.score_events_standin(batch))


def approx_risk_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    batch, _ = whole_store_batch(spark, data_dir)
    return risk.approx_risk_quantiles(risk.score_events_standin(batch))


def run_critical_incidents(spark: SparkSession, store: DataFrame, output_root: str, as_of,
                           lookback_hours: float = 1.0, min_risk: float = 70.0) -> int:
    """The hourly detection run: score the lookback batch with the forest, keep
    risk >= min_risk, replace the day's incident list below ``output_root`` and
    return the number of incidents.  Fewer than ten batch rows give none.
    ``store`` is the raw store or the typed store partitioned by event_date,
    whose date folders outside the window are not read.
    """
    from ..operators.batch import lookback_batch
    start(spark)
    batch = lookback_batch(store, as_of, lookback_hours)
    scored = risk.score_events(batch).where(F.col("risk_score") >= float(min_risk))
    found = materialize(incidents.incidents_from_scores(incidents.attach_stored_text(scored, batch), min_risk),
                        "incidents")
    write_incident_list(spark, found, as_of, output_root)
    return found.count()


def least_privilege_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each user and role really did, as evidence for narrower rights."""
    start(spark)
    return activity.least_privilege_profile(read_event_store(spark, data_dir))


def finding_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The identities that acted on a finding's resource in the day before it."""
    start(spark)
    return activity.finding_suspects(read_event_store(spark, data_dir))


def least_privilege_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """A policy per role that allows what the role really used, ready to replace a wider one."""
    return activity.least_privilege_policies(least_privilege_profile(spark, data_dir))


def first_seen_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """New actions, regions and addresses of users and roles after a week of known behaviour."""
    start(spark)
    return activity.first_seen_activity(read_event_store(spark, data_dir))


def incident_cases(spark: SparkSession, data_dir: str, as_of: str = MONTH_END,
                   lookback_hours: float = MONTH_HOURS) -> DataFrame:
    """The case that each incident of one run belongs to, so that responders work on attacks and not on alerts."""
    start(spark)
    batch = select_batch(read_event_store(spark, data_dir), as_of, lookback_hours)
    scored = risk.score_events_standin(batch).where(F.col("risk_score") >= DEFAULT_MIN_RISK)
    named = batch.withColumn("arns", activity.named_arns())
    found = incidents.attach_stored_text(scored.select("id", "event_time"), named, ("arns",))
    return activity.incident_cases(materialize(found, "incidents"))
