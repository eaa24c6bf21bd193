"""Incident lists and triage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import INCIDENT_COLUMNS
from ..session import materialize
from .ordering import incident_order

# Services whose incidents are escalated; a plain substring test on the
# lower-cased ARN ('weeks' contains 'eks').
WATCHED_SERVICES = ["eks", "s3", "ec2", "iam"]


def incidents_from_scores(scores: DataFrame, min_risk: float = 70.0) -> DataFrame:
    """Incident rows: scored rows with risk >= min_risk (null never passes), riskiest first.

    ``scores`` must carry description and raw_json next to the score columns.
    """
    return (scores.where(F.col("risk_score") >= F.lit(float(min_risk)))
                  .select(*INCIDENT_COLUMNS)
                  .orderBy(*incident_order()))


def attach_stored_text(found: DataFrame, batch: DataFrame, columns=("description", "raw_json")) -> DataFrame:
    """Add stored text columns to scored incident rows by id.

    Scoring carries only narrow columns; the wide stored text is read once
    here, for the incident rows only.  The incident set is stored first, so
    Spark knows its size in bytes when it chooses the join.
    """
    found = materialize(found, "incident-rows")
    text = batch.select("id", *columns)
    return text.join(found, "id")


def escalation_filter(incidents: DataFrame) -> DataFrame:
    """Risk at 100, or severity 'critical' in any case."""
    return incidents.where((F.col("risk_score") >= 100.0) | (F.lower("severity") == "critical"))


def service_scope_filter(incidents: DataFrame, services=WATCHED_SERVICES) -> DataFrame:
    arn = F.lower("resource_arn")
    cond = None
    for s in services:
        c = arn.contains(s)
        cond = c if cond is None else (cond | c)
    return incidents.where(cond)


def triage_incidents(incidents: DataFrame, columns=INCIDENT_COLUMNS) -> DataFrame:
    """Escalated incidents on watched services, one per (resource_arn, event_type), with ``columns``.

    The kept row is the riskiest, then the newest, then the smallest id.  It is
    chosen with ``max_by`` over an ordering struct, which Spark combines
    map-side, so a resource with a huge share of incidents never lands whole
    in one task.
    """
    kept = service_scope_filter(escalation_filter(incidents))
    rank_key = F.struct(F.col("risk_score"), F.col("event_time"), (-F.col("id")).alias("neg_id"))
    row = F.struct(*[F.col(c) for c in columns])
    best = (kept.groupBy("resource_arn", "event_type")
                .agg(F.max_by(row, rank_key).alias("r"))
                .select("r.*"))
    return best.orderBy(*incident_order())


TIMELINE_WINDOW_SECONDS = 3600
HUB_VALUE = "unknown"


def incident_timeline(triaged: DataFrame, events: DataFrame,
                      window_seconds: int = TIMELINE_WINDOW_SECONDS) -> DataFrame:
    """Events of the same account or resource within ``window_seconds`` of each incident.

    ``triaged`` carries ``id``, ``event_time`` and ``resource_arn`` of each
    incident and ``account_id``; ``events`` carries ``id``, ``event_ts``,
    ``account_id``, ``resource_arn``, ``source``, ``event_type`` and
    ``severity``.  The interval join is an equi-join on (account or resource,
    time bucket of one window), with each incident copied to its bucket and
    the two neighbours, then an exact time test; the bucket also spreads a
    busy account over many join keys.  'unknown' accounts and resources link
    nothing.  One row per (incident, event), the incident itself left out,
    with relation 'account', 'resource' or 'both' and the offset in microseconds.

    The account join finds every pair of one account and sees whether the
    resource matches too; the resource join adds only pairs of different
    accounts.  No pair is found twice, so pairs are never shuffled: there are
    far more of them than events, as a busier hour has more of both ends.
    """
    w = float(window_seconds)
    inc = (triaged.select(F.col("id").alias("incident_id"), F.col("event_time").alias("inc_time"),
                          F.col("account_id").alias("inc_account"), F.col("resource_arn").alias("inc_arn"))
                  .withColumn("_b", F.explode(F.sequence(
                      F.floor(F.unix_micros("inc_time") / 1e6 / w).cast("long") - 1,
                      F.floor(F.unix_micros("inc_time") / 1e6 / w).cast("long") + 1))))
    ev = (events.select(F.col("id").alias("event_id"), F.col("event_ts").alias("event_time"), "account_id",
                        "resource_arn", "source", "event_type", "severity")
                .withColumn("_b", F.floor(F.unix_micros("event_time") / 1e6 / w).cast("long")))
    near = ((ev["_b"] == inc["_b"]) & (F.abs(F.unix_micros("event_time") - F.unix_micros("inc_time")) <= F.lit(int(w * 1e6)))
            & (F.col("incident_id") != F.col("event_id")))
    one_account = (F.col("account_id") == F.col("inc_account")) & (F.col("account_id") != HUB_VALUE)
    one_resource = (F.col("resource_arn") == F.col("inc_arn")) & (F.col("resource_arn") != HUB_VALUE)
    by_account = (ev.join(inc, one_account & near)
                  .withColumn("relation", F.when(one_resource, F.lit("both")).otherwise(F.lit("account"))))
    by_resource = (ev.join(inc, one_resource & near).where(~F.coalesce(one_account, F.lit(False)))
                   .withColumn("relation", F.lit("resource")))
    columns = ["incident_id", "event_id", "event_time", "relation",
               (F.unix_micros("event_time") - F.unix_micros("inc_time")).alias("offset_us"), "source", "event_type", "severity"]
    return by_account.select(*columns).unionByName(by_resource.select(*columns))
