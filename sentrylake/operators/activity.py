"""Who did what: identities behind audit events, and the findings they may explain."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timeparse import parse_event_time
from ..session import materialize
from .components import smallest_reachable
from .incidents import HUB_VALUE
from .store import dedup_event_store

ROLE_SESSION = ":assumed-role/"
DAY = _dt.timedelta(days=1)


def _raw(path: str) -> Column:
    return F.try_variant_get(F.try_parse_json("raw_json"), path, "string")


def acting_identity() -> Column:
    """The user or role of an audit record; all sessions of a role count as the role."""
    arn = _raw("$.userIdentity.arn")
    return F.when(arn.contains(ROLE_SESSION), F.substring_index(arn, "/", 2)).otherwise(arn)


def least_privilege_profile(store: DataFrame) -> DataFrame:
    """Per identity, service, action and resource: how often and when it was really used.

    Re-stored copies count once.  Events without an identity or an event type are
    left out; events without a readable time count, but do not date the use.
    """
    used = parse_event_time(F.col("event_time"))
    return (dedup_event_store(store.where(F.col("source") == "cloudtrail"))
            .where(F.col("event_type").isNotNull())
            .select(acting_identity().alias("identity"), _raw("$.eventSource").alias("service"),
                    F.col("event_type").alias("action"), "resource_arn", used.alias("used"))
            .where(F.col("identity").isNotNull())
            .groupBy("identity", "service", "action", "resource_arn")
            .agg(F.count(F.lit(1)).alias("n_events"), F.min("used").alias("first_used"),
                 F.max("used").alias("last_used")))


def finding_suspects(store: DataFrame, lookback: _dt.timedelta = DAY) -> DataFrame:
    """Per finding, the identities that acted on its resource in the ``lookback`` before it.

    Both ends of the window count.  The interval join is an equi-join on resource
    and time bucket: actions are counted per identity and instant first, and each
    finding meets the two buckets that its window can touch.
    """
    width = int(lookback.total_seconds() * 1_000_000)
    events = (dedup_event_store(store).withColumn("at", F.unix_micros(parse_event_time(F.col("event_time"))))
              .where(F.col("at").isNotNull()))
    bucket = F.floor(F.col("at") / F.lit(width))
    findings = (events.where(F.col("source") == "guardduty")
                .select(F.col("id").alias("finding_id"), _raw("$.resource.target").alias("resource_arn"),
                        F.col("at").alias("found_at"), F.explode(F.array(bucket - 1, bucket)).alias("bucket")))
    actions = (events.where((F.col("source") == "cloudtrail") & (F.col("resource_arn") != HUB_VALUE))
               .select("resource_arn", acting_identity().alias("identity"), "at", bucket.alias("bucket"))
               .where(F.col("identity").isNotNull())
               .groupBy("resource_arn", "identity", "at", "bucket").agg(F.count(F.lit(1)).alias("n")))
    return (findings.join(actions, ["resource_arn", "bucket"])
            .where((F.col("found_at") - F.col("at")).between(0, width))
            .groupBy("finding_id", "identity", "resource_arn")
            .agg(F.sum("n").alias("n_actions"), F.timestamp_micros(F.max("at")).alias("last_action"))
            .select("finding_id", "identity", "resource_arn", "n_actions", "last_action"))


def role_arn(identity: Column) -> Column:
    """The role's own ARN for an identity that assumed it, with or without a session; other identities unchanged."""
    return F.regexp_replace(identity, r"\Aarn:aws:sts::([^:]*):assumed-role/([^/]*)(?:/[\s\S]*)?\z", "arn:aws:iam::$1:role/$2")


def least_privilege_policies(profile: DataFrame) -> DataFrame:
    """(role_arn, policy): for each role, a policy document that allows what it really used.

    Policies ignore case, so spellings of an action that differ in case or outer
    spaces are one.  An action whose resources are all unknown is allowed on any.
    """
    action = F.lower(F.concat(F.substring_index("service", ".", 1), F.lit(":"), F.trim("action")))
    known = F.when(F.col("resource_arn") != HUB_VALUE, F.col("resource_arn"))
    role = role_arn(F.col("identity"))
    allowed = (profile.where(F.col("service").isNotNull() & (role != F.col("identity")))
               .groupBy(role.alias("role_arn"), action.alias("Action"))
               .agg(F.sort_array(F.collect_set(known)).alias("_used")))
    resources = F.when(F.size("_used") > 0, F.col("_used")).otherwise(F.array(F.lit("*")))
    # Structs sort by their first field, the action.
    statement = F.struct("Action", F.lit("Allow").alias("Effect"), resources.alias("Resource"))
    statements = allowed.groupBy("role_arn").agg(F.sort_array(F.collect_list(statement)).alias("Statement"))
    return statements.select("role_arn", F.to_json(F.struct(F.lit("2012-10-17").alias("Version"), "Statement")).alias("policy"))


def first_seen_activity(store: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Actions, regions and source addresses that an identity shows for the first time after its baseline.

    The baseline is the time from the identity's own first event.  Each value is
    reported once, with the event that showed it first.
    """
    events = (dedup_event_store(store.where(F.col("source") == "cloudtrail"))
              .select("id", acting_identity().alias("identity"), F.unix_micros(parse_event_time(F.col("event_time"))).alias("at"),
                      F.expr("stack(3, 'action', event_type, 'region', nullif(region, 'unknown'), 'address', "
                             "try_variant_get(try_parse_json(raw_json), '$.sourceIPAddress', 'string'))")
                      .alias("aspect", "value"))
              .where("identity is not null and at is not null"))
    # Values that are null still date the identity's first event.
    firsts = events.groupBy("identity", "aspect", "value").agg(F.min(F.struct("at", "id")).alias("first"))
    firsts = materialize(firsts, "first-activity")
    began = firsts.groupBy("identity").agg(F.min("first.at").alias("began"))
    return (firsts.where("value is not null").join(began, "identity")
            .where(F.col("first.at") - F.col("began") >= baseline_days * 86_400_000_000)
            .select("identity", "aspect", "value", F.col("first.id").alias("event_id"),
                    F.timestamp_micros("first.at").alias("seen_at")))


def named_arns() -> Column:
    """The ARNs that a stored event names: its actor, roles under their own ARN, and its resource."""
    resource = F.when(F.col("source") == "guardduty", _raw("$.resource.target")).otherwise(F.col("resource_arn"))
    arns = F.array_distinct(F.array(role_arn(_raw("$.userIdentity.arn")), resource))
    return F.filter(arns, lambda arn: arn.isNotNull() & (arn != HUB_VALUE))


def incident_cases(found: DataFrame, minutes: int = 60) -> DataFrame:
    """(incident_id, case_id): incidents of one actor or resource within ``minutes`` of each other, and chains of them.

    ``found`` has id, event_time and arns (see ``named_arns``).  Incidents that name
    the same ARN in the same time slot are all linked, so the smallest id of a slot
    stands for all of them.  Slots are linked where an incident lies in two, and where
    one closely follows another.  The search for chains thus moves pairs of numbers,
    one per pair of slots, and no task holds all incidents of a busy ARN.
    """
    width = minutes * 60_000_000
    named = (found.select("id", F.unix_micros("event_time").alias("at"), F.explode("arns").alias("arn"))
             .withColumn("slot", F.floor(F.col("at") / F.lit(width)).cast("bigint")))
    named = materialize(named, "incident-names")
    slots = materialize(named.groupBy("arn", "slot").agg(F.min("id").alias("least"), F.min("at").alias("first"),
                                                         F.max("at").alias("last")), "incident-slots")
    # An incident names two ARNs at most, so it lies in two slots at most.
    seats = materialize(named.join(slots, ["arn", "slot"]).groupBy("id")
                        .agg(F.min("least").alias("node"), F.max("least").alias("other")), "incident-seats")
    following = slots.select("arn", (F.col("slot") - 1).alias("slot"), F.col("first").alias("next"), F.col("least").alias("other"))
    near = slots.join(following, ["arn", "slot"]).where(F.col("next") - F.col("last") <= width)
    roots = smallest_reachable(seats.select("node", "other").unionByName(near.select(F.col("least").alias("node"), "other")))
    cases = seats.join(roots, "node", "left").select("id", F.coalesce("root", "node").alias("case_id"))
    return (found.select("id").join(cases, "id", "left")
            .select(F.col("id").alias("incident_id"), F.coalesce("case_id", "id").alias("case_id")))
