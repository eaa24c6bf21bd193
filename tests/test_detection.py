"""Features, risk, forest laws, triage and response formatting."""

import datetime as dt
import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentrylake.functions.severity import severity_score
from sentrylake.functions.timeparse import parse_event_time
from sentrylake.operators import iforest, incidents, response, risk
from sentrylake.operators.batch import select_batch
from sentrylake.operators.features import with_features
from sentrylake.plans import detection, response as response_plans
from sentrylake.schemas import INCIDENT_COLUMNS
from sentrylake.sources.tables import read_event_store, read_table

from . import brute
from .compare import canon

STORE_SCHEMA = ("id bigint, event_time string, source string, severity string, event_type string, "
                "description string, resource_arn string, account_id string, region string, raw_json string, "
                "anomaly_score double, processed int")

# Ten invented events: the smallest batch the model accepts.
GOLDEN = [
    (1, "2024-01-01T03:00:00Z", "cloudtrail", "critical", "CreateAccessKey", "iam/a", 1, 1.0, 0.9, 2.3333, 100.0),
    (2, "2024-01-01T03:00:00Z", "guardduty", "8.0", "PortProbe", "finding/1", 1, 0.8, 0.8, 2.3333, 100.0),
    (3, "2024-01-01T03:00:00Z", "cloudtrail", "critical", "AssumeRole", "iam/b", 0, 1.0, 0.8, 2.3333, 79.3333),
    (4, "2024-01-01T03:10:00Z", "cloudtrail", "CRITICAL", "AssumeRole", "iam/b", 0, 1.0, 0.8, 1.0, 66.0),
    (5, "2024-01-01T03:20:00Z", "cloudtrail", "high", "CreateUser", "iam/c", 0, 0.75, 0.9, 1.0, 58.0),
    (6, "2024-01-01T03:30:00Z", "cloudtrail", "low", "GetObject", "s3/x", 0, 0.25, 0.6, 1.0, 32.0),
    (7, "2024-01-01T03:30:00Z", "cloudtrail", "low", "GetObject", "s3/x", 0, 0.25, 0.6, 1.0, 32.0),
    (8, "2024-01-01T03:40:00Z", "cloudtrail", "low", "GetObject", "unknown", 1, 0.25, 0.6, 1.0, 62.0),
    (9, "2024-01-01T03:45:00Z", "cloudtrail", "medium", "GetObject", "s3/y", 0, 0.5, 0.6, 1.0, 42.0),
    (10, "2024-01-01T03:50:00Z", "guardduty", "bogus", "PortProbe", "finding/2", 1, None, 0.8, 1.0, None),
]


def _store(spark, rows):
    return spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], r[4], f"desc {r[0]}", r[5], "000000000001", "us-east-1", "{}", 0.0, 0) for r in rows],
        STORE_SCHEMA)


def test_golden_features_and_risk(spark):
    batch = select_batch(_store(spark, GOLDEN), None, None)
    flags = spark.createDataFrame([(r[0], r[6]) for r in GOLDEN], "id bigint, is_anomaly int")
    feats = with_features(batch).join(flags, "id")
    out = {r["id"]: r for r in feats.withColumn(
        "risk_score", risk.risk_score(F.col("severity_score"), F.col("is_anomaly"), F.col("event_rarity"),
                                      F.col("scope"))).collect()}
    for g in GOLDEN:
        r = out[g[0]]
        assert r["hour"] == 3 and r["day_of_week"] == 0
        for got, want in [(r["severity_score"], g[7]), (r["event_rarity"], g[8]), (r["scope"], g[9]),
                          (r["risk_score"], g[10])]:
            assert (got is None and want is None) or round(got, 4) == want, (g, got, want)


def test_golden_triage_keeps_one_and_three(spark):
    batch = select_batch(_store(spark, GOLDEN), None, None)
    flags = spark.createDataFrame([(r[0], r[6]) for r in GOLDEN], "id bigint, is_anomaly int")
    scored = (with_features(batch).join(flags, "id")
              .withColumn("anomaly_score", F.lit(0.0))
              .withColumn("risk_score", risk.risk_score(F.col("severity_score"), F.col("is_anomaly"),
                                                        F.col("event_rarity"), F.col("scope")))
              .withColumn("severity", F.lower("severity")).withColumn("event_time", F.col("event_ts")))
    found = incidents.incidents_from_scores(scored, 60)
    assert sorted(r["id"] for r in found.collect()) == [1, 2, 3, 4, 8]
    assert [r["id"] for r in incidents.triage_incidents(found).collect()] == [1, 3]


def test_time_parsing_rules(spark):
    cases = {
        "2024-03-01T00:02:58Z": dt.datetime(2024, 3, 1, 0, 2, 58),
        "2024-03-01T00:33:13.000Z": dt.datetime(2024, 3, 1, 0, 33, 13),
        "2024-03-16T17:33:05.000000": dt.datetime(2024, 3, 16, 17, 33, 5),
        "2024-03-01T02:00:00+02:00": dt.datetime(2024, 3, 1, 0, 0, 0),
        "2024-03-01T00:00:00.5-01:30": dt.datetime(2024, 3, 1, 1, 30, 0, 500000),
        "2024-03-03T12:17": None, "2024-03-01 00:02:58": None, "2024-02-30T00:00:00Z": None,
        "2024-03-01T24:00:00Z": None, "garbage": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", parse_event_time(F.col("t")).alias("ts")).collect()}
    assert got == cases
    for text, want in cases.items():
        assert brute.parse_time(text) == want


def test_severity_scores(spark):
    cases = {"low": 0.25, "MEDIUM": 0.5, "High": 0.75, "critical": 1.0, "8.0": 0.8, "8": 0.8, "-2": -0.2,
             "12.5": 1.25, "None": None, "nan": None, "inf": None, "8d": None, " 8": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["v"] for r in df.select("s", severity_score(F.col("s")).alias("v")).collect()}
    assert got == cases


def _feature_frame(spark, rows):
    return spark.createDataFrame(
        [(i + 1, *map(float, r)) for i, r in enumerate(rows)],
        "id bigint, hour double, day_of_week double, severity_score double, event_rarity double, "
        "resource_count double, multi_source double, scope double")


def _laws(rows):
    scores = np.array([r["anomaly_score"] for r in rows])
    flags = np.array([r["is_anomaly"] for r in rows])
    n = len(rows)
    assert abs(np.quantile(scores, 0.1)) < 1e-12
    assert flags.sum() <= math.ceil(0.1 * n)
    assert np.all((scores > -1) & (scores < 1))
    assert np.all(flags == (scores < 0))


def test_forest_laws_and_outliers(spark):
    rng = np.random.default_rng(7)
    dense = np.round(rng.normal(0, 0.1, size=(400, 7)), 2) + 5
    far = np.full((4, 7), 40.0) + np.arange(4)[:, None]
    rows = np.vstack([dense, far, dense[:5]])
    feats = _feature_frame(spark, rows)
    out = iforest.iforest_scores(feats).orderBy("id").collect()
    _laws(out)
    far_scores = [r["anomaly_score"] for r in out[400:404]]
    assert max(far_scores) < min(r["anomaly_score"] for r in out[:400])
    by_id = {r["id"]: r["anomaly_score"] for r in out}
    for i in range(5):
        assert by_id[405 + i] == by_id[i + 1]


def test_forest_does_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(3)
    feats = _feature_frame(spark, np.round(rng.normal(0, 1, size=(600, 7)), 1))
    a = {r["id"]: r["anomaly_score"] for r in iforest.iforest_scores(feats.repartition(1)).collect()}
    b = {r["id"]: r["anomaly_score"] for r in iforest.iforest_scores(feats.repartition(7)).collect()}
    assert a == b
    nodes = iforest.fit_iforest(feats).collect()
    assert max(r["depth"] for r in nodes) <= 8 and len({r["tree_id"] for r in nodes}) == 100


def test_forest_small_and_constant_batches(spark):
    nine = _feature_frame(spark, np.ones((9, 7)))
    assert all(r["anomaly_score"] is None and r["is_anomaly"] is None for r in iforest.iforest_scores(nine).collect())
    same = _feature_frame(spark, np.ones((30, 7)))
    out = iforest.iforest_scores(same).collect()
    assert all(r["is_anomaly"] == 0 and r["anomaly_score"] == 0.0 for r in out)


def test_score_events_laws_on_store(spark, sf001):
    rows = detection.score_events(spark, sf001).collect()
    _laws([r for r in rows])
    standin = {r["id"]: r for r in detection.scores_standin(spark, sf001).collect()}
    assert set(standin) == {r["id"] for r in rows}
    for r in rows:
        s = standin[r["id"]]
        for c in ["severity_score", "event_rarity", "scope", "severity", "event_type", "resource_arn"]:
            assert r[c] == s[c]
        if r["severity_score"] is None:
            assert r["risk_score"] is None
        else:
            raw = 40 * r["severity_score"] + 30 * r["is_anomaly"] + 20 * r["event_rarity"] + 10 * r["scope"]
            assert abs(r["risk_score"] - min(max(raw, 0), 100)) < 1e-9


def test_critical_incidents_bounds(spark, sf001):
    found = detection.critical_incidents(spark, sf001).collect()
    scores = {r["id"]: r for r in detection.scores_standin(spark, sf001).collect()}
    ids = {r["id"] for r in found}
    for i, s in scores.items():
        if s["severity_score"] is None:
            assert i not in ids
            continue
        base = 40 * s["severity_score"] + 20 * s["event_rarity"] + 10 * s["scope"]
        if min(base, 100) >= 60:
            assert i in ids
        if min(100, base + 30) < 60:
            assert i not in ids
    order = [(-r["risk_score"], -r["event_time"].timestamp(), r["id"]) for r in found]
    assert order == sorted(order)


def test_ticket_and_request_formats(spark):
    rows = [(7, dt.datetime(2024, 3, 1, 2, 3, 4), "cloudtrail", "critical", "AssumeRole", "d", "arn:x",
             79.33333333333333, -0.05, '{"a": 1}'),
            (8, dt.datetime(2024, 3, 1, 2, 3, 4, 120), "guardduty", None, None, None, "arn:y", 100.0, None, "{}")]
    df = spark.createDataFrame(rows, "id bigint, event_time timestamp, source string, severity string, "
                                     "event_type string, description string, resource_arn string, "
                                     "risk_score double, anomaly_score double, raw_json string")
    t = {r["incident_id"]: r for r in response.ticket_payloads(df).collect()}
    assert t[7]["summary"] == "CRITICAL SECURITY INCIDENT: AssumeRole (Risk 79.33333333333333)"
    assert t[7]["description"] == ("Risk Score: 79.33333333333333\nSeverity: critical\nType: AssumeRole\n"
                                   "Resource: arn:x\nDescription: d\nTimestamp: 2024-03-01 02:03:04+00:00")
    assert t[8]["description"].endswith("Timestamp: 2024-03-01 02:03:04.000120+00:00")
    assert "Severity: None\nType: None" in t[8]["description"]
    assert t[7]["labels"] == ["security", "critical", "auto-generated"] and t[7]["project"]["key"] == "SEC"
    req = {r["incident_id"]: r["request"] for r in response.remediation_requests(df).collect()}
    body = json.loads(req[8][len(response.REMEDIATION_INSTRUCTION):])
    assert body == {"id": 8, "timestamp": "2024-03-01 02:03:04.000120+00:00", "source": "guardduty",
                    "severity": None, "event_type": None, "description": None, "resource_arn": "arn:y",
                    "risk_score": 100.0, "anomaly_score": None, "raw_json": "{}"}


def test_split_responses(spark):
    cases = [("why\n\ncode", "why", "code"), ("why", "why", ""), ("\n a\n\nb\n\nc \n", "a", "b\n\nc"),
             (None, None, None), ("", "", ""), ("a\r\n\r\nb", "a\r\n\r\nb", ""),
             ("\x0b x \x0c\n\n```hcl\ny\n```\n", "x", "```hcl\ny\n```")]
    df = spark.createDataFrame([(i, i, None, c[0]) for i, c in enumerate(cases)],
                               "response_id bigint, incident_id bigint, received_at timestamp, response string")
    got = {r["response_id"]: (r["description"], r["code"]) for r in response.split_remediation_responses(df).collect()}
    for i, c in enumerate(cases):
        assert got[i] == (c[1], c[2]), c


def test_bundle_block_rendering(spark):
    inc = spark.createDataFrame([(5, dt.datetime(2024, 3, 1), 90.0), (6, dt.datetime(2024, 3, 2), 90.0)],
                                "id bigint, event_time timestamp, risk_score double")
    resp = spark.createDataFrame(
        [(1, 5, dt.datetime(2024, 3, 1, 1), "old\n\nx"), (2, 5, dt.datetime(2024, 3, 1, 2), "l1\nl2\n\ncode"),
         (3, 6, dt.datetime(2024, 3, 1, 2), None)],
        "response_id bigint, incident_id bigint, received_at timestamp, response string")
    out = response.remediation_bundle(inc, resp).collect()
    assert [(r["incident_id"], r["rank"], r["block"]) for r in out] == [
        (5, 1, "# Description for Incident ID 5:\n# l1\n# l2\n\ncode\n")]
    cov = {r["incident_id"]: (r["n_responses"], r["status"]) for r in response.remediation_coverage(inc, resp).collect()}
    assert cov == {5: (2, "ready"), 6: (1, "failed")}


def test_hourly_detection_run_writes_the_day_list(spark, sf001, tmp_path):
    import datetime as dt
    from sentrylake.plans.outputs import latest_incident_list
    store = read_event_store(spark, sf001)
    as_of = dt.datetime(2024, 3, 20, 12, 0)
    out = str(tmp_path / "incidents")
    n_day = detection.run_critical_incidents(spark, store, out, as_of, lookback_hours=24 * 3, min_risk=60)
    listed = latest_incident_list(spark, out, "2024-03-20").collect()
    assert len(listed) == n_day
    batch_ids = {r["id"] for r in select_batch(store, as_of, 24 * 3).collect()}
    assert {r["id"] for r in listed} <= batch_ids and len(batch_ids) >= 10
    # The lookback has no upper bound; after the newest event the batch is empty,
    # which gives no incidents and an empty list for that day.
    late = dt.datetime(2024, 4, 5, 0, 0)
    assert detection.run_critical_incidents(spark, store, out, late, lookback_hours=1) == 0
    empty = latest_incident_list(spark, out, "2024-04-05")
    assert empty.count() == 0 and "risk_score" in empty.columns
    # Rerunning a day replaces its list.
    again = detection.run_critical_incidents(spark, store, out, as_of, lookback_hours=24 * 3, min_risk=60)
    assert latest_incident_list(spark, out, "2024-03-20").count() == again


def triage_by_branches(found):
    """Triage step by step: IAM rows at their maximum risk, united with the others, one per resource and type."""
    kept = incidents.service_scope_filter(incidents.escalation_filter(found))
    iam = F.lower("resource_arn").contains("iam")
    iam_rows = kept.where(iam)
    maxima = iam_rows.groupBy("resource_arn", "event_type").agg(F.max("risk_score").alias("risk_score"))
    iam_max = iam_rows.join(maxima, ["resource_arn", "event_type", "risk_score"], "inner")
    both = iam_max.unionByName(kept.where(~iam))
    rank_key = F.struct(F.col("risk_score"), F.col("event_time"), (-F.col("id")).alias("neg_id"))
    row = F.struct(*[F.col(c) for c in INCIDENT_COLUMNS])
    return (both.groupBy("resource_arn", "event_type").agg(F.max_by(row, rank_key).alias("r"))
                .select("r.*").orderBy(*incidents.incident_order()))


def test_one_aggregate_triage_equals_branch_triage(spark, sf001):
    from sentrylake.plans.detection import incidents_standin_frame
    found = incidents_standin_frame(spark, sf001)
    one = [tuple(r) for r in incidents.triage_incidents(found).collect()]
    chain = [tuple(r) for r in triage_by_branches(found).collect()]
    assert one == chain and len(one) > 0


def test_float_text_matches_shortest_repr(spark):
    import random
    from sentrylake.functions.text import float_text
    rng = random.Random(5)
    # Risk scores lie in [0, 100]; the range below 1e7 covers every exponent rewrite for small values.
    vals = [0.0, 100.0, 79.33333333333333, 1e-05, 0.0001, 0.00012345, 12345.678, -2.5e-07, -0.001, 123.0, 1e-300]
    vals += [rng.uniform(0, 100) for _ in range(300)]
    vals += [rng.random() * 10 ** rng.randint(-12, 6) * rng.choice([1, -1]) for _ in range(700)]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "v double")
    got = df.select("v", float_text(F.col("v")).alias("t")).collect()
    bad = [(r["v"], r["t"]) for r in got if r["t"] != ("None" if r["v"] is None else repr(r["v"]))]
    assert bad == []


def test_retention_and_newest_first(spark):
    import datetime as dt
    from sentrylake.operators.batch import sort_recent_first
    from sentrylake.operators.store import RETENTION_DAYS, retain
    rows = [(1, "2024-03-01T00:00:00Z"), (2, "2024-03-25T00:00:00Z"), (3, "bad"), (4, "2024-04-02T00:00:00Z"),
            (5, "2024-03-25T00:00:00Z")]
    df = spark.createDataFrame(rows, "id bigint, event_time string").withColumn("event_ts", parse_event_time(F.col("event_time")))
    kept = sorted(r["id"] for r in retain(df, "event_ts", dt.datetime(2024, 4, 1), RETENTION_DAYS["events"]).collect())
    assert kept == [2, 3, 4, 5]
    assert retain(df, "event_ts", dt.datetime(2024, 4, 1), RETENTION_DAYS["tickets"]).count() == 5
    assert [r["id"] for r in sort_recent_first(df).collect()] == [4, 2, 5, 1, 3]


def test_response_run_shares_one_triage(spark, sf001):
    import glob
    import os
    from sentrylake.operators.store import latest_event_time
    from sentrylake.plans import response as rp
    from sentrylake.plans.outputs import day_lists, latest_incident_list
    from sentrylake.sources.parts import committed_parts
    out = rp.respond(spark, sf001)
    tickets = spark.read.parquet(*committed_parts(spark, out["tickets"]))
    requests = spark.read.parquet(*committed_parts(spark, out["requests"]))
    t_ids = sorted(r["incident_id"] for r in tickets.collect())
    assert t_ids and t_ids == sorted(r["incident_id"] for r in requests.collect())
    assert len(set(t_ids)) == len(t_ids)
    day = latest_event_time(read_table(spark, sf001, "event_store")).date()
    detected = rp.in_order(latest_incident_list(spark, day_lists(spark), day.isoformat()))
    assert t_ids == sorted(r["id"] for r in detected.collect())
    blocks = response.remediation_bundle(detected,
                                         read_table(spark, sf001, "remediation_responses")).collect()
    ordered = [r["block"] for r in sorted(blocks, key=lambda r: r["rank"])]
    folder = out["bundle"].replace("file:", "")
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(os.path.join(folder, "part-*"))))
    assert text == "\n".join(ordered) + "\n"


def test_incident_timeline_matches_plain_python(spark, sf001):
    from sentrylake.plans import response as rp
    triaged = rp.triage_frame(spark, sf001).collect()
    store = brute.read(sf001, "event_store")
    events = []
    for r in store.itertuples():
        ts = brute.parse_time(r.event_time)
        if ts is not None:
            events.append((r.id, ts, r.account_id, r.resource_arn, r.source, r.event_type, r.severity))
    account_of = {e[0]: e[2] for e in events}
    want = []
    for inc in triaged:
        acct, arn, t0 = account_of[inc["id"]], inc["resource_arn"], inc["event_time"]
        for eid, ts, a, res, src, et, sev in events:
            if eid == inc["id"] or abs((ts - t0).total_seconds()) > 3600:
                continue
            rel = {x for x, hit in [("account", a == acct and a != "unknown"),
                                    ("resource", res == arn and res != "unknown")] if hit}
            if rel:
                want.append((inc["id"], eid, ts, "both" if len(rel) == 2 else rel.pop(),
                             (ts - t0).total_seconds(), src, et, sev))
    got = canon([tuple(r) for r in rp.incident_timeline(spark, sf001).collect()])
    assert got == canon(want) and len(got) > 0


def test_stored_text_takes_no_part_in_the_feature_joins(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        batch = select_batch(read_event_store(spark, sf001), None, None)
        for scored in (risk.score_events_standin(batch), with_features(batch).select("id", "event_rarity", "scope")):
            plan = scored._jdf.queryExecution().executedPlan().toString()
            assert "Exchange" in plan and "raw_json" not in plan and "description" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
