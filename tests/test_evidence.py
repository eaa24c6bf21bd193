"""Findings, identities, releases, regressions and retention against plain-Python statements of the same rules."""

import collections
import datetime as dt
import itertools
import json
import re

import pytest

from sentrylake.operators import activity, incidents
from sentrylake.operators.components import smallest_reachable
from sentrylake.plans import detection, ingest, policy, response, store
from tests import brute
from tests.compare import canon
from tests.conftest import sf_dir

MONTH_END = dt.datetime(2024, 4, 1)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def data_dir(request):
    return sf_dir(request.param)


def result(df):
    return canon([tuple(r) for r in df.collect()])


def distinct_events(data_dir):
    """(row, record, time) of the earliest stored row of each event."""
    seen = {}
    for row in brute.read(data_dir, "event_store").sort_values("id").itertuples():
        seen.setdefault((row.source, brute.canonical(row.raw_json)), row)
    return [(row, brute.parse_object(row.raw_json) or {}, brute.parse_time(row.event_time)) for row in seen.values()]


def identity(record):
    arn = (record.get("userIdentity") or {}).get("arn")
    return "/".join(arn.split("/")[:2]) if arn and ":assumed-role/" in arn else arn


def test_least_privilege_profile(spark, data_dir):
    uses = collections.defaultdict(list)
    for row, record, at in distinct_events(data_dir):
        if row.source == "cloudtrail" and isinstance(row.event_type, str) and identity(record):
            uses[identity(record), record.get("eventSource"), row.event_type, row.resource_arn].append(at)
    want = [(*key, len(times), min(filter(None, times), default=None), max(filter(None, times), default=None))
            for key, times in uses.items()]
    assert want and result(detection.least_privilege_profile(spark, data_dir)) == canon(want)


def role(arn):
    found = re.fullmatch(r"arn:aws:sts::([^:]*):assumed-role/([^/]*)(/.*)?", arn or "", re.S)
    return f"arn:aws:iam::{found[1]}:role/{found[2]}" if found else arn


def test_least_privilege_policies(spark, data_dir):
    used = collections.defaultdict(lambda: collections.defaultdict(set))
    for row, record, _ in distinct_events(data_dir):
        who, service = identity(record), record.get("eventSource")
        if row.source == "cloudtrail" and isinstance(row.event_type, str) and service and who and role(who) != who:
            action = f"{service.split('.')[0]}:{row.event_type.strip(' ')}".lower()
            used[role(who)][action] |= {row.resource_arn} - {None, "unknown"}
    want = {who: {"Version": "2012-10-17", "Statement": [
        {"Effect": "Allow", "Action": action, "Resource": sorted(actions[action]) or ["*"]} for action in sorted(actions)]}
        for who, actions in used.items()}
    rows = detection.least_privilege_policies(spark, data_dir).collect()
    assert want and len(rows) == len(want) and {r.role_arn: json.loads(r.policy) for r in rows} == want


def test_first_seen_activity(spark, data_dir):
    began, firsts = {}, {}
    for row, record, at in distinct_events(data_dir):
        who = identity(record)
        if row.source != "cloudtrail" or not at or not who:
            continue
        began[who] = min(at, began.get(who, at))
        for aspect, value in (("action", row.event_type), ("region", row.region), ("address", record.get("sourceIPAddress"))):
            if isinstance(value, str) and (aspect, value) != ("region", "unknown"):
                firsts[who, aspect, value] = min((at, row.id), firsts.get((who, aspect, value), (at, row.id)))
    want = [(*key, number, at) for key, (at, number) in firsts.items() if at - began[key[0]] >= dt.timedelta(days=7)]
    assert want and result(detection.first_seen_activity(spark, data_dir)) == canon(want)


def test_incident_cases(spark, data_dir):
    store = {r.id: r for r in brute.read(data_dir, "event_store").itertuples()}
    found = [(store[r.id], r.event_time) for r in detection.incidents_standin(spark, data_dir).collect()]
    named = collections.defaultdict(list)
    for row, at in found:
        record = brute.parse_object(row.raw_json) or {}
        own = (record.get("resource") or {}).get("target") if row.source == "guardduty" else row.resource_arn
        for arn in {role((record.get("userIdentity") or {}).get("arn")), own} - {None, "unknown"}:
            named[arn].append((at, row.id))
    case = {row.id: row.id for row, _ in found}

    def top(x):
        while case[x] != x:
            x = case[x]
        return x

    for times in named.values():
        for (a, i), (b, j) in itertools.pairwise(sorted(times)):
            if b - a <= dt.timedelta(minutes=60):
                low, high = sorted((top(i), top(j)))
                case[high] = low
    want = [(i, top(i)) for i in case]
    assert len({c for _, c in want}) < len(want)
    assert result(detection.incident_cases(spark, data_dir)) == canon(want)


def test_incidents_of_a_busy_hour_need_no_links(spark, monkeypatch):
    """The search for chains gets one link per pair of slots, not one per incident."""
    asked = []
    monkeypatch.setattr(activity, "smallest_reachable", lambda links: asked.append(links) or smallest_reachable(links))
    start = dt.datetime(2024, 3, 1, 10)
    rows = [(i, start + dt.timedelta(seconds=i), ["a"]) for i in range(1, 501)]
    rows += [(501, start + dt.timedelta(minutes=65), ["a", "b"]), (502, start + dt.timedelta(minutes=70), ["b"]),
             (503, start + dt.timedelta(hours=5), ["a"]), (504, start, [])]
    found = spark.createDataFrame(rows, "id long, event_time timestamp, arns array<string>")
    cases = {r.incident_id: r.case_id for r in activity.incident_cases(found).collect()}
    assert cases == {**dict.fromkeys(range(1, 503), 1), 503: 503, 504: 504}
    assert asked[0].where("node <> other").count() <= 3


def test_finding_suspects(spark, data_dir):
    events = distinct_events(data_dir)
    acts = [(row.resource_arn, identity(record), at) for row, record, at in events
            if row.source == "cloudtrail" and at and identity(record) and row.resource_arn != "unknown"]
    found = collections.defaultdict(list)
    for row, record, at in events:
        target = (record.get("resource") or {}).get("target") if row.source == "guardduty" and at else None
        for resource, who, when in acts:
            if resource == target and dt.timedelta(0) <= at - when <= dt.timedelta(days=1):
                found[row.id, who, target].append(when)
    want = [(*key, len(times), max(times)) for key, times in found.items()]
    assert want and result(detection.finding_suspects(spark, data_dir)) == canon(want)


def test_current_findings(spark, data_dir):
    versions = collections.defaultdict(list)
    for file in brute.read(data_dir, "finding_files").itertuples():
        for number, line in enumerate(brute.split_lines(file.body) if file.path.endswith(".jsonl.gz") else []):
            finding = brute.parse_object(line)
            if finding is not None and isinstance(finding.get("id"), str):
                at = brute._time_field(finding, "updatedAt", None)
                versions[finding["id"]].append(((at or dt.datetime.min, file.file_id, number), at, line))
    want = {key: (max(all_)[1], brute.canonical(max(all_, key=lambda v: v[0])[2]), len(all_))
            for key, all_ in versions.items()}
    rows = ingest.current_findings(spark, data_dir).collect()
    assert len(rows) == len(want) > 0
    for row in rows:
        assert (row.updated_at, brute.canonical(row.raw_json), row.n_deliveries) == want[row.finding_id]
        finding = brute.parse_object(row.raw_json)
        assert row.event_type == brute._else(finding, "type", "Unknown")
        assert row.severity == brute._else(finding, "severity", "5.0")


def test_policy_regressions(spark, data_dir):
    docs = brute.read(data_dir, "config_docs").sort_values(["path", "committed_at", "doc_id"])
    want = []
    for _, versions in docs.groupby("path"):
        before, previous = set(), None
        for row in versions.itertuples():
            rules = {rule for rule, _ in brute.doc_violations(row.doc)}
            if "invalid_document" in rules:
                continue
            want += [(row.doc_id, rule, "introduced", previous) for rule in rules - before]
            want += [(row.doc_id, rule, "fixed", previous) for rule in before - rules]
            before, previous = rules, row.doc_id
    assert want and result(policy.policy_regressions(spark, data_dir)) == canon(want)


def test_remediation_release(spark, data_dir):
    gate = {r.doc_id: r for r in policy.policy_gate(spark, data_dir).collect()}
    links = collections.defaultdict(set)
    for row in brute.read(data_dir, "remediation_commits").itertuples():
        if row.doc_id == row.doc_id:
            links[row.response_id].add(int(row.doc_id))
    latest = {}
    for row in brute.read(data_dir, "remediation_responses").sort_values(["received_at", "response_id"]).itertuples():
        if isinstance(row.response, str):
            latest[row.incident_id] = row.response_id
    want = []
    for incident, fix in latest.items():
        docs = links[fix]
        failed = sum(doc not in gate or gate[doc].verdict == "fail" for doc in docs)
        grades = {gate[doc].grade for doc in docs if doc in gate}
        grade = next((level for level in ("Critical", "High", "Medium") if level in grades), None)
        want.append((incident, fix, len(docs), failed, grade,
                     "uncommitted" if not docs else "blocked" if failed else "released"))
    assert want and result(response.remediation_release(spark, data_dir)) == canon(want)


def test_incident_timeline_window_matches_the_hourly_timeline(spark, data_dir):
    """The month's run covers every stored event of these tables, so both jobs see the same incidents."""
    hourly = response.incident_timeline(spark, data_dir).selectExpr(
        "incident_id", "event_id", "relation", "cast(round(offset_sec * 1000000) as bigint)")
    got = result(response.incident_timeline_window(spark, data_dir))
    assert got and got == result(hourly)


def test_timeline_pairs_are_not_shuffled(spark):
    at = dt.datetime(2024, 3, 1, 10)
    triaged = spark.createDataFrame([(1, at, "r", "a")], "id long, event_time timestamp, resource_arn string, account_id string")
    events = spark.createDataFrame(
        [(1, at, "a", "r"), (2, at, "a", "r"), (3, at, "a", None), (4, at, None, "r"), (5, at, "b", "r"), (6, at, "b", "s")],
        "id long, event_ts timestamp, account_id string, resource_arn string").selectExpr(
        "*", "'' source", "'' event_type", "'' severity")
    near = incidents.incident_timeline(triaged, events)
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Aggregate" not in plan
    assert sorted((r.event_id, r.relation) for r in near.collect()) == [(2, "both"), (3, "account"), (4, "resource"), (5, "resource")]


def test_responses_come_from_the_detected_list(spark, sf001):
    rows = response.respond_to_incidents(spark, sf001).collect()
    assert rows and len({(r.resource_arn, r.event_type) for r in rows}) == len(rows)
    for row in rows:
        assert row.risk_score >= 100 or row.severity == "critical"
        assert row.summary == f"CRITICAL SECURITY INCIDENT: {row.event_type} (Risk {row.risk_score})"
        assert f'"id":{row.incident_id},' in row.request
