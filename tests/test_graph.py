"""Graph jobs: reload idempotency, PageRank, components, paths and approximations."""

import collections

import pytest
from sentrylake.operators import links as lk
from sentrylake.operators import risk, store as st
from sentrylake.operators.bucketed import bucketed
from sentrylake.operators.components import smallest_reachable
from sentrylake.plans import detection
from sentrylake.sources.tables import read_event_store

from . import brute


def _pagerank_py(vertices, edges, d=0.85, iters=20):
    n = len(vertices)
    out = collections.defaultdict(set)
    for s, t in edges:
        out[s].add(t)
    rank = {v: 1.0 / n for v in vertices}
    for _ in range(iters):
        dangling = sum(rank[v] for v in vertices if not out[v])
        new = {v: (1 - d) / n + d * dangling / n for v in vertices}
        for s, ts in out.items():
            for t in ts:
                new[t] += d * rank[s] / len(ts)
        rank = new
    return rank


def _components_py(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for s, t in edges:
        a, b = find(s), find(t)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    return {v: (min(m), len(m)) for m in groups.values() for v in m}


def _links(spark, pairs):
    return spark.createDataFrame(pairs, "node string, other string")


def test_components_of_chains_stars_and_odd_links(spark):
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(200)]
    star = [("s-hub", f"t{i:05}") for i in range(5000)] + [(f"t{i:05}", "s-hub") for i in range(0, 5000, 3)]
    odd = [("x", "x"), ("y", None), (None, None), ("p", "q"), ("q", "p"), ("q", "p"), ("b-hub", "s-hub")]
    pairs = chain + star + odd
    nodes = {n for pair in pairs if None not in pair and pair[0] != pair[1] for n in pair}
    want = {v: root for v, (root, _) in _components_py(nodes, [p for p in pairs if set(p) <= nodes]).items()}
    got = {r.node: r.root for r in smallest_reachable(_links(spark, pairs)).collect()}
    assert got == want
    assert smallest_reachable(_links(spark, [("a", None)])).count() == 0


def test_edges_stay_in_their_buckets_in_every_round(spark):
    edges = bucketed(spark.range(1000).selectExpr("cast(id % 40 as string) src", "cast(id as string) dst"), "src", "test")
    ranks = spark.range(40).selectExpr("cast(id as string) src", "1.0 as rank")
    plan = edges.hint("merge").join(ranks, "src")._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = next(i for i, line in enumerate(plan) if "Bucketed: true" in line)
    join = next(i for i, line in enumerate(plan) if "SortMergeJoin" in line)
    assert not any("Exchange" in line for line in plan[join:scan])


def test_privilege_reach_small_links(spark):
    rows = [(1, "u1", "iam_user", "ASSUMED_ROLE", "r1", "iam_role"), (2, "r1", "iam_role", "assumed_role ", "r2", "iam_role"),
            (3, "r2", "iam_role", "ASSUMED_ROLE", "r1", "iam_role"), (4, "r2", "iam_role", "POLICY", "admin", "admin_policy"),
            (5, "r1", "iam_role", "POLICY", "admin", "admin_policy"), (6, "r2", "iam_role", "ASSUMED_ROLE", "r3", None),
            (7, "r3", None, "POLICY", "admin2", "admin_policy"), (8, "u1", "iam_user", "ASSUMED_ROLE", None, None)]
    links = spark.createDataFrame([(i, s, sk, t, d, dk, "1", None) for i, s, sk, t, d, dk in rows],
                                  "link_id bigint, src_arn string, src_kind string, link_type string, dst_arn string, "
                                  "dst_kind string, account_id string, observed_at timestamp")
    canon = lk.canonical_resource_links(links)
    assert sorted(tuple(r) for r in lk.privilege_reach(canon, 4).collect()) == [("u1", "admin", 2), ("u1", "admin2", 4)]
    assert sorted(tuple(r) for r in lk.privilege_reach(canon, 3).collect()) == [("u1", "admin", 2)]


def test_canonical_links_latest_kind(spark):
    import datetime as dt
    t0 = dt.datetime(2024, 3, 1)
    rows = [(1, "a", "ec2", "connects", "b", "rds", t0), (2, "a", None, " CONNECTS", "b", "rds", t0 + dt.timedelta(days=1)),
            (3, "a", "EC2", "CONNECTS", "b", None, t0 + dt.timedelta(days=1)), (4, "a", "x", "CONNECTS", "a", "x", t0),
            (5, "a", "x", "CONNECTS", None, "x", t0)]
    links = spark.createDataFrame([(i, s, sk, t, d, dk, "1", o) for i, s, sk, t, d, dk, o in rows],
                                  "link_id bigint, src_arn string, src_kind string, link_type string, dst_arn string, "
                                  "dst_kind string, account_id string, observed_at timestamp")
    got = [tuple(r) for r in lk.canonical_resource_links(links).collect()]
    assert got == [("a", "CONNECTS", "b", "EC2", "rds", 3, t0, t0 + dt.timedelta(days=1))]


def test_approximate_jobs_within_bounds(spark, sf001):
    scores = detection.scores_standin(spark, sf001)
    values = sorted(r["risk_score"] for r in scores.collect() if r["risk_score"] is not None)
    n = len(values)
    for r in risk.approx_risk_quantiles(scores).collect():
        assert r["n"] == n
        lo = sum(1 for v in values if v < r["value"]) / n
        hi = sum(1 for v in values if v <= r["value"]) / n
        assert lo - 0.01 <= r["q"] <= hi + 0.01 and r["value"] in values
    exact = collections.defaultdict(set)
    store = brute.read(sf001, "event_store")
    for r in store.itertuples():
        if r.resource_arn is not None:
            exact[r.account_id].add(r.resource_arn)
    for r in st.approx_account_reach(read_event_store(spark, sf001)).collect():
        e = len(exact[r["account_id"]])
        assert abs(r["approx_resources"] - e) <= (1 if e < 20 else 0.05 * e)
