"""Deny rules: documented cases plus whole tables against plain Python."""

import json

import pytest

from sentrylake.operators import policy as pol
from sentrylake.plans import policy as plans
from sentrylake.sources.tables import read_table

from . import brute
from .compare import assert_same, canon
from .conftest import sf_dir

# Made up for the test: resource bodies as (resource type, body, rules that fire).
CASES = [
    ("aws_s3_bucket", {}, {"s3_public_acls"}),
    ("aws_s3_bucket", {"public_access_block": None}, {"s3_access_block", "s3_public_acls"}),
    ("aws_s3_bucket", {"public_access_block": {"block_public_acls": False}}, {"s3_public_acls"}),
    ("aws_s3_bucket", {"public_access_block": {"block_public_acls": None}}, set()),
    ("aws_s3_bucket", {"public_access_block": {"block_public_acls": True}}, set()),
    ("aws_s3_bucket", {"public_access_block": {"block_public_acls": "false"}}, set()),
    ("aws_security_group", {"ingress": [{"cidr_blocks": ["10.0.0.0/8", "0.0.0.0/0"]}]}, {"open_ingress"}),
    ("aws_security_group", {"ingress": {"a": {"cidr_blocks": ["0.0.0.0/0"]}}}, {"open_ingress"}),
    ("aws_security_group", {"ingress": [{"cidr_blocks": ["0.0.0.0/0 "]}]}, set()),
    ("aws_security_group", {"ingress": [], "egress": [{"cidr_blocks": ["0.0.0.0/0"]}]}, set()),
    ("aws_iam_role_policy", {"statement": [{"effect": "Allow", "action": ["*"]}]}, {"iam_wildcard"}),
    ("aws_iam_role_policy", {"statement": [{"effect": "Allow", "action": "*"}]}, set()),
    ("aws_iam_role_policy", {"statement": [{"effect": "allow", "action": ["*"]}]}, set()),
    ("aws_iam_role_policy", {"statement": [{"effect": "Deny", "action": ["*"]},
                                           {"effect": "Allow", "action": ["s3:*"]}]}, set()),
    ("aws_kms_key", {}, {"kms_key_policy"}),
    ("aws_kms_key", {"enable_key_rotation": False, "policy": "p"}, {"kms_rotation"}),
    ("aws_kms_key", {"enable_key_rotation": "false", "policy": None}, set()),
    ("aws_kms_key", {"policy": ""}, set()),
    ("aws_kms_key", {"policy": False}, {"kms_key_policy"}),
    ("aws_eks_cluster", {"version": "1.24", "resources_vpc_config": {"public_access_cidrs": ["0.0.0.0/0"]}},
     {"eks_public_access", "eks_version"}),
    ("aws_eks_cluster", {"version": "1.25"}, set()),
    ("aws_eks_cluster", {"version": "1.9"}, {"eks_version"}),
    ("aws_eks_cluster", {"version": "1.100"}, set()),
    ("aws_eks_cluster", {"version": "1.25.3"}, set()),
    ("aws_eks_cluster", {"version": "2.0"}, set()),
    ("aws_eks_cluster", {"version": 1.24}, {"eks_version"}),
    ("aws_eks_cluster", {"version": "v1.20"}, set()),
]


def _docs(spark, texts):
    return spark.createDataFrame([(i, f"p{i}.json", None, t) for i, t in enumerate(texts)],
                                 "doc_id bigint, path string, committed_at timestamp, doc string")


def test_documented_rule_cases(spark):
    texts = [json.dumps({"lines": [], "resource": {rtype: {"r": body}}}) for rtype, body, _ in CASES]
    found = {}
    for r in pol.policy_scan(_docs(spark, texts)).collect():
        found.setdefault(r["doc_id"], set()).add(r["rule_id"])
    for i, (_, _, want) in enumerate(CASES):
        assert found.get(i, set()) == want, CASES[i]


def test_keywords_and_invalid_documents(spark):
    texts = [
        json.dumps({"lines": ["force_DESTROY = true", "deletion_window = 7", "termination = 1"]}),
        json.dumps({"lines": ["remove x", "terminate y", "remove z"]}),
        '{"lines": ["a"], "lines": ["destroy"]}',  # made up for the test: a repeated key
        '{"resource": {"aws_kms_key": {"k": {}}}',  # made up for the test: a truncated document
        "[1]",
        json.dumps({"lines": "destroy"}),
        json.dumps({"resource": {"aws_security_group": {"a": {"ingress": [{"cidr_blocks": ["0.0.0.0/0"]}]},
                                                       "b": {"ingress": [{"cidr_blocks": ["0.0.0.0/0"]}]}}}}),
    ]
    rows = canon([tuple(r) for r in pol.policy_scan(_docs(spark, texts)).collect()])
    want = canon([
        (0, "destructive_keywords", "Destructive action forbidden: destroy"),
        (1, "destructive_keywords", "Destructive action forbidden: remove"),
        (1, "destructive_keywords", "Destructive action forbidden: terminate"),
        (2, "invalid_document", "Document is not valid JSON"),
        (3, "invalid_document", "Document is not valid JSON"),
        (4, "invalid_document", "Document is not valid JSON"),
        (6, "open_ingress", "EC2 security group cannot allow 0.0.0.0/0 ingress"),
    ])
    assert rows == want


def test_resources_in_arrays_and_objects(spark):
    texts = [json.dumps({"resource": {"aws_kms_key": [{"policy": "p"}, {"enable_key_rotation": False, "policy": "q"}],
                                      "aws_s3_bucket": {"b1": {"acl": "private"}}, "odd": 5}})]
    got = canon([tuple(r) for r in pol.explode_config_resources(_docs(spark, texts)).collect()])
    assert [g[1:3] for g in got] == [("aws_kms_key", "0"), ("aws_kms_key", "1"), ("aws_s3_bucket", "b1")]
    scan = {r["rule_id"] for r in pol.policy_scan(_docs(spark, texts)).collect()}
    assert scan == {"kms_rotation", "s3_public_acls"}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_scan_matches_plain_python_on_whole_table(spark, dataset):
    d = sf_dir(dataset)
    docs = brute.read(d, "config_docs")
    want = canon([(r.doc_id, rid, msg) for r in docs.itertuples() for rid, msg in brute.doc_violations(r.doc)])
    got = canon([tuple(r) for r in plans.policy_scan(spark, d).collect()])
    assert_same(got, want, "policy_scan")
    for rule in pol.RULES:
        job = getattr(plans, f"policy_{rule}")
        got_rule = canon([tuple(r) for r in job(spark, d).collect()])
        assert_same(got_rule, [w for w in want if w[1] == rule], rule)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_explode_matches_plain_python(spark, dataset):
    d = sf_dir(dataset)
    docs = brute.read(d, "config_docs")
    want = canon([(r.doc_id,) + x for r in docs.itertuples() for x in brute.explode_resources(r.doc)])
    got = canon([(r["doc_id"], r["resource_type"], r["name"], brute.canonical(r["body"]))
                 for r in plans.explode_config_resources(spark, d).collect()])
    assert_same(got, want, "explode")


def test_gate_and_summary(spark, sf001):
    docs = brute.read(sf001, "config_docs")
    sev = {rid: s for rid, (_, s) in pol.RULES.items()}
    want_gate, per_rule = [], {}
    for r in docs.itertuples():
        v = brute.doc_violations(r.doc)
        levels = [sev.get(rid) for rid, _ in v if sev.get(rid)]
        grade = next((g for g in ["Critical", "High", "Medium"] if g in levels), None)
        want_gate.append((r.doc_id, "fail" if v else "pass", grade, len(v)))
        for rid, _ in v:
            per_rule.setdefault(rid, []).append(r)
    got = canon([tuple(r) for r in plans.policy_gate(spark, sf001).collect()])
    assert_same(got, canon(want_gate), "gate")
    want_summary = canon([(rid, len({x.doc_id for x in rs}), len({x.doc for x in rs})) for rid, rs in per_rule.items()])
    got = canon([tuple(r) for r in plans.policy_violation_summary(spark, sf001).collect()])
    assert_same(got, want_summary, "summary")


def test_versions_count_as_they_are_written(spark):
    versions = ["1.30", '"1.24\\n"', "1.24", '"1.24"', "1.9", '"1.100"', '"1.25.3"', "2", "1", "true", "null", '["1.2"]', '{"a":1}', "1.2e0", '" 1.2"']
    docs = [(i, f'{{"resource":{{"aws_eks_cluster":{{"c":{{"version":{v}}}}}}}}}') for i, v in enumerate(versions)]
    docs += [(100 + i, f'{{"resource":{{"aws_eks_cluster":[{{"version":"9"}},{{"x":1,"version":{v}}}, 5]}}}}') for i, v in enumerate(versions)]
    docs += [(200, '{"resource":{"aws_eks_cluster":{"c":{}}}}'), (201, '{"resource":{"aws_eks_cluster":"1.2"}}'), (202, '{"resource":[]}')]
    rows = pol.rule_violations(spark.createDataFrame(docs, "doc_id long, doc string"), "eks_version").collect()
    below = [i for i, v in enumerate(versions) if v in ("1.24", '"1.24"', "1.9", "1")]
    assert sorted(r.doc_id for r in rows) == below + [100 + i for i in below]
