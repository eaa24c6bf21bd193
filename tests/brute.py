"""Plain-Python statements of what the ingest, store and policy jobs return.

They read the same Parquet tables with pandas and follow the documented rules
line by line, so the Spark jobs can be compared with them on whole tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\Z")
PATH = re.compile(r"^AWSLogs/([^/]+)/([^/]+)/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/")
MISSING = object()


class Duplicate(ValueError):
    pass


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Duplicate()
    return dict(pairs)


def parse_json(text):
    """(ok, value) where ok is False for malformed text or repeated keys."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text, object_pairs_hook=_no_dupes)
    except (ValueError, RecursionError):
        return False, None


def parse_object(text):
    ok, v = parse_json(text)
    return v if ok and isinstance(v, dict) else None


def _canon_value(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if isinstance(v, dict):
        return {k: _canon_value(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_canon_value(x) for x in v]
    return v


def canonical(text):
    ok, v = parse_json(text)
    if not ok:
        return "\0raw:" + str(text)
    return json.dumps(_canon_value(v), sort_keys=True)


def parse_time(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    offset = re.search(r"([+-])([0-9]{2}):([0-9]{2})$", text)
    if offset and (int(offset.group(2)) >= 24 or int(offset.group(3)) >= 60):
        return None
    t = text.replace("Z", "+00:00")
    frac = re.search(r"\.([0-9]+)", t)
    if frac:
        digits = frac.group(1)
        t = t.replace("." + digits, "." + (digits + "000000")[:6], 1)
    try:
        v = dt.datetime.fromisoformat(t)
    except ValueError:
        return None
    if v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def read(data_dir, table):
    return pd.read_parquet(f"{data_dir}/{table}.parquet")


def _utc(ts):
    ts = pd.Timestamp(ts)
    if ts.tzinfo is not None:
        ts = ts.tz_convert("UTC").tz_localize(None)
    return ts.to_pydatetime()


def path_day_end(path):
    m = PATH.match(path)
    if not m:
        return None
    try:
        return dt.datetime(int(m.group(4)), int(m.group(5)), int(m.group(6))) + dt.timedelta(days=1)
    except ValueError:
        return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v)
    return json.dumps(v)


def _else(obj, key, default):
    v = obj.get(key)
    return default if v is None else _text(v)


def _time_field(obj, key, run):
    v = obj.get(key)
    return run if v is None else parse_time(v)


def split_lines(body):
    return re.split(r"\r\n|\r|\n", body)


def finding_rows(files, run_time_of, kind="GuardDuty"):
    out = []
    for r in files.itertuples():
        if not r.path.endswith(".jsonl.gz"):
            continue
        m = PATH.match(r.path)
        if kind and (not m or m.group(2) != kind):
            continue
        run = run_time_of(r)
        for no, line in enumerate(split_lines(r.body), start=1):
            obj = parse_object(line)
            if obj is None:
                continue
            out.append(dict(file_id=r.file_id, line_no=no, event_time=_time_field(obj, "createdAt", run),
                            source="guardduty", severity=_else(obj, "severity", "5.0"),
                            event_type=_else(obj, "type", "Unknown"),
                            description=_else(obj, "description", "No description"),
                            resource_arn=_else(obj, "arn", "unknown"), account_id=_else(obj, "accountId", "unknown"),
                            region=_else(obj, "region", "unknown"), raw_json=line))
    return out


AUDIT_CRITICAL = {"PutBucketAcl", "AuthorizeSecurityGroupIngress", "AssumeRole", "CreateAccessKey"}
AUDIT_HIGH = {"PutUserPolicy", "AttachUserPolicy", "CreateUser"}


def audit_rows(files, run_time_of, fresh_from=None, kind="CloudTrail"):
    out = []
    for r in files.itertuples():
        if not r.path.endswith(".json.gz"):
            continue
        m = PATH.match(r.path)
        if kind and (not m or m.group(2) != kind):
            continue
        run = run_time_of(r)
        if fresh_from is not None and _utc(r.modified_at) < fresh_from(r):
            continue
        doc = parse_object(r.body)
        if doc is None or not isinstance(doc.get("Records"), list):
            continue
        for no, rec in enumerate(doc["Records"]):
            if not isinstance(rec, dict):
                continue
            et = _else(rec, "eventName", "Unknown")
            res = rec.get("resources")
            arn = None
            if isinstance(res, list) and res and isinstance(res[0], dict):
                arn = res[0].get("ARN")
            out.append(dict(file_id=r.file_id, line_no=no, event_time=_time_field(rec, "eventTime", run),
                            source="cloudtrail",
                            severity="critical" if et in AUDIT_CRITICAL else "high" if et in AUDIT_HIGH else "low",
                            event_type=et, description=_else(rec, "eventSource", "unknown") + ": " + et,
                            resource_arn="unknown" if arn is None else _text(arn),
                            account_id=_else(rec, "recipientAccountId", "unknown"),
                            region=_else(rec, "awsRegion", "unknown"), raw_json=json.dumps(rec)))
    return out


def is_blank(line):
    return re.sub(r"[ \t\r\n]", "", line) == ""


def file_report(finding_files, trail_files):
    out = []
    for r in finding_files.itertuples():
        if not r.path.endswith(".jsonl.gz"):
            continue
        lines = split_lines(r.body)
        n = sum(1 for l in lines if parse_object(l) is not None)
        non_blank = sum(1 for l in lines if not is_blank(l))
        out.append(("guardduty", r.file_id, r.path, n, not (non_blank > 0 and n == 0)))
    for r in trail_files.itertuples():
        if not r.path.endswith(".json.gz"):
            continue
        doc = parse_object(r.body)
        recs = doc.get("Records") if doc is not None else None
        n = sum(1 for x in recs if isinstance(x, dict)) if isinstance(recs, list) else 0
        out.append(("cloudtrail", r.file_id, r.path, n, doc is not None))
    return out


def quarantine(finding_files, trail_files):
    out = []
    for r in finding_files.itertuples():
        if not r.path.endswith(".jsonl.gz"):
            continue
        for no, line in enumerate(split_lines(r.body), start=1):
            if is_blank(line):
                continue
            ok, v = parse_json(line)
            if ok and isinstance(v, dict):
                continue
            out.append(("guardduty", r.file_id, no, "not_object" if ok else "malformed", line))
    for r in trail_files.itertuples():
        if not r.path.endswith(".json.gz"):
            continue
        ok, v = parse_json(r.body)
        if not ok:
            out.append(("cloudtrail", r.file_id, None, "malformed", r.body))
        elif not isinstance(v, dict):
            out.append(("cloudtrail", r.file_id, None, "not_object", r.body))
        elif not isinstance(v.get("Records"), list):
            out.append(("cloudtrail", r.file_id, None, "no_records", r.body))
    return out


# ---------------------------------------------------------------- policy

def resources(doc, rtype):
    res = doc.get("resource")
    if not isinstance(res, dict):
        return []
    t = res.get(rtype)
    if isinstance(t, dict):
        return list(t.values())
    if isinstance(t, list):
        return list(t)
    return []


def _members(v):
    if isinstance(v, list):
        return v
    if isinstance(v, dict):
        return list(v.values())
    return []


def _get(obj, *keys):
    for k in keys:
        if not isinstance(obj, dict) or k not in obj:
            return MISSING
        obj = obj[k]
    return obj


def _has_str(arr, value):
    return isinstance(arr, list) and any(isinstance(x, str) and x == value for x in arr)


def _version_below(v):
    if isinstance(v, bool):
        return False
    if isinstance(v, (int, float)):
        v = repr(v)
    if not isinstance(v, str) or not re.fullmatch(r"[0-9]+(\.[0-9]+)*", v):
        return False
    parts = [int(p) for p in v.split(".")]
    return (parts[0], parts[1] if len(parts) > 1 else 0) < (1, 25)


RULE_CHECKS = {
    "s3_access_block": ("aws_s3_bucket", lambda b: isinstance(b, dict) and "public_access_block" in b
                        and b["public_access_block"] is None),
    "s3_public_acls": ("aws_s3_bucket", lambda b: _get(b, "public_access_block", "block_public_acls") is MISSING
                       or _get(b, "public_access_block", "block_public_acls") is False),
    "open_ingress": ("aws_security_group", lambda b: any(
        isinstance(m, dict) and _has_str(m.get("cidr_blocks"), "0.0.0.0/0")
        for m in _members(b.get("ingress") if isinstance(b, dict) else None))),
    "iam_wildcard": ("aws_iam_role_policy", lambda b: any(
        isinstance(s, dict) and s.get("effect") == "Allow" and _has_str(s.get("action"), "*")
        for s in _members(b.get("statement") if isinstance(b, dict) else None))),
    "kms_rotation": ("aws_kms_key", lambda b: _get(b, "enable_key_rotation") is False),
    "kms_key_policy": ("aws_kms_key", lambda b: _get(b, "policy") is MISSING or _get(b, "policy") is False),
    "eks_public_access": ("aws_eks_cluster", lambda b: _has_str(
        _get(b, "resources_vpc_config", "public_access_cidrs"), "0.0.0.0/0")),
    "eks_version": ("aws_eks_cluster", lambda b: _version_below(_get(b, "version"))),
}
MESSAGES = {
    "s3_access_block": "S3 bucket must have public_access_block enabled",
    "s3_public_acls": "S3 must block public ACLs",
    "open_ingress": "EC2 security group cannot allow 0.0.0.0/0 ingress",
    "iam_wildcard": "IAM policy cannot use wildcard actions (*)",
    "kms_rotation": "KMS key must have rotation enabled",
    "kms_key_policy": "KMS key must have policy defined",
    "eks_public_access": "EKS cluster cannot allow public access from 0.0.0.0/0",
    "eks_version": "EKS cluster must use version 1.25 or higher",
}


def doc_violations(doc_text):
    doc = parse_object(doc_text)
    if doc is None:
        return {("invalid_document", "Document is not valid JSON")}
    found = set()
    lines = doc.get("lines")
    lines = [l.lower() for l in lines if isinstance(l, str)] if isinstance(lines, list) else []
    for k in ["destroy", "delete", "remove", "terminate"]:
        if any(k in l for l in lines):
            found.add(("destructive_keywords", "Destructive action forbidden: " + k))
    for rid, (rtype, check) in RULE_CHECKS.items():
        if any(check(b) for b in resources(doc, rtype)):
            found.add((rid, MESSAGES[rid]))
    return found


def explode_resources(doc_text):
    doc = parse_object(doc_text)
    if doc is None or not isinstance(doc.get("resource"), dict):
        return []
    out = []
    for rtype, tv in doc["resource"].items():
        if isinstance(tv, dict):
            out += [(rtype, name, canonical(json.dumps(b))) for name, b in tv.items()]
        elif isinstance(tv, list):
            out += [(rtype, str(i), canonical(json.dumps(b))) for i, b in enumerate(tv)]
    return out
