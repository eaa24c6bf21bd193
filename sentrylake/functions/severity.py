"""Severity classification and scoring."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Audit event names that the ingest labels 'critical' and 'high' (exact, case-sensitive).
CRITICAL_AUDIT_EVENTS = ["PutBucketAcl", "AuthorizeSecurityGroupIngress", "AssumeRole", "CreateAccessKey"]
HIGH_AUDIT_EVENTS = ["PutUserPolicy", "AttachUserPolicy", "CreateUser"]

# Severity labels and the model's 0..1 score for each.
SEVERITY_LABEL_SCORES = {"low": 0.25, "medium": 0.5, "high": 0.75, "critical": 1.0}

PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def classify_audit_severity(event_name: Column) -> Column:
    return (F.when(event_name.isin(CRITICAL_AUDIT_EVENTS), F.lit("critical"))
            .when(event_name.isin(HIGH_AUDIT_EVENTS), F.lit("high"))
            .otherwise(F.lit("low")))


def severity_score(severity: Column) -> Column:
    """Label score for low/medium/high/critical (any case), else a plain number / 10, else null."""
    s = F.lower(severity)
    expr = None
    for label, score in SEVERITY_LABEL_SCORES.items():
        expr = (F.when(s == label, F.lit(score)) if expr is None
                else expr.when(s == label, F.lit(score)))
    return expr.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double") / 10.0)
