"""Tables around the two outside calls: ticket payloads and generated remediation.

The calls themselves (issue tracker, code generator) are not made here; jobs
write request/payload tables to an outbox and read returned responses back as
a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import float_text, none_text, strip_space, utc_timestamp_text
from .policy import GRADE_ORDER, policy_gate
from .ordering import global_row_number, incident_order

# Fixed fields of every ticket payload.
TICKET_PROJECT_KEY = "SEC"
TICKET_ISSUE_TYPE_ID = "10001"
TICKET_PRIORITY = "Highest"
TICKET_LABELS = ["security", "critical", "auto-generated"]

REMEDIATION_INSTRUCTION = (
    "Propose a fix for this security incident. First describe it in a few sentences, then leave "
    "one line blank, then give the infrastructure code.\n\nIncident:\n")

# Documented standard fix per service, in the order services are matched.
REMEDIATION_PATTERNS = [
    ("iam", "Overprivileged role", "Least-privilege policy attachment"),
    ("s3", "Public bucket", "public_access_block configuration"),
    ("ec2", "Open security group", "CIDR restriction + port filtering"),
    ("eks", "Public cluster endpoint", "Private endpoint + authorized networks"),
]


def ticket_payloads(triaged: DataFrame) -> DataFrame:
    risk = float_text(F.col("risk_score"))
    description = F.concat_ws(
        "\n",
        F.concat(F.lit("Risk Score: "), risk),
        F.concat(F.lit("Severity: "), none_text(F.col("severity"))),
        F.concat(F.lit("Type: "), none_text(F.col("event_type"))),
        F.concat(F.lit("Resource: "), none_text(F.col("resource_arn"))),
        F.concat(F.lit("Description: "), none_text(F.col("description"))),
        F.concat(F.lit("Timestamp: "), none_text(utc_timestamp_text(F.col("event_time")))))
    return triaged.select(
        F.col("id").alias("incident_id"),
        F.struct(F.lit(TICKET_PROJECT_KEY).alias("key")).alias("project"),
        F.concat(F.lit("CRITICAL SECURITY INCIDENT: "), none_text(F.col("event_type")),
                 F.lit(" (Risk "), risk, F.lit(")")).alias("summary"),
        description.alias("description"),
        F.struct(F.lit(TICKET_ISSUE_TYPE_ID).alias("id")).alias("issuetype"),
        F.struct(F.lit(TICKET_PRIORITY).alias("name")).alias("priority"),
        F.array(*[F.lit(x) for x in TICKET_LABELS]).alias("labels"))


def incident_json(df: DataFrame):
    body = F.struct(
        F.col("id"), utc_timestamp_text(F.col("event_time")).alias("timestamp"),
        F.col("source"), F.col("severity"), F.col("event_type"), F.col("description"),
        F.col("resource_arn"), F.col("risk_score"), F.col("anomaly_score"), F.col("raw_json"))
    return F.to_json(body, {"ignoreNullFields": "false"})


def remediation_requests(triaged: DataFrame, instruction: str = REMEDIATION_INSTRUCTION) -> DataFrame:
    return triaged.select(F.col("id").alias("incident_id"),
                          F.concat(F.lit(instruction), incident_json(triaged)).alias("request"))


def split_response(response):
    """(description, code): split at the first blank line (LF LF) after stripping."""
    stripped = strip_space(response)
    pos = F.locate("\n\n", stripped)
    desc = F.when(pos > 0, strip_space(F.substring(stripped, F.lit(1), pos - 1))).otherwise(stripped)
    rest = strip_space(F.substring(stripped, pos + 2, F.lit(2147483647)))
    code = F.when(response.isNull(), F.lit(None).cast("string")).when(pos > 0, rest).otherwise(F.lit(""))
    return desc, code


def split_remediation_responses(responses: DataFrame) -> DataFrame:
    desc, code = split_response(F.col("response"))
    return responses.select("response_id", "incident_id", desc.alias("description"), code.alias("code"))


def latest_responses(responses: DataFrame) -> DataFrame:
    """Per incident: response count, non-null count and latest non-null response.

    Latest means latest received_at, ties to the larger response_id; chosen by
    a ``max_by`` aggregate, combined map-side.
    """
    order = F.struct(F.col("received_at"), F.col("response_id"))
    return (responses.groupBy("incident_id")
                     .agg(F.count(F.lit(1)).alias("n_responses"),
                          F.count("response").alias("n_non_null"),
                          F.max_by(F.when(F.col("response").isNotNull(), F.col("response")),
                                   F.when(F.col("response").isNotNull(), order)).alias("latest")))


def render_block(incident_id, description, code):
    lines = F.transform(F.split(description, "\n"), lambda l: F.concat(F.lit("# "), l, F.lit("\n")))
    return F.concat(F.lit("# Description for Incident ID "), incident_id.cast("string"), F.lit(":\n"),
                    F.array_join(lines, ""), F.lit("\n"), code, F.lit("\n"))


def remediation_bundle(triaged: DataFrame, responses: DataFrame) -> DataFrame:
    """(incident_id, rank, block) for triaged incidents with a non-null response."""
    latest = latest_responses(responses.where(F.col("response").isNotNull())).select(
        F.col("incident_id").alias("id"), "latest")
    desc, code = split_response(F.col("latest"))
    joined = (triaged.join(latest, "id", "inner")
                     .select("id", "risk_score", "event_time",
                             render_block(F.col("id"), desc, code).alias("block")))
    ranked = global_row_number(joined, incident_order(), "rank")
    return ranked.select(F.col("id").alias("incident_id"), "rank", "block")


def remediation_coverage(triaged: DataFrame, responses: DataFrame) -> DataFrame:
    stats = latest_responses(responses).withColumnRenamed("incident_id", "id")
    _, code = split_response(F.col("latest"))
    joined = triaged.select("id").join(stats, "id", "left")
    n = F.coalesce(F.col("n_responses"), F.lit(0)).cast("long")
    status = (F.when(n == 0, F.lit("missing"))
               .when(F.col("n_non_null") == 0, F.lit("failed"))
               .when(code == "", F.lit("no_code"))
               .otherwise(F.lit("ready")))
    return joined.select(F.col("id").alias("incident_id"), n.alias("n_responses"), status.alias("status"))


def remediation_release(responses: DataFrame, commits: DataFrame, docs: DataFrame) -> DataFrame:
    """Per incident, whether its latest fix may be deployed: all documents it was committed in must pass.

    A document that fails the policy gate, or that is missing, blocks the fix;
    a fix without documents is 'uncommitted'.
    """
    latest = (responses.where(F.col("response").isNotNull()).groupBy("incident_id")
              .agg(F.max(F.struct("received_at", "response_id"))["response_id"].alias("response_id")))
    links = commits.where(F.col("doc_id").isNotNull()).select("response_id", "doc_id").distinct()
    gate = policy_gate(docs.join(links, "doc_id", "left_semi"))
    level = F.array_position(F.array(*[F.lit(grade) for grade in GRADE_ORDER]), F.col("grade"))
    judged = (links.join(gate, "doc_id", "left").groupBy("response_id")
              .agg(F.count(F.lit(1)).alias("n_docs"),
                   F.count_if(F.coalesce(F.col("verdict"), F.lit("fail")) == "fail").alias("n_failed"),
                   F.min_by("grade", level).alias("grade")))
    count = {name: F.coalesce(F.col(name), F.lit(0).cast("bigint")) for name in ("n_docs", "n_failed")}
    return (latest.join(judged, "response_id", "left").withColumns(count)
            .select("incident_id", "response_id", "n_docs", "n_failed", "grade",
                    F.when(F.col("n_docs") == 0, "uncommitted").when(F.col("n_failed") > 0, "blocked")
                    .otherwise("released").alias("status")))


def remediation_patterns(triaged: DataFrame) -> DataFrame:
    arn = F.lower("resource_arn")
    service = issue = fix = None
    for name, iss, fx in REMEDIATION_PATTERNS:
        cond = arn.contains(name)
        service = F.when(cond, F.lit(name)) if service is None else service.when(cond, F.lit(name))
        issue = F.when(cond, F.lit(iss)) if issue is None else issue.when(cond, F.lit(iss))
        fix = F.when(cond, F.lit(fx)) if fix is None else fix.when(cond, F.lit(fx))
    return triaged.select(F.col("id").alias("incident_id"), service.alias("service"),
                          issue.alias("issue"), fix.alias("fix"))
