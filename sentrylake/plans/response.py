"""Response jobs: triage once, then ticket payloads and remediation tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import incidents, response, risk
from ..operators.batch import select_batch, to_utc_datetime
from ..sources.tables import read_event_store, read_table
from .detection import critical_incidents, incidents_standin_frame, run_critical_incidents
from .common import DEFAULT_MIN_RISK, MONTH_END, MONTH_HOURS, start, store_and_as_of
from .outputs import (latest_incident_list, output_dir, read_incident_list, write_incident_list, write_ordered_text,
                      write_outbox)
from ..session import materialize


def triage_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the day's stand-in incident list, read it back, triage it once."""
    _, as_of = store_and_as_of(spark, data_dir)
    found = incidents_standin_frame(spark, data_dir)
    path = write_incident_list(spark, found, as_of, output_dir(spark, f"incidents-standin"))
    day_list = read_incident_list(spark, path)
    return in_order(day_list)


def in_order(day_list: DataFrame) -> DataFrame:
    """Triage a list once; a stored table does not keep its order, so readers sort it again."""
    return materialize(incidents.triage_incidents(day_list)).orderBy(*incidents.incident_order())


def triage_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return triage_frame(spark, data_dir)


def ticket_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    tickets = materialize(response.ticket_payloads(triage_frame(spark, data_dir)))
    write_outbox(tickets, output_dir(spark, "ticket-outbox"))
    return tickets


def remediation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = materialize(response.remediation_requests(triage_frame(spark, data_dir)))
    write_outbox(requests, output_dir(spark, "remediation-outbox"))
    return requests


def split_remediation_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    start(spark)
    return response.split_remediation_responses(read_table(spark, data_dir, "remediation_responses"))


def remediation_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    triaged = triage_frame(spark, data_dir)
    responses = read_table(spark, data_dir, "remediation_responses")
    blocks = materialize(response.remediation_bundle(triaged, responses))
    write_ordered_text(blocks, "block", "rank", output_dir(spark, "remediation-bundle"))
    return blocks


def remediation_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return response.remediation_patterns(triage_frame(spark, data_dir))


def remediation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    triaged = triage_frame(spark, data_dir)
    return response.remediation_coverage(triaged, read_table(spark, data_dir, "remediation_responses"))


def respond(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """The daily response run: triage the forest-scored list, write both outboxes and the bundle."""
    triaged = in_order(critical_incidents(spark, data_dir))
    responses = read_table(spark, data_dir, "remediation_responses")
    return {
        "tickets": write_outbox(response.ticket_payloads(triaged), output_dir(spark, "ticket-outbox")),
        "requests": write_outbox(response.remediation_requests(triaged), output_dir(spark, "remediation-outbox")),
        "bundle": write_ordered_text(response.remediation_bundle(triaged, responses), "block", "rank",
                                     output_dir(spark, "remediation-bundle")),
    }


def incident_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each triaged incident, stored events of its account or resource within an hour of it."""
    triaged = triage_frame(spark, data_dir)
    batch = select_batch(read_event_store(spark, data_dir), None, None)
    accounts = batch.select("id", "account_id")
    with_account = incidents.attach_stored_text(triaged.select("id", "event_time", "resource_arn"), accounts, ("account_id",))
    near = incidents.incident_timeline(materialize(with_account, "triaged"), batch)
    return near.select("incident_id", "event_id", "event_time", "relation",
                       (F.col("offset_us") / 1e6).alias("offset_sec"), "source", "event_type", "severity")


def incident_timeline_window(spark: SparkSession, data_dir: str, as_of: str = MONTH_END,
                             lookback_hours: float = MONTH_HOURS, window_minutes: int = 60) -> DataFrame:
    """Stored events near each incident of one triage run; they may lie outside the run's lookback."""
    start(spark)
    store = read_event_store(spark, data_dir)
    scored = risk.score_events_standin(select_batch(store, as_of, lookback_hours)).where(
        F.col("risk_score") >= DEFAULT_MIN_RISK)
    found = incidents.attach_stored_text(scored.drop("account_id"), store, ("account_id",))
    triaged = materialize(incidents.triage_incidents(found, ("id", "event_time", "resource_arn", "risk_score", "account_id")),
                          "triaged")
    return (incidents.incident_timeline(triaged, select_batch(store, None, None), window_minutes * 60)
            .select("incident_id", "event_id", "relation", "offset_us"))


def respond_to_incidents(spark: SparkSession, data_dir: str, as_of: str = MONTH_END,
                         lookback_hours: float = MONTH_HOURS, min_risk: float = DEFAULT_MIN_RISK) -> DataFrame:
    """Detect incidents, store the list, and turn that stored list into tickets and remediation requests."""
    start(spark)
    lists = output_dir(spark, "incidents")
    run_critical_incidents(spark, read_event_store(spark, data_dir), lists, as_of, lookback_hours, min_risk)
    day = to_utc_datetime(as_of).date().isoformat()
    triaged = materialize(incidents.triage_incidents(latest_incident_list(spark, lists, day)), "triaged")
    tickets, requests = response.ticket_payloads(triaged), response.remediation_requests(triaged)
    write_outbox(tickets, output_dir(spark, "ticket-outbox"))
    write_outbox(requests, output_dir(spark, "remediation-outbox"))
    return (triaged.select(F.col("id").alias("incident_id"), "resource_arn", "event_type", "severity", "risk_score")
            .join(tickets.select("incident_id", "summary", "description"), "incident_id")
            .join(requests, "incident_id"))


def remediation_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which generated fixes may be deployed; the released ones are written with their code."""
    start(spark)
    responses = read_table(spark, data_dir, "remediation_responses")
    judged = materialize(response.remediation_release(
        responses, read_table(spark, data_dir, "remediation_commits"), read_table(spark, data_dir, "config_docs")))
    released = judged.where(F.col("status") == "released").select("response_id")
    (response.split_remediation_responses(responses).join(released, "response_id", "left_semi")
     .write.parquet(output_dir(spark, "released-fixes")))
    return judged
