"""Ingest jobs over the landed finding and audit objects."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest as ing
from ..operators.store import count_by_source_severity
from ..sources.event_store import EventStore, append_new, new_events
from ..sources.landed import AUDIT_KIND, AUDIT_SUFFIX, FINDINGS_KIND, FINDINGS_SUFFIX, select_files
from ..sources.parts import new_part
from ..sources.tables import read_table, table_path
from .common import start
from .outputs import output_dir
from ..session import materialize

INGEST_ORDER = ["source", "file_id", "item_no"]


def landed_as_of(spark: SparkSession, data_dir: str):
    """Run time of a whole-table merge: a day after the oldest object landed.

    Every landed object is then within the 24-hour freshness window.
    """
    files = read_table(spark, data_dir, "finding_files").select("modified_at").unionByName(
        read_table(spark, data_dir, "trail_files").select("modified_at"))
    return files.agg(F.min("modified_at") + F.expr("interval 24 hours")).first()[0]


@dataclass
class Ingested:
    """What one ingest run read and stored."""
    rows: DataFrame            # every event row of the objects, repeats included
    unreadable: DataFrame      # (kind, file_id, path) of objects that gave nothing because they could not be read
    n_rows: int
    n_appended: int


def _stored_rows(store: EventStore, rows: DataFrame, report: DataFrame, order: list[str]) -> Ingested:
    rows = materialize(rows, "ingested")
    fresh = append_new(store, new_events(rows, store.keys(), order))
    unreadable = materialize(report.where(~F.col("readable")).select("kind", "file_id", "path"), "unreadable")
    unreadable.write.parquet(new_part(f"{store.root}/unreadable"))
    return Ingested(rows, unreadable, rows.count(), fresh.count())


def run_ingest_findings(store: EventStore, files: DataFrame, account=None, region=None, day=None,
                        as_of=None) -> Ingested:
    """Append the new events of one day's finding objects, and name the objects that cannot be read.

    Leaving account, region and day out takes every partition, each as its own
    daily run.  A rerun appends nothing.
    """
    rows = ing.ingest_findings(files, account, region, day, as_of, with_line_no=True)
    taken = select_files(files, FINDINGS_KIND, FINDINGS_SUFFIX, account, region, day)
    return _stored_rows(store, rows, ing.finding_file_report(taken), ["file_id", "line_no"])


def run_ingest_audit_events(store: EventStore, files: DataFrame, account=None, region=None, day=None,
                            as_of=None) -> Ingested:
    """The same for one day's fresh audit-log objects."""
    rows = ing.ingest_audit_events(files, account, region, day, as_of)
    taken = ing.fresh_files(select_files(files, AUDIT_KIND, AUDIT_SUFFIX, account, region, day), as_of, day)
    return _stored_rows(store, rows, ing.audit_file_report(taken), ["file_id"])


def ingest_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account, region and day of the finding objects into an event store; the rows they gave."""
    start(spark)
    store = EventStore(spark, output_dir(spark, "event-store-findings"))
    return run_ingest_findings(store, read_table(spark, data_dir, "finding_files")).rows.drop("line_no")


def ingest_audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account, region and day of the audit objects into an event store; the rows they gave."""
    start(spark)
    store = EventStore(spark, output_dir(spark, "event-store-audit"))
    return run_ingest_audit_events(store, read_table(spark, data_dir, "trail_files")).rows


def _candidates(findings: DataFrame, audits: DataFrame) -> DataFrame:
    f = findings.withColumnRenamed("line_no", "item_no")
    a = audits.withColumn("item_no", F.lit(None).cast("int"))
    return f.select(*a.columns).unionByName(a)


def daily_run(spark: SparkSession, store: EventStore, finding_files: DataFrame, trail_files: DataFrame,
              account=None, region=None, day=None, as_of=None) -> tuple[DataFrame, dict]:
    """Ingest both feeds, append the new events and count the store by source and severity."""
    findings = ing.ingest_findings(finding_files, account, region, day, as_of, with_line_no=True)
    audits = ing.ingest_audit_events(trail_files, account, region, day, as_of)
    fresh = append_new(store, new_events(_candidates(findings, audits), store.keys(), INGEST_ORDER))
    counts = {r["source"]: r["count"] for r in fresh.groupBy("source").count().collect()}
    return count_by_source_severity(store.read()), counts


def run_daily_ingest(spark: SparkSession, store: EventStore, finding_files: DataFrame, trail_files: DataFrame,
                     account: str, region: str, day, as_of) -> dict[str, int]:
    """The daily ingest for one account, region and day: append both feeds, print the summary.

    Returns the rows ingested per feed; a rerun appends nothing.
    """
    counts, appended = daily_run(spark, store, finding_files, trail_files, account, region, day, as_of)
    # The summary has one row per (source, severity): small by construction.
    for r in counts.orderBy("source", "severity").collect():
        print(f"{r['source']}\t{r['severity']}\t{r['n']}")
    return {"guardduty": appended.get("guardduty", 0), "cloudtrail": appended.get("cloudtrail", 0)}


def ingest_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds for every partition appended to a store seeded with event_store."""
    start(spark)
    store = EventStore(spark, output_dir(spark, "event-store-daily"), [table_path(data_dir, "event_store")])
    counts, _ = daily_run(spark, store, read_table(spark, data_dir, "finding_files"),
                          read_table(spark, data_dir, "trail_files"))
    return counts


def merge_frame(spark: SparkSession, store: EventStore, finding_files: DataFrame,
                trail_files: DataFrame, as_of) -> DataFrame:
    """New events of every landed object at one run time, appended with fresh ids."""
    findings = ing.ingest_findings(finding_files, as_of=as_of, with_line_no=True)
    audits = ing.ingest_audit_events(trail_files, as_of=as_of)
    fresh = append_new(store, new_events(_candidates(findings, audits), store.keys(), INGEST_ORDER))
    return fresh.select("id", *ing.INGEST_COLUMNS)


def merge_into_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    start(spark)
    store = EventStore(spark, output_dir(spark, "event-store-merge"), [table_path(data_dir, "event_store")])
    return merge_frame(spark, store, read_table(spark, data_dir, "finding_files"),
                       read_table(spark, data_dir, "trail_files"), landed_as_of(spark, data_dir))


def ingest_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    start(spark)
    return ing.ingest_file_report(read_table(spark, data_dir, "finding_files"),
                                  read_table(spark, data_dir, "trail_files"))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    start(spark)
    bad = materialize(ing.quarantine_bad_lines(read_table(spark, data_dir, "finding_files"),
                                   read_table(spark, data_dir, "trail_files")))
    bad.write.parquet(output_dir(spark, "quarantine"))
    return bad


def delivery_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery delay of landed records per feed and event day, with the count delivered over a day late."""
    start(spark)
    return ing.delivery_delay_report(read_table(spark, data_dir, "finding_files"),
                                     read_table(spark, data_dir, "trail_files"))


def current_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current state of every threat finding, whatever order its versions landed in."""
    start(spark)
    return ing.current_findings(read_table(spark, data_dir, "finding_files"))
