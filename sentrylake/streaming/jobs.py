"""Streaming jobs.  Each ``run_*`` function starts a query and returns it."""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..operators import graph as g
from ..operators import ingest as ing
from ..operators import incidents as inc
from ..operators import policy as pol
from ..operators import risk
from ..operators.batch import lookback_batch
from ..sources.dated_store import DatedStore
from ..sources.event_store import EventStore, append_new, identity_key, not_stored
from ..sources.graph_store import GraphStore
from ..sources.key_table import KEY_COLUMN
from ..sources.parts import committed_parts, latest_part, new_part
from ..session import materialize

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _trigger(writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    return _trigger(stream.writeStream.foreachBatch(handler), checkpoint, available_now, processing_time)


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Queries started inside keep their state in RocksDB, so it may outgrow the executors' memory."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def finding_events(files: DataFrame) -> DataFrame:
    """Event rows of finding objects as they land."""
    return ing.ingest_findings(files, as_of=F.current_timestamp())


def audit_events(files: DataFrame) -> DataFrame:
    """Event rows of audit objects as they land, whatever their age."""
    return ing.ingest_audit_events(files, as_of=F.current_timestamp(), freshness=False)


def run_ingest(events: DataFrame, store: EventStore, checkpoint: str,
               available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append streamed events that are not stored yet.

    The query's state holds the identity key of every event seen, so a batch
    looks up its own keys and reads nothing of the store.  The state is seeded
    by a second source, the store's key table: the first batch of a run brings
    the keys that were stored since the last one.  Within that batch a key and
    an event may meet in any order, so its events are also compared with the key
    table.  A restarted query may first repeat a planned batch, hence two such
    batches; this is also why a repeated batch appends nothing twice.

    One running query may append to a store at a time, as it gives out the ids;
    union the feeds to ingest several.
    """
    spark = store.spark
    stored = store.keys()
    seeds = spark.readStream.schema(stored.schema).parquet(store.key_table.location)
    keyed = events.withColumn(KEY_COLUMN, identity_key(events))
    unseen = seeds.unionByName(keyed, allowMissingColumns=True).dropDuplicates([KEY_COLUMN])
    compared = iter((True, True))

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where(F.col("source").isNotNull())
        if next(compared, False):
            fresh = not_stored(materialize(fresh, "first-events"), stored)
        append_new(store, fresh, f"batch-{batch_id:09d}")
        store.severity_counts()

    with _state_on_disk(spark):
        return _start(unseen, handle, checkpoint, available_now, processing_time)


def run_ingest_findings(files: DataFrame, store: EventStore, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Normalise finding objects as they land and append events not yet stored."""
    return run_ingest(finding_events(files), store, checkpoint, available_now, processing_time)


def run_ingest_audit(files: DataFrame, store: EventStore, checkpoint: str,
                     available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Unnest audit objects as they land (no freshness filter) and append new events."""
    return run_ingest(audit_events(files), store, checkpoint, available_now, processing_time)


def run_file_report(reports: DataFrame, report_path: str, checkpoint: str,
                    available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Store what became of every landed object, as (kind, file_id, path, n_rows, readable) rows."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(new_part(report_path, f"batch-{batch_id:09d}"))
    return _start(reports, handle, checkpoint, available_now, processing_time)


def file_report(spark: SparkSession, report_path: str) -> DataFrame:
    """One row per landed object so far; a repeated batch counts once."""
    parts = committed_parts(spark, report_path)
    if not parts:
        return spark.createDataFrame([], schemas.FILE_REPORT)
    return spark.read.schema(schemas.FILE_REPORT).parquet(*parts).dropDuplicates(["kind", "file_id"])


def run_severity_counts(events: DataFrame, counts_path: str, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Running (source, severity) counts in Spark's checkpointed aggregation state.

    Each batch writes the complete current counts as a new version of the
    counts table; readers take the newest committed version
    (``latest_counts``), and a replayed batch writes the same counts again.
    """
    agg = events.groupBy("source", "severity").agg(F.count(F.lit(1)).alias("n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(new_part(counts_path, f"batch-{batch_id:09d}"))

    return _trigger(agg.writeStream.outputMode("complete").foreachBatch(handle), checkpoint, available_now,
                    processing_time)


def run_graph_load(events: DataFrame, graph: GraphStore, checkpoint: str,
                   available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Upsert vertices and edges of critical events as they are appended."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        ev = materialize(g.graph_events(batch))
        graph.upsert(g.graph_vertices(ev), g.graph_edges(ev))
    return _start(events, handle, checkpoint, available_now, processing_time)


def run_policy_scan(docs: DataFrame, violations_path: str, checkpoint: str,
                    available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append each batch's violations not yet stored as a new part.

    A replayed batch finds its violations stored and adds nothing.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        found = pol.policy_scan(batch)
        parts = committed_parts(batch.sparkSession, violations_path)
        if parts:
            stored = batch.sparkSession.read.parquet(*parts).select("doc_id", "rule_id", "msg")
            found = found.join(stored, ["doc_id", "rule_id", "msg"], "left_anti")
        found = materialize(found, "violations")
        if found.limit(1).count():
            found.write.parquet(new_part(violations_path, f"batch-{batch_id:09d}"))
    return _start(docs, handle, checkpoint, available_now, processing_time)


def run_incidents(events: DataFrame, store: DatedStore, incidents_path: str, checkpoint: str,
                  lookback_hours: float = 1.0, min_risk: float = 60.0,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """After each batch of appended events, rescore the trailing window and store a new incident list.

    Batches are kept by day, and only the days that the window touches are read.
    Scores are relative to the window, so it is rescored as a whole.  The newest
    event of all ends it: a batch of late events neither moves the window nor,
    if all of them are older, gives a new list.  The newest committed list is current.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch, "stored-events")
        store.append(batch)
        newest = store.newest_time()
        if newest is None or not lookback_batch(batch, newest, lookback_hours).limit(1).count():
            return
        first_day = (newest - dt.timedelta(hours=lookback_hours)).date()
        window = lookback_batch(store.since(first_day), newest, lookback_hours)
        scored = risk.score_events(window).where(F.col("risk_score") >= float(min_risk))
        found = inc.incidents_from_scores(inc.attach_stored_text(scored, window), min_risk)
        found.write.parquet(new_part(incidents_path, f"batch-{batch_id:09d}"))
    return _start(events, handle, checkpoint, available_now, processing_time)


def latest_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The current (source, severity, n) table written by ``run_severity_counts``."""
    path = latest_part(spark, counts_path)
    if path is None:
        return spark.createDataFrame([], "source string, severity string, n bigint")
    return spark.read.schema("source string, severity string, n bigint").parquet(path)
