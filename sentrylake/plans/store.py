"""Event-store maintenance jobs: retention, typed rewrite, de-duplication, reach."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeparse import parse_event_time
from ..operators import graph, store as st
from ..operators.batch import to_utc_datetime
from .common import MONTH_END, start
from ..sources.graph_store import GraphStore
from ..sources.tables import read_event_store, read_table
from .outputs import output_dir
from ..session import materialize


def _rewritten(spark: SparkSession, kept: DataFrame, name: str) -> DataFrame:
    path = output_dir(spark, name)
    kept.write.parquet(path)
    return spark.read.schema(kept.schema).parquet(path)


def apply_retention(spark: SparkSession, data_dir: str, as_of: str = MONTH_END) -> DataFrame:
    """Rewrite the store without events older than its period before the run time."""
    start(spark)
    kept = st.apply_retention(read_event_store(spark, data_dir), as_of, st.RETENTION_DAYS["events"])
    return _rewritten(spark, kept, "event-store-retained")


def retention_sweep(spark: SparkSession, data_dir: str, as_of: str = MONTH_END) -> DataFrame:
    """Rewrite every dataset without its expired items and count what stayed and what went.

    The graph is built from the store as it was before the sweep.  Tickets are permanent.
    """
    start(spark)
    now = to_utc_datetime(as_of)
    periods = {"trail_files": ("raw_logs", "modified_at"), "finding_files": ("raw_logs", "modified_at"),
               "event_store": ("events", parse_event_time(F.col("event_time"))),
               "remediation_responses": ("remediation", "received_at")}
    swept = []
    for name, (kind, time) in periods.items():
        table, days = read_table(spark, data_dir, name), st.RETENTION_DAYS[kind]
        swept.append((name, days, table, st.retain(table, time, now, days)))
    days = st.RETENTION_DAYS["graph"]
    stored = GraphStore(spark, output_dir(spark, "graph"))
    critical = materialize(graph.graph_events(read_event_store(spark, data_dir)))
    stored.upsert(graph.graph_vertices(critical), graph.graph_edges(critical))
    vertices, edges = graph.expire_graph(stored.vertices(), stored.edges(), now - dt.timedelta(days=days))
    swept += [("graph_vertices", days, stored.vertices(), vertices), ("graph_edges", days, stored.edges(), edges)]
    rows = []
    for name, days, before, kept in swept:
        n_kept = _rewritten(spark, kept, f"{name}-retained").count()
        cutoff = (now - dt.timedelta(days=days)).replace(tzinfo=dt.timezone.utc)
        rows.append((name, cutoff, n_kept, before.count() - n_kept))
    return spark.createDataFrame(rows, "dataset string, cutoff timestamp, n_kept bigint, n_expired bigint")


def typed_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed store partitioned by event_date; unreadable times go to a quarantine table."""
    start(spark)
    typed, quarantine = st.typed_event_store(read_event_store(spark, data_dir))
    root = output_dir(spark, "event-store-typed")
    # Rebalancing gives each date few, evenly sized files, however many tasks read the store.
    typed.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(f"{root}/events")
    quarantine.write.parquet(f"{root}/quarantine")
    return typed


def dedup_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    start(spark)
    return _rewritten(spark, st.dedup_event_store(read_event_store(spark, data_dir)), "event-store-dedup")


def approx_account_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    start(spark)
    return st.approx_account_reach(read_event_store(spark, data_dir))
