"""Maintenance and summaries of the event store."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.jsontext import event_identity
from ..functions.timeparse import parse_event_time
from ..schemas import EVENT_STORE_COLUMNS
from ..session import materialize
from .batch import as_timestamp, to_utc_datetime


def count_by_source_severity(events: DataFrame) -> DataFrame:
    """Rows per (source, raw severity text); every stored row counts."""
    return events.groupBy("source", "severity").agg(F.count(F.lit(1)).alias("n"))


def latest_event_time(store: DataFrame):
    """Newest readable event time in the store (a single value)."""
    return store.agg(F.max(parse_event_time(F.col("event_time")))).first()[0]


# Documented retention in days per table; None keeps rows forever.
RETENTION_DAYS = {"raw_logs": 90, "events": 30, "graph": 7, "remediation": 30, "tickets": None}


def retain(table: DataFrame, time_col, as_of, days: int | None) -> DataFrame:
    """Rows whose time is at or after ``as_of - days``; null times and ``days=None`` keep rows."""
    if days is None:
        return table
    cutoff = to_utc_datetime(as_of) - _dt.timedelta(days=days)
    ts = F.col(time_col) if isinstance(time_col, str) else time_col
    return table.where(ts.isNull() | (ts >= as_timestamp(cutoff)))


def apply_retention(store: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Keep rows at or after ``as_of - days``; unreadable or future times are kept."""
    return retain(store, parse_event_time(F.col("event_time")), as_of, days)


def typed_event_store(store: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows with event_date, quarantined rows whose time cannot be read)."""
    with_ts = store.withColumn("_ts", parse_event_time(F.col("event_time")))
    typed = (with_ts.where(F.col("_ts").isNotNull())
                    .withColumn("event_time", F.col("_ts"))
                    .withColumn("event_date", F.to_date("_ts"))
                    .select(*EVENT_STORE_COLUMNS, "event_date"))
    quarantine = with_ts.where(F.col("_ts").isNull()).select(*EVENT_STORE_COLUMNS)
    return typed, quarantine


def duplicate_ids(store: DataFrame) -> DataFrame:
    """Ids of re-stored copies: every id of an event except its smallest.

    Each record is hashed once into narrow (id, key) pairs; only those are
    shuffled: a per-key (min id, count) aggregate, combined map-side, then
    the pairs of keys seen more than once.
    """
    keyed = materialize(store.select("id", event_identity(F.col("source"), F.col("raw_json")).alias("_key")),
                        "event-keys")
    firsts = (keyed.groupBy("_key").agg(F.min("id").alias("_keep"), F.count(F.lit(1)).alias("_n"))
                   .where(F.col("_n") > 1).select("_key", "_keep"))
    return (keyed.join(firsts, "_key").where(F.col("id") != F.col("_keep")).select("id"))


def dedup_event_store(store: DataFrame) -> DataFrame:
    """One row per (source, JSON value of raw_json): the one with the smallest id.

    The wide stored rows never move: the ids to drop are found from narrow
    (key, id) pairs, and the store is filtered with an anti-join on id.  The
    drop set is stored first, so Spark knows its size when it chooses the join.
    """
    drop = materialize(duplicate_ids(store), "duplicate-ids")
    return store.join(drop, "id", "left_anti")


def approx_account_reach(store: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Per account: exact row count and a HyperLogLog sketch estimate of distinct resources."""
    return (store.groupBy("account_id")
                 .agg(F.count(F.lit(1)).alias("n_events"),
                      F.hll_sketch_estimate(F.hll_sketch_agg("resource_arn", log_buckets)).alias("approx_resources")))
