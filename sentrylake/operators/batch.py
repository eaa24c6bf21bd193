"""Selecting the lookback batch of stored events that detection scores."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timeparse import parse_event_time

# Offsets in the strict time form are at most 99:59, so a stored text that
# sorts before (cutoff - 5 days) can never parse to a time after the cutoff.
_TEXT_PREFILTER_SLACK = _dt.timedelta(days=5)


def as_timestamp(value) -> Column:
    """A literal UTC timestamp from a datetime or ISO text."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return F.lit(value.isoformat(sep=" ")).cast("timestamp")
    return F.lit(str(value)).cast("timestamp")


def to_utc_datetime(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            return value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return value
    text = str(value).replace("Z", "+00:00")
    parsed = _dt.datetime.fromisoformat(text)
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return parsed


def with_event_ts(store: DataFrame) -> DataFrame:
    return store.withColumn("event_ts", parse_event_time(F.col("event_time")))


def select_batch(store: DataFrame, as_of, lookback_hours: float | None) -> DataFrame:
    """Stored rows whose parsed time is strictly after ``as_of - lookback_hours``.

    There is no upper bound.  ``lookback_hours=None`` keeps every row whose time
    can be read (a whole-store batch).  Adds ``event_ts`` (timestamp).
    """
    df = with_event_ts(store)
    if lookback_hours is None:
        return df.where(F.col("event_ts").isNotNull())
    cutoff_dt = to_utc_datetime(as_of) - _dt.timedelta(hours=float(lookback_hours))
    floor_text = (cutoff_dt - _TEXT_PREFILTER_SLACK).strftime("%Y-%m-%d")
    # The text pre-filter is implied by the exact one; it lets Parquet skip
    # row groups by min/max statistics on the stored text.
    return (df.where(F.col("event_time") >= F.lit(floor_text))
              .where(F.col("event_ts") > as_timestamp(cutoff_dt)))


def sort_recent_first(events: DataFrame) -> DataFrame:
    """Events newest first (ties by id), for listings of a batch."""
    return events.orderBy(F.col("event_ts").desc_nulls_last(), F.col("id"))


def select_typed_batch(typed: DataFrame, as_of, lookback_hours: float | None) -> DataFrame:
    """The lookback batch read from the typed store partitioned by ``event_date``.

    The date bound is a partition filter, so only the folders of the days
    the window touches are listed and read.  Returns the raw store layout
    (``event_time`` as ISO text) plus ``event_ts``, like ``select_batch``.
    """
    df = typed.withColumn("event_ts", F.col("event_time"))
    if lookback_hours is not None:
        cutoff_dt = to_utc_datetime(as_of) - _dt.timedelta(hours=float(lookback_hours))
        df = df.where((F.col("event_date") >= F.lit(cutoff_dt.date().isoformat()).cast("date"))
                      & (F.col("event_ts") > as_timestamp(cutoff_dt)))
    return (df.withColumn("event_time", F.date_format("event_ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"))
              .drop("event_date"))


def lookback_batch(store: DataFrame, as_of, lookback_hours: float | None) -> DataFrame:
    """The lookback batch of a raw store or of the typed store partitioned by ``event_date``."""
    if "event_date" in store.columns:
        return select_typed_batch(store, as_of, lookback_hours)
    return select_batch(store, as_of, lookback_hours)
