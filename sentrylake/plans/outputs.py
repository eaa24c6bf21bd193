"""Writers for job outputs below the shared checkpoint folder."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.batch import to_utc_datetime
from ..session import checkpoint_root
from ..sources.parts import latest_part, new_part


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job below the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/sentrylake-output/{name}/run-{uuid.uuid4().hex[:16]}"


def day_lists(spark: SparkSession) -> str:
    """The one folder of the registered detection job, where a rerun replaces the day's list."""
    return f"{checkpoint_root(spark).rstrip('/')}/sentrylake-output/incident-lists"


def write_incident_list(spark: SparkSession, found: DataFrame, as_of, root: str | None = None) -> str:
    """Write a new version of the run day's incident list (JSON lines) and return its path.

    Each day folder keeps versions side by side; the newest committed one is
    the day's list (``latest_incident_list``), so a rerun replaces the list
    without deleting anything.  An empty list is still written.
    """
    day = to_utc_datetime(as_of).date() if as_of is not None else _dt.date.today()
    path = new_part(f"{root or output_dir(spark, 'incidents')}/day={day.isoformat()}", "version")
    (found.select("id", F.date_format("event_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("timestamp"),
                  "source", "severity", "event_type", "description", "resource_arn",
                  "risk_score", "anomaly_score", "raw_json")
          .write.option("ignoreNullFields", "false").json(path))
    return path


def read_incident_list(spark: SparkSession, path: str) -> DataFrame:
    """Read one day's incident list back with the incident schema."""
    raw = (spark.read.schema(
        "id bigint, timestamp string, source string, severity string, event_type string, "
        "description string, resource_arn string, risk_score double, anomaly_score double, "
        "raw_json string").json(path))
    return raw.select("id", F.to_timestamp("timestamp").alias("event_time"), "source", "severity",
                      "event_type", "description", "resource_arn", "risk_score", "anomaly_score",
                      "raw_json")


def latest_incident_list(spark: SparkSession, root: str, day) -> DataFrame | None:
    """The day's incident list: its newest committed version, or None."""
    path = latest_part(spark, f"{root}/day={day}")
    return read_incident_list(spark, path) if path else None


def write_outbox(df: DataFrame, path: str) -> str:
    """Add rows to an outbox table (Parquet parts) that a sender drains."""
    df.write.parquet(new_part(path, "batch"))
    return path


def write_ordered_text(df: DataFrame, column: str, order_column: str, path: str) -> str:
    """Write one text column in ``order_column`` order as ordered part files.

    The parts are range-partitioned, so reading them in name order (as
    ``hadoop fs -getmerge`` does) gives the whole file in order without any
    single task holding all of it.
    """
    (df.repartitionByRange(order_column).sortWithinPartitions(order_column)
       .select(column).write.option("lineSep", "\n").text(path))
    return path
