"""Stored events in one folder per UTC day, for jobs that need only the latest of them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators.store import typed_event_store
from .parts import child_folders, part_name

DAY = "event_date"


class DatedStore:
    """Typed events below ``root``, partitioned by date; rows whose time cannot be read are left out."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def append(self, events: DataFrame) -> None:
        """Add rows of the event store.  Rows that are added again count once when read."""
        typed, _ = typed_event_store(events)
        typed.hint("rebalance", DAY).write.mode("append").partitionBy(DAY).parquet(self.root)

    def since(self, first_day: dt.date | None = None) -> DataFrame:
        """Events of ``first_day`` and later; folders of earlier days are not even listed."""
        days = self._days()
        wanted = [path for day, path in days.items() if first_day is None or day >= first_day]
        if not wanted:
            return self.spark.createDataFrame([], schemas.TYPED_EVENT_STORE)
        return (self.spark.read.schema(schemas.TYPED_EVENT_STORE).option("basePath", self.root).parquet(*wanted)
                .dropDuplicates(["id"]))

    def newest_time(self) -> dt.datetime | None:
        """Time of the newest event, read from the last day's folder alone."""
        last = max(self._days(), default=None)
        return self.since(last).agg(F.max("event_time")).first()[0] if last else None

    def _days(self) -> dict[dt.date, str]:
        found = [path for path in child_folders(self.spark, self.root) if part_name(path).startswith(f"{DAY}=")]
        return {dt.date.fromisoformat(part_name(path).split("=")[1]): path for path in found}
