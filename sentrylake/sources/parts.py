"""Append-only folders of committed parts.

Every write goes to a fresh sub-folder with a sortable, unique name; Spark's
commit protocol marks a finished write with ``_SUCCESS``.  Readers use only
committed parts, so a write that failed half-way is simply ignored and
nothing is ever deleted or overwritten: a newer part supersedes an older one
where a table keeps only its latest version.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def new_part(folder: str, label: str = "part") -> str:
    """A fresh part path below ``folder``; names sort by creation time."""
    return f"{folder.rstrip('/')}/{label}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _file_system(spark: SparkSession, path: str):
    """(Hadoop path, its file system)."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def child_folders(spark: SparkSession, folder: str) -> list[str]:
    """Folders directly below ``folder``, in name order; none if it does not exist."""
    base, fs = _file_system(spark, folder)
    if not fs.exists(base):
        return []
    found = [st.getPath().toString() for st in fs.listStatus(base) if st.isDirectory()]
    return sorted(found, key=part_name)


def part_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def file_exists(spark: SparkSession, path: str) -> bool:
    place, fs = _file_system(spark, path)
    return fs.exists(place)


def make_folder(spark: SparkSession, path: str) -> None:
    place, fs = _file_system(spark, path)
    fs.mkdirs(place)


def leave_mark(spark: SparkSession, path: str) -> None:
    """An empty file that says a step is done; leaving it again changes nothing."""
    place, fs = _file_system(spark, path)
    fs.createNewFile(place)


def committed_parts(spark: SparkSession, folder: str) -> list[str]:
    """Committed part folders directly below ``folder``, in name order."""
    return [path for path in child_folders(spark, folder) if file_exists(spark, f"{path}/_SUCCESS")]


def latest_part(spark: SparkSession, folder: str) -> str | None:
    """The newest committed part of a table that keeps only its latest version."""
    parts = committed_parts(spark, folder)
    return parts[-1] if parts else None
