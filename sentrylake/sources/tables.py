"""Readers for the tables the jobs consume, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas

TABLE_SCHEMAS = {
    "event_store": schemas.EVENT_STORE,
    "finding_files": schemas.LANDED_FILES,
    "trail_files": schemas.LANDED_FILES,
    "remediation_responses": schemas.REMEDIATION_RESPONSES,
    "remediation_commits": schemas.REMEDIATION_COMMITS,
    "config_docs": schemas.CONFIG_DOCS,
    "resource_links": schemas.RESOURCE_LINKS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def read_event_store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_store")


def read_typed_store(spark: SparkSession, path: str) -> DataFrame:
    """The typed event store written partitioned by ``event_date``."""
    return spark.read.schema(schemas.TYPED_EVENT_STORE).parquet(path)
