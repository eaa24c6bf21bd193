"""Corpus readers and intermediate tables on shared storage."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root, prepare_session, work_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare_session(spark)
    checkpoint_root(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@contextmanager
def _shuffles_removed_after_use(spark: SparkSession):
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet on shared storage and read it back.

    Later steps then start from files that outlive lost executors, and the
    shuffle files of this step are removed as soon as it has been written.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    with _shuffles_removed_after_use(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(column: str = "text") -> Column:
    """The whole text in UTF-8; null counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")
