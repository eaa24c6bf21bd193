"""Tables that loops join again and again, stored in buckets of their join key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import work_dir


def bucketed(df: DataFrame, key: str, name: str) -> DataFrame:
    """``df`` stored in buckets of ``key``, one file each.

    Joins and groupings on ``key`` then take the table as it lies, and only their
    other side is shuffled.  The number of buckets is the session's number of
    shuffle partitions, which is what such joins use.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = work_dir(spark, f"bucketed/{name}")
    table = path.rsplit("/", 1)[-1].replace("-", "_")
    df.repartition(buckets, key).write.bucketBy(buckets, key).option("path", path).saveAsTable(table)
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # the catalog forgets it; the files and ``stored`` stay
    return stored
