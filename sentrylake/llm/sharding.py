"""Shards that each match the source mixture, by proportional stratified interleaving.

Every source is shuffled by a seeded draw and its rows get fractional ranks
``(rank + 1/2) / rows of the source``.  Sorted by fractional rank, the sources
interleave in proportion, so cutting the sequence into equal runs gives shards
whose row counts differ by at most one and whose mixtures all match the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .positions import RANGE_BITS, draw_range, with_start
from .storage import stored, text_bytes


def interleaved_shards(docs: DataFrame, shards: int = 40, seed: int = 0, id_col: str = "doc_id",
                       text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(id, source, size, text_crc32, shard, slot) for every row of ``docs``.

    ``size`` is the UTF-8 length of the text plus 16 bytes, ``slot`` the gapless
    place in the shard from 0.  Null texts count as empty, rows without a source
    form one source, and repeated rows each get their own slot.  The result
    depends only on the rows and the seed, not on partitioning.
    """
    body = text_bytes(text_col)
    narrow = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        (F.octet_length(body) + 16).cast("bigint").alias("size"), F.crc32(body).alias("text_crc32"))
    rows = stored(narrow.select(
        "*", F.xxhash64(F.lit(seed), "id", "text_crc32").alias("draw"), F.lit(1).cast("bigint").alias("one")),
        "shard-rows")
    total = rows.count()

    ranked = with_start(rows.withColumn("range", draw_range("draw")), ["source"], "range",
                        ["draw", "id", "text_crc32", "size"], "one", "rank")
    counts = rows.groupBy(F.col("source").alias("_source")).agg(F.count(F.lit(1)).alias("_rows"))
    share = (F.col("rank") * 2 + 1) / (F.col("_rows") * 2)
    mixed = stored(
        ranked.join(counts, F.col("source").eqNullSafe(F.col("_source")))
        .select("id", "source", "size", "text_crc32", "draw", "one", share.alias("share"))
        .withColumn("range", F.floor(F.col("share") * (1 << RANGE_BITS))), "shard-order")
    placed = with_start(mixed, [], "range", ["share", "source", "draw", "id", "text_crc32", "size"], "one", "place")
    shard = F.expr(f"place * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", shard)
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "text_crc32",
                    F.col("shard").cast("int").alias("shard"), (F.col("place") - first).alias("slot")))
