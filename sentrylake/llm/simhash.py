"""Near-duplicate documents by SimHash fingerprints and a covering hash family.

Pagh's covering locality-sensitive hashing ("CoveringLSH", SODA 2016) gives
every bit position a non-zero vector of ``radius + 1`` bits.  Each non-zero
vector ``v`` defines one table, whose mask keeps the positions with an odd
inner product with ``v``.  The positions where two fingerprints differ span at
most ``radius`` dimensions, so some ``v`` is orthogonal to all of them and the
pair agrees on that table's mask: no pair within the radius is ever missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import smallest_reachable
from .storage import stored, text_bytes
from .worker_memory import tidy

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
ROWS_AT_ONCE = 1 << 14
# Fingerprints per bucket that one comparison handles before the bucket is
# dealt out again by a second mask family.
BUCKET_ROWS = 1024


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Bit majority over the XXH64 values of all word shingles, repeats included."""
    words = text.lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, SHINGLE_SEED)]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.concatenate(([0], ends[:-1]))[: len(words) - shingle_words + 1].tolist()
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], SHINGLE_SEED)
                  for a, b in zip(starts, (ends[shingle_words - 1:] - 1).tolist())]
    values = np.array(hashes, dtype="<u8")
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for at in range(0, len(values), ROWS_AT_ONCE):
        part = values[at:at + ROWS_AT_ONCE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = np.packbits(votes * 2 > len(values), bitorder="little")
    return int(majority.view("<u8")[0])


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint as a signed long) for each row; null texts count as empty."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        for batch in batches:
            values = [simhash(text, shingle_words) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64), pa.int64())],
                names=["id", "fingerprint"])

    return (docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
            .mapInArrow(tidy(run), f"id {id_type}, fingerprint bigint"))


def covering_masks(radius: int, turn: int = 0) -> list[int]:
    """The ``2^(radius+1) - 1`` masks; ``turn`` shifts which vector each bit gets."""
    vectors = (1 << (radius + 1)) - 1
    # Steps of 7 positions per turn keep the two families' free bits apart.
    owner = [1 + (bit * (1 + turn) + bit // vectors * 7 * turn) % vectors for bit in range(FINGERPRINT_BITS)]
    return [sum(1 << bit for bit in range(FINGERPRINT_BITS) if (owner[bit] & v).bit_count() % 2)
            for v in range(1, vectors + 1)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _table_keys(masks: list[int], *salt: Column) -> Column:
    return F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask)).cast("bigint")), *salt)
        for i, mask in enumerate(masks)]))


def _spanning_links(keys: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all close pairs within equal keys do."""
    nodes, place = np.unique(prints, return_inverse=True)
    label = np.arange(len(nodes))
    lefts, rights = [], []
    rows = np.arange(len(keys))
    for lag in range(1, len(keys)):
        rows = rows[rows + lag < len(keys)]
        rows = rows[keys[rows] == keys[rows + lag]]
        if not len(rows):
            break
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + lag]) <= radius]
        lefts.append(place[near])
        rights.append(place[near + lag])
    if not lefts:
        return nodes[:0], nodes[:0]
    a, b = np.concatenate(lefts), np.concatenate(rights)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        for side in (a, b):
            np.minimum.at(label, label[side], low)
            np.minimum.at(label, side, low)
        label = label[label]
        if np.array_equal(before, label):
            break
    linked = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[linked], nodes[label[linked]]


def _compare_buckets(radius: int):
    def run(batches):
        keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)

        def result(k, p):
            a, b = _spanning_links(k, p, radius)
            return pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["node", "other"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.concatenate((keys, batch.column(0).to_numpy(zero_copy_only=False)))
            prints = np.concatenate((prints, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)))
            cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            yield result(keys[:cut], prints[:cut])
            keys, prints = keys[cut:], prints[cut:]
        yield result(keys, prints)

    return run


def close_fingerprints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (node, other) that connect exactly what all pairs within ``radius`` bits connect.

    ``prints(fingerprint)`` must be distinct.  A bucket with more than
    ``BUCKET_ROWS`` fingerprints is dealt out again by a second covering family,
    which guarantees the same collisions, so no task compares an unbounded group.
    """
    keyed = prints.select("fingerprint", _table_keys(covering_masks(radius)).alias("key"))
    large = keyed.groupBy("key").count().where(F.col("count") > BUCKET_ROWS).select("key", F.lit(True).alias("large"))
    marked = keyed.join(large, "key", "left")
    dealt = (marked.where("large is null").select("key", "fingerprint")
             .unionByName(marked.where("large").select("fingerprint", _table_keys(
                 covering_masks(radius, turn=1), F.col("key")).alias("key"))))
    return (dealt.repartition("key").sortWithinPartitions("key")
            .select("key", "fingerprint")
            .mapInArrow(tidy(_compare_buckets(radius)), "node bigint, other bigint"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    Fingerprints are linked when at most ``radius`` bits differ;
    ``component_id`` is the smallest id reachable over such links, the row's own
    included.  Texts without words have fingerprint 0 and are linked like any
    other.  Repeated rows stay repeated; rows without an id are linked too, and
    a component without any id has a null ``component_id``.
    """
    rows = stored(with_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("least")), "fingerprint-classes")
    roots = smallest_reachable(close_fingerprints(classes.select("fingerprint"), radius), stored)
    joined = (classes.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    component = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = stored(joined.join(component, "root").select("fingerprint", "component_id"), "fingerprint-components")
    return (rows.join(labels, "fingerprint")
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its near-duplicate group.

    Rows that repeat both id and text are reduced to one; other texts under a kept
    id are documents of their own and stay.  Rows without an id cannot be addressed
    by a removal and are kept.  Other columns pass through, whatever their names.
    """
    groups = near_duplicates(docs.where(F.col(id_col).isNotNull()), id_col, text_col, shingle_words, radius)
    keep = groups.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    return (docs.join(keep, id_col, "left_semi")
            .withColumn("_own_text", F.xxhash64(text_col)).dropDuplicates([id_col, "_own_text"])
            .select(docs.columns)
            .unionByName(docs.where(F.col(id_col).isNull())))
