"""Exact removal of repeated passages across a collection, with suffix arrays.

A passage of ``length`` bytes that occurs twice has the same lowest-hashed
``GRAM``-byte anchor in both places.  Every text is therefore cut into runs of
consecutive passages that share one anchor.  Runs travel in packed blocks to the
bucket of their anchor, and only those whose anchor occurs again are looked at
further:

- runs with equal bytes are one string; all occurrences but the first repeat it;
- different strings around one anchor go to one suffix array, where equal
  passages are neighbours, and all but the earliest are repeats;
- an anchor with very many different strings (the edge of a popular passage) is
  dealt out again by whole passages, so no task receives an unbounded group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored, text_bytes
from .suffix_array import suffix_arrays
from .worker_memory import tidy

GRAM = 32
# Different strings around one anchor that are sorted together.
BUCKET_STRINGS = 32
# Bytes that one round of suffix arrays takes; small enough to stay in cache.
SORT_BYTES = 300_000
# Bytes of text per bucket of anchors; the number of buckets grows with the input.
BUCKET_BYTES = 1 << 23
CHUNK = 1 << 16
PLACE = (1 << 17) - 1  # low bits that hold a position within a chunk
NO_ID = (1 << 63) - 1

# A polynomial hash over random byte values; the multiplier is odd, hence invertible.
_BYTE_VALUES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15

# Marks on passage starts, applied in this order.
REPEATED, FIRST = range(2)
MARK = "doc bigint, crc bigint, start int, n int, kind int"

# A run of passages, and what is known of it: it repeats an earlier run, it is the
# first with its bytes, or it is one of very many different runs around its anchor.
RUN = np.dtype([("key", "<i8"), ("content", "<i8"), ("doc", "<i8"), ("crc", "<u4"), ("start", "<i4"), ("n", "<i4"),
                ("state", "i1")])
REPEAT, STRING, CROWDED = range(3)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class _Hashes:
    """Hashes of any substring of ``data`` from prefix sums."""

    up: np.ndarray | None = None
    down: np.ndarray | None = None

    def __init__(self, data: np.ndarray):
        if _Hashes.up is None or len(_Hashes.up) <= len(data):
            size = max(len(data) + 1, CHUNK + 1024)
            _Hashes.up, _Hashes.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self.up[:len(data)], out=self.sums[1:])

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self._mixed((self.sums[end] - self.sums[begin]) * self.down[begin])

    def every(self, width: int) -> np.ndarray:
        sums = self.sums[width:] - self.sums[:-width]
        return self._mixed(sums * self.down[:len(sums)])

    @staticmethod
    def _mixed(value: np.ndarray) -> np.ndarray:
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        value ^= value >> np.uint64(32)
        return value


def anchored_runs(data: np.ndarray, ends: np.ndarray, length: int, gram: int):
    """(start, count, key, content) of the runs of passages that share an anchor.

    ``data`` holds texts one after the other and ``ends`` their ends; passages
    do not cross them.  ``key`` hashes the anchor, ``content`` the run's bytes.
    """
    total = len(data) - length + 1
    found = []
    span = length - gram + 1
    for at in range(0, max(total, 0), CHUNK):
        part = data[at:min(total, at + CHUNK) + length - 1]
        hashes = _Hashes(part)
        grams = hashes.every(gram)
        lowest = (grams & ~np.uint64(PLACE)) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while width * 2 <= span:
            lowest = np.minimum(lowest[:-width], lowest[width:])
            width *= 2
        if span > width:
            lowest = np.minimum(lowest[:width - span], lowest[span - width:])
        near = ends[np.searchsorted(ends, at, "right"):np.searchsorted(ends, at + len(part), "right")] - at
        crossing = (near[:, None] - np.arange(1, length)).ravel()
        crossing = crossing[(crossing >= 0) & (crossing < len(lowest))]
        lowest[crossing] = np.uint64(2**64 - 1)
        edge = np.flatnonzero(np.concatenate(([True], lowest[1:] != lowest[:-1])))
        count = np.diff(np.append(edge, len(lowest)))
        inside = lowest[edge] != np.uint64(2**64 - 1)
        edge, count = edge[inside], count[inside]
        key = grams[(lowest[edge] & np.uint64(PLACE)).astype(np.int64)]
        found.append((edge + at, count, key, hashes.of(edge, edge + count + length - 1)))
    if not found:
        return [np.empty(0, np.int64)] * 2 + [np.empty(0, np.uint64)] * 2
    return [np.concatenate(x) for x in zip(*found)]


def _column(batch, name: str) -> np.ndarray:
    return batch.column(batch.schema.get_field_index(name)).to_numpy(zero_copy_only=False)


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def distinct_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, rank, repeats): runs with other bytes than all earlier ones of their key, and the rest.

    ``rank`` numbers the first runs of each key downwards to zero, so a key with
    one string has only rank zero.  The same run given twice counts once.
    """
    runs = runs[np.argsort(runs["key"])]
    same = runs["key"][1:] == runs["key"][:-1]
    shared = np.append(same, False) | np.append(False, same) if len(runs) else np.empty(0, bool)
    alone, runs = runs[~shared], runs[shared]
    runs = runs[np.lexsort([runs[f] for f in ("start", "crc", "doc", "content", "key")])]
    changed = {f: np.append(True, runs[f][1:] != runs[f][:-1])[:len(runs)] for f in RUN.names[:5]}
    new = changed["key"] | changed["content"]
    again = ~new & (changed["doc"] | changed["crc"] | changed["start"])
    first = runs[new]
    ends = np.append(np.flatnonzero(changed["key"][new])[1:], len(first))
    sizes = np.diff(np.append(0, ends)) if len(first) else np.empty(0, np.int64)
    rank = np.repeat(ends[:len(sizes)], sizes) - np.arange(len(first)) - 1
    return np.concatenate((alone, first)), np.append(np.zeros(len(alone), np.int64), rank), runs[again]


def _with_state(runs: np.ndarray, state) -> np.ndarray:
    runs["state"] = state
    return runs


def _pack_runs(length: int, buckets: int, crowd: int):
    """The runs of each batch of texts, packed into one row per bucket.

    ``crowd`` + 1 strings show that an anchor is crowded; more than that go to
    the buckets of their own bytes, so a popular anchor does not fill its bucket.
    """
    def run(batches):
        for batch in batches:
            doc, crc = _column(batch, "doc"), _column(batch, "crc")
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
            start, count, key, content = anchored_runs(np.frombuffer(b"".join(texts), np.uint8), ends, length, GRAM)
            row = np.searchsorted(ends, start, "right")
            runs = np.empty(len(start), RUN)
            runs["key"], runs["content"], runs["n"] = _signed(key), _signed(content), count
            runs["doc"], runs["crc"] = doc[row], crc[row]
            runs["start"] = start - np.append(0, ends)[row]

            first, rank, repeats = distinct_runs(runs)
            runs = np.concatenate((_with_state(first, np.where(rank > crowd, CROWDED, STRING)),
                                   _with_state(repeats, REPEAT)))
            place = np.choose(runs["state"], (runs["doc"] + runs["start"], runs["key"], runs["content"]))
            bucket = place % buckets
            order = np.argsort(bucket, kind="stable")
            runs, bucket = runs[order], bucket[order]
            at = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[:len(bucket)])
            limits = (np.append(at, len(runs)) * RUN.itemsize).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(limits), pa.py_buffer(runs.tobytes())])
            yield pa.RecordBatch.from_arrays([pa.array(bucket[at]), packed], names=["bucket", "runs"])

    return run


def _meet_runs(crowd: int):
    """What becomes of the runs of each bucket; rows of one bucket are neighbours."""
    def settled(blocks):
        runs = np.frombuffer(b"".join(blocks), RUN)
        first, rank, repeats = distinct_runs(runs[runs["state"] == STRING])
        anchors = np.cumsum(np.append(0, rank[:-1] == 0)) if len(rank) else rank
        strings = np.bincount(anchors)[anchors] if len(rank) else rank
        first, strings = first[strings > 1], strings[strings > 1]
        crowded, _, more = distinct_runs(runs[runs["state"] == CROWDED])
        found = np.concatenate((_with_state(first, np.where(strings > crowd, CROWDED, STRING)), crowded,
                                _with_state(repeats, REPEAT), _with_state(more, REPEAT), runs[runs["state"] == REPEAT]))
        return _batch(**{f: found[f].astype(t) for f, t in (("key", np.int64), ("doc", np.int64), ("crc", np.int64),
                                                            ("start", np.int32), ("n", np.int32), ("state", np.int32))})

    def run(batches):
        held, current = [], None
        for batch in batches:
            for bucket, block in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if bucket != current and held:
                    yield settled(held)
                    held = []
                current = bucket
                held.append(block)
        if held:
            yield settled(held)

    return run


def _listed(column: pa.Array, *fields: str) -> tuple[list[int], list[np.ndarray]]:
    """Row limits and flat values of a column that holds lists of structs; null lists are empty."""
    sizes = np.array([0 if n is None else n for n in column.value_lengths().to_pylist()], np.int64)
    flat = column.flatten()
    return [0, *np.cumsum(sizes).tolist()], [flat.field(f).to_numpy(zero_copy_only=False) for f in fields]


def _cut_strings(length: int):
    """Bytes of the wanted runs, and single passages of the runs around crowded anchors."""
    def run(batches):
        for batch in batches:
            doc, crc = _column(batch, "doc"), _column(batch, "crc")
            limits, (starts, sizes, keys, crowded) = _listed(batch.column(3), "start", "n", "key", "crowded")
            ends = starts.astype(np.int64) + sizes + length - 1
            row = np.repeat(np.arange(len(doc)), np.diff(limits))
            strings, dealt = [], []
            for i, text in enumerate(batch.column(2).to_pylist()):
                own = slice(limits[i], limits[i + 1])
                strings += [text[a:b] for a, b in zip(starts[own].tolist(), ends[own].tolist())]
            for i in np.flatnonzero(crowded):
                hashes = _Hashes(np.frombuffer(strings[i], np.uint8)).every(length)
                dealt.append((np.full(len(hashes), row[i]), starts[i] + np.arange(len(hashes)), hashes))
            whole = np.flatnonzero(~crowded.astype(bool))
            single, start, passage = ([np.concatenate(x) for x in zip(*dealt)] if dealt
                                      else [np.empty(0, np.int64)] * 2 + [np.empty(0, np.uint64)])
            row = np.concatenate((row[whole], single))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate((keys[whole], _signed(passage)))), pa.array(doc[row]), pa.array(crc[row]),
                 pa.array(np.concatenate((starts[whole], start)).astype(np.int32)),
                 pa.array([strings[i] for i in whole.tolist()] + [None] * len(single), pa.binary())],
                names=["key", "doc", "crc", "start", "string"])

    return run


def repeats_in_buckets(keys: np.ndarray, strings: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """(string, offset) of every passage that equals an earlier one of the same key.

    Equal keys are neighbours; within a key, strings come in document order.
    """
    sizes = np.array([len(s) + 1 for s in strings])
    data = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
    stops = np.cumsum(sizes) - 1
    lanes = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    begins = np.concatenate(([0], stops[:-1] + 1))
    symbols = data.astype(np.int64) + 1
    symbols[stops] = 257  # ends a string within its lane
    symbols[np.append(begins[lanes[1:]], len(data)) - 1] = 0  # ends the lane

    order = suffix_arrays(symbols, begins[lanes])
    string = np.searchsorted(stops, order)
    full = order + length <= stops[string]
    order, lane = order[full], np.searchsorted(lanes, string[full], "right")
    if not len(order):
        return order, order
    passages = np.lib.stride_tricks.sliding_window_view(data, length)
    same = lane[1:] == lane[:-1]
    same[same] = (passages[order[1:][same]] == passages[order[:-1][same]]).all(axis=1)
    groups = np.flatnonzero(np.concatenate(([True], ~same)))
    earliest = np.repeat(np.minimum.reduceat(order, groups), np.diff(np.append(groups, len(order))))
    repeated = np.sort(order[order != earliest])
    string = np.searchsorted(stops, repeated)
    return string, repeated - begins[string]


def _sort_buckets(length: int):
    def run(batches):
        held: list[tuple] = []

        def marks(rows):
            # Lanes of like size advance together, so short ones do not wait for long ones.
            sizes: dict[int, int] = {}
            for row in rows:
                sizes[row[0]] = sizes.get(row[0], 0) + len(row[4])
            several = sorted(rows, key=lambda r: (sizes[r[0]], r[0], r[1], r[2], r[3]))
            part, size = [], 0
            for i, row in enumerate(several):
                part.append(row)
                size += len(row[4])
                if i + 1 == len(several) or size >= SORT_BYTES and several[i + 1][0] != row[0]:
                    key, doc, crc, start = (np.array([r[c] for r in part], np.int64) for c in range(4))
                    string, offset = repeats_in_buckets(key, [r[4] for r in part], length)
                    jump = np.concatenate(([True], (string[1:] != string[:-1]) | (offset[1:] != offset[:-1] + 1)))
                    at = np.flatnonzero(jump[:len(string)])
                    own = string[at]
                    yield _batch(doc=doc[own], crc=crc[own], start=(start[own] + offset[at]).astype(np.int32),
                                 n=np.diff(np.append(at, len(string))).astype(np.int32),
                                 kind=np.full(len(at), REPEATED, np.int32))
                    part, size = [], 0

        for batch in batches:
            held += zip(*(batch.column(i).to_pylist() for i in range(5)))
            if sum(len(r[4]) for r in held) > 16 * SORT_BYTES:
                last = held[-1][0]  # this key may go on in the next batch
                cut = next(i for i in range(len(held), 0, -1) if i == 1 or held[i - 2][0] != last) - 1
                yield from marks(held[:cut])
                held = held[cut:]
        yield from marks(held)

    return run


def _remove(length: int):
    def run(batches):
        for batch in batches:
            spans, kept = [], []
            texts = batch.column(1).to_pylist()
            limits, (kinds, starts, sizes) = _listed(batch.column(2), "kind", "start", "n")
            order = np.lexsort((kinds, np.repeat(np.arange(len(texts)), np.diff(limits))))
            begins, stops = starts[order].tolist(), (starts + sizes)[order].tolist()
            repeats = (kinds == REPEATED)[order].tolist()
            for i, text in enumerate(texts):
                own = slice(limits[i], limits[i + 1])
                if own.start == own.stop:
                    spans.append([])
                    kept.append(text)
                    continue
                repeated = np.zeros(len(text) + 1, bool)
                for a, b, value in zip(begins[own], stops[own], repeats[own]):
                    repeated[a:b] = value
                change = np.flatnonzero(np.diff(np.concatenate(([False], repeated))))
                begin, end = change[::2], change[1::2] + length - 1
                apart = np.concatenate(([True], begin[1:] > end[:-1]))[:len(begin)]
                begin, end = begin[apart].tolist(), end[np.append(apart[1:], True)[:len(end)]].tolist()
                spans.append([{"start": a, "end": b} for a, b in zip(begin, end)])
                kept.append(b"".join(text[a:b] for a, b in zip([0, *end], [*begin, len(text)])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(3), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], names=["id", "crc", "n_bytes", "removed", "kept"])

    return run


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """(doc, crc, marks): where passages of ``length`` bytes start that also start earlier.

    Documents are ordered by id, null last, and rows with one id by the CRC-32
    of their text; fully repeated rows count as one document.
    """
    rows = _keyed(docs, id_col, text_col).drop("id")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    packed = rows.mapInArrow(tidy(_pack_runs(length, 1 + size // BUCKET_BYTES, BUCKET_STRINGS)), "bucket bigint, runs binary")
    runs = stored(packed.repartition("bucket").sortWithinPartitions("bucket")
                  .mapInArrow(tidy(_meet_runs(BUCKET_STRINGS)), "key bigint, doc bigint, crc bigint, start int, n int, state int"),
                  "anchored-runs")

    wanted = (runs.where(F.col("state") != REPEAT).groupBy("doc", "crc")
              .agg(F.collect_list(F.struct("start", "n", "key", (F.col("state") == CROWDED).alias("crowded"))).alias("runs")))
    cuts = stored(rows.dropDuplicates(["doc", "crc"]).join(wanted, ["doc", "crc"])
                  .select("doc", "crc", "text", "runs")
                  .mapInArrow(tidy(_cut_strings(length)), "key bigint, doc bigint, crc bigint, start int, string binary"),
                  "anchor-strings")
    compared = (cuts.where("string is not null").repartition("key").sortWithinPartitions("key")
                .mapInArrow(tidy(_sort_buckets(length)), MARK))
    dealt = cuts.where("string is null")
    firsts = dealt.groupBy("key").agg(F.min(F.struct("doc", "crc", "start")).alias("first")).select("first.*")

    def mark(frame: DataFrame, kind: int) -> DataFrame:
        n = F.col("n") if "n" in frame.columns else F.lit(1)
        return frame.select("doc", "crc", "start", n.alias("n"), F.lit(kind).alias("kind"))

    marks = (mark(runs.where(F.col("state") == REPEAT), REPEATED).unionByName(mark(dealt, REPEATED))
             .unionByName(mark(firsts, FIRST)).unionByName(compared))
    return marks.groupBy("doc", "crc").agg(F.collect_list(F.struct("kind", "start", "n")).alias("marks"))


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    rows = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    return rows.select("id", F.coalesce(F.col("id").cast("bigint"), F.lit(NO_ID)).alias("doc"),
                       F.crc32("text").alias("crc"), "text")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """(id, crc, n_bytes, removed, kept) for every row of ``docs``; ``crc`` is the CRC-32 of its text.

    Every byte covered by a ``length``-byte string that also starts earlier (in
    a document with a smaller id, or earlier in the same one) is removed.
    ``removed`` lists the maximal removed runs in bytes and ``kept`` holds the
    rest.  Null texts count as empty; ids must be integers.
    """
    marks = repeated_passages(docs, id_col, text_col, length)
    id_type = docs.schema[id_col].dataType.simpleString()
    return (_keyed(docs, id_col, text_col).join(marks, ["doc", "crc"], "left").select("id", "text", "marks", "crc")
            .mapInArrow(tidy(_remove(length)), f"id {id_type}, crc bigint, n_bytes bigint, "
                                         "removed array<struct<start:bigint,end:bigint>>, kept binary")
            .withColumnRenamed("id", id_col))


def cut_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """``docs`` with repeated passages cut out of their texts; documents that have nothing left go.

    Cuts that part a character drop its remaining bytes.  Null texts stay null.
    """
    def run(batches):
        for batch in batches:
            texts = [None if kept is None else kept.decode(errors="ignore") for kept in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), *batch.columns[2:]],
                                             names=["id", "text", "crc"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rest = without_repeats(docs, id_col, text_col, length).where("size(removed) > 0")
    # The text's own checksum tells rows apart that share an id.
    cut = (rest.select(F.col(id_col).alias("id"), "kept", "crc").mapInArrow(tidy(run), f"id {id_type}, text string, crc bigint")
           .select(F.col("id").alias("_id"), F.col("text").alias("_text"), F.col("crc").alias("_crc")).distinct())
    same = (F.col(id_col).eqNullSafe(F.col("_id"))) & (F.crc32(text_bytes(text_col)) == F.col("_crc"))
    return (docs.join(cut, same, "left").where("_text is null or _text <> ''")
            .withColumn(text_col, F.coalesce("_text", text_col)).select(docs.columns))
