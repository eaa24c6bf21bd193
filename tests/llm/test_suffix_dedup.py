import hashlib
import random

import numpy as np
import pytest

from sentrylake.llm import queries, suffix_dedup
from tests.conftest import sf_dir


def brute(rows, length):
    """rows of (id, text): what is kept and removed, judged by a set of all earlier passages."""
    seen, result = set(), {}
    for key, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            passage = data[i:i + length]
            if passage in seen:
                gone[i:i + length] = True
            seen.add(passage)
        edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False]))))
        result[key] = (len(data), [(int(a), int(b)) for a, b in zip(edges[::2], edges[1::2])],
                       bytes(np.frombuffer(data, np.uint8)[~gone]))
    return result


def outcome(frame):
    return {r.doc_id: (r.n_bytes, [(s.start, s.end) for s in r.removed], bytes(r.kept)) for r in frame.collect()}


def made_up_rows(rng):
    """Random prose with shared passages, edited copies and periodic text, made up for the tests."""
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    common = [prose(40) for _ in range(3)]
    texts = [None, "", "short", "x" * 99, "x" * 100, "x" * 400, "ab" * 300, "ab" * 200]
    for i in range(90):
        text = prose(rng.randint(5, 120))
        if i % 2:
            text += " " + rng.choice(common) + " " + prose(rng.randint(0, 30))
        texts.append(text)
        if i % 5 == 0:
            copy = list(text)
            copy[rng.randrange(len(copy))] = "#"
            texts += ["".join(copy), text]
    rng.shuffle(texts)
    return [(i * 3, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("bucket", [2, 32])
def test_removals_match_brute_force(spark, monkeypatch, bucket):
    monkeypatch.setattr(suffix_dedup, "BUCKET_STRINGS", bucket)
    rows = made_up_rows(random.Random(bucket))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, start string")
    assert outcome(suffix_dedup.without_repeats(docs.repartition(4))) == brute(rows, 100)


def test_job_over_a_whole_table(spark):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(sf_dir("sf0.001") + "/documents.parquet").collect()]
    want = brute(rows, 100)
    got = queries.repeated_text(spark, sf_dir("sf0.001")).collect()
    assert len(got) == len(rows)
    for r in got:
        n, spans, kept = want[r.doc_id]
        assert (r.n_bytes, r.n_removed, r.n_spans) == (n, n - len(kept), len(spans))
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_chunk_borders(monkeypatch, spark):
    monkeypatch.setattr(suffix_dedup, "CHUNK", 257)
    rows = made_up_rows(random.Random(4))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = suffix_dedup.anchored_runs(np.frombuffer((rows[9][1] or "").encode() * 9, np.uint8),
                                       np.array([len((rows[9][1] or "").encode()) * 9]), 100, 32)
    assert found[1].sum() == max(0, len((rows[9][1] or "").encode()) * 9 - 99)
    assert outcome(suffix_dedup.without_repeats(docs)) == brute(rows, 100)


def test_repeated_nameless_and_missing_rows(spark):
    schema = "doc_id long, text string"
    assert suffix_dedup.without_repeats(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(map(str, range(100)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None)], schema)
    kept = sorted((r.doc_id or 0, bytes(r.kept)) for r in suffix_dedup.without_repeats(docs).collect())
    assert kept == [(0, b""), (0, b""), (1, text.encode()), (1, text.encode())]
