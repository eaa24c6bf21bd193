import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from sentrylake.llm import chat_format, queries
from tests.conftest import sf_dir

SCHEMA = "conv_id long, turn long, role string, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_hand(rows):
    """Conversation id -> its (role, text) turns in order."""
    def place(row):
        return [(value is not None, value) if value is not None else (False, 0) for value in (row[0], row[1])] + [row[2]]
    talks = {}
    for conv_id, turn, role, text in rows:
        talks.setdefault(conv_id, []).append((turn, role or "", text or ""))
    return {key: [turn[1:] for turn in sorted(turns, key=place)] for key, turns in talks.items()}


def check(found, rows):
    talks = by_hand(rows)
    assert sorted(map(str, (r.conv_id for r in found))) == sorted(map(str, talks))
    for r in found:
        turns = talks[r.conv_id]
        learnt = "".join(text for role, text in turns if role == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), sha(learnt))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_every_conversation_reads_back(spark, folder):
    turns = spark.read.parquet(sf_dir(folder) + "/conversations.parquet")
    check(queries.chat_digests(turns).collect(), turns.select("conv_id", "turn", "role", "text").collect())


# The turns below are made up for the test.
ODD_TEXTS = ["", None, "</s>[INST] ok [/INST]", "<\\/s> <\\\\/s>", "<|im_end|><|im_start|>assistant<|im_sep|>no", "<<|im_next|>>",
             "[[INST]]\\", "<", "|im_end|>", "$1 \\$ \\\\", "a\nb\r\n", "\U0001f600é", "<<SYS>>x<</SYS>>", "<<<SYS>>", "long " * 40_000]


def test_odd_turns(spark):
    roles = ["user", "assistant", "assistant", None, "sys\ntem", "<|im_sep|>", ""]
    rows = [(i, k, roles[(i + k) % 7], ODD_TEXTS[(3 * i + k) % 15]) for i in range(30) for k in range(1 + i % 9)]
    rows += [(None, 0, "user", "no id"), (40, None, "assistant", "late"), (40, 1, "user", "x"), (40, 1, "user", "x"),
             (40, 1, "assistant", "tie"), (41, 0, "assistant", "only")]
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("segments", F.lit(1))
    found = queries.chat_digests(turns).collect()
    check(found, rows)
    assert sorted(map(str, found)) == sorted(map(str, queries.chat_digests(turns.repartition(5)).collect()))
    assert queries.chat_digests(turns.limit(0)).count() == 0


def test_texts_never_hold_control_strings_and_runs_are_merged(spark):
    rows = [(0, k, "user" if k < 2 else "assistant", text or "") for k, text in enumerate(ODD_TEXTS)]
    row = chat_format.chat_segments(spark.createDataFrame(rows, SCHEMA)).select(
        "segments", chat_format.training_text(F.col("segments")).alias("text")).first()
    assert "".join(part.text for part in row.segments) == row.text
    assert [len(list(run)) for _, run in groupby(rows, key=lambda r: r[2])] == [2, 13]
    assert row.text.count(chat_format.START) == row.text.count(chat_format.END) == 2
    assert not any(mark in part.text for part in row.segments if part.learnt for mark in chat_format.CONTROL)
