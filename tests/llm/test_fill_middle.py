import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from sentrylake.llm import fill_middle, queries
from tests.conftest import sf_dir

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def by_hand(doc_id, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted(draw % (len(tokens) + 1) for draw in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if draws[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_whole_table_matches_slicing_by_hand(spark):
    texts = {r.doc_id: r.text for r in spark.read.parquet(sf_dir("sf0.01") + "/documents.parquet").collect()}
    rows = queries.fill_in_middle(spark, sf_dir("sf0.01")).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        n, form, prefix, middle, output = by_hand(r.doc_id, texts[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix, middle)
        assert (r.output_sha256, r.restored_sha256) == (sha(output), sha(texts[r.doc_id] or ""))
    assert len({r.form for r in rows}) == 3


def test_odd_texts_and_ids(spark):
    odd = ["", None, " ", " \n\t ", "a", " a", "a ", "é \U0001f600 b c  ", "x<P>y z", "a <S", "P> <", "$1 \\ $2 \\1",
           "w " * 60_000, "y" * 300_000, " " * 300_000, "a\x00b\x1c c\x85d", "\n\na\r\n b\r"]
    rows = [(i * len(odd) + k, text, "clash", 1) for i in range(12) for k, text in enumerate(odd)]
    rows += [(None, "no id here", "clash", 1)] + [(5, "a b c d", "clash", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n_tokens int")
    cut = fill_middle.with_middle_moved(docs).withColumn("again", fill_middle.restored(F.col("output"), F.col("form")))
    found = cut.select("doc_id", "text", "n_tokens", "form", "output", "again").collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(row[:2] for row in rows)
    for r in found:
        n, form, _, _, output = by_hand(r.doc_id, r.text)
        assert (r.n_tokens, r.form, r.output, r.again) == (n, form, output, r.text or "")
    assert fill_middle.with_middle_moved(docs.limit(0)).count() == 0


def test_shares_are_parameters(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("one two three four").alias("text"))
    forms = {p: Counter(r.form for r in fill_middle.with_middle_moved(docs, percent=p[0], spm_percent=p[1]).collect())
             for p in [(0, 80), (100, 100), (100, 0), (50, 50)]}
    assert forms[0, 80] == {"plain": 400} and forms[100, 100] == {"spm": 400} and forms[100, 0] == {"psm": 400}
    assert 150 < forms[50, 50]["plain"] < 250
