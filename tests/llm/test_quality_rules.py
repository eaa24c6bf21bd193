import random
import re

from sentrylake.llm import quality_rules, queries
from tests.conftest import sf_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words))


def counts(rows):
    return sorted(((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                   for r in rows), key=str)


def test_counts_match_a_plain_statement(spark):
    rng = random.Random(2)
    texts = [None, "", "\n \n", "a b", "a b a b a b", "x\ny\nx\n\nx ", "é# *|<> ñ\x0b\x85z \x1c"]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "d\t", "e# "]) for _ in range(rng.randint(1, 120))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, cleaned string, n_words int")
    rows = quality_rules.with_rules(docs).collect()
    assert counts(rows) == sorted(((i, *plain_counts(t)) for i, t in enumerate(texts)), key=str)
    assert quality_rules.with_rules(docs.limit(0)).count() == 0


def test_whole_table_and_clean_documents_stay(spark):
    docs = spark.read.parquet(sf_dir("sf0.001") + "/documents.parquet").collect()
    rows = queries.quality_verdicts(spark, sf_dir("sf0.001")).collect()
    assert counts(rows) == sorted(((d.doc_id, *plain_counts(d.text)) for d in docs), key=str)
    quality = {r.doc_id: r.quality for r in spark.read.parquet(sf_dir("sf0.01") + "/labels.parquet").collect()}
    verdicts = [(r.kept, quality[r.doc_id]) for r in queries.quality_verdicts(spark, sf_dir("sf0.01")).collect()
                if r.doc_id in quality and not r.base_failed]
    good = [kept for kept, quality in verdicts if quality]
    poor = [kept for kept, quality in verdicts if not quality]
    print(sum(good) / len(good), sum(poor) / max(len(poor), 1))
    assert sum(good) / len(good) > 0.99


def test_lines_are_removed_before_the_verdict(spark):
    prose = "\n".join(f"Sentence number {i} has its own words, such as w{i} and v{i}." for i in range(10))
    menu = "Home | News | Sport | Weather | Contact"
    rows = [(1, prose + "\n" + menu + "\nAll rights reserved."), (2, prose + "\n" + "\n".join([menu + str(i) for i in range(40)]))]
    first, second = quality_rules.with_rules(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert first.cleaned == prose and first.kept
    assert second.cleaned == prose and not second.kept


def test_phrases_remove_short_lines_only(spark):
    prose = " ".join(f"Sentence number {i} has its own words, such as w{i} and v{i}." for i in range(10))
    album = prose + " The album was released under the name of the band, and all rights reserved for it were sold."
    filler = "Lorem ipsum dolor sit amet, " + "consectetur adipiscing elit, " * 5
    rows = [(1, album), (2, f"{album}\nReleased under the MIT license.\n{filler}")]
    for row in quality_rules.with_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert row.cleaned == album and row.kept
