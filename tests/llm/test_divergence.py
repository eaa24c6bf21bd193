import re
from collections import Counter, defaultdict

import pytest

from sentrylake.llm import divergence, queries
from tests.conftest import sf_dir

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def by_hand(docs, least_docs=3, ranks=200):
    """The same figures from whole tables of counts, term by term and pair by pair."""
    uses, seen = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        words = [word.translate(LOWER) for word in TERM.findall(text or "")]
        uses[lang or "", source or ""].update(words)
        seen[lang or ""].update(set(words))
    out = set()
    for lang in {key[0] for key in uses}:
        kept = [term for term, n in seen[lang].items() if n >= least_docs]
        own = {source: words for (of, source), words in uses.items() if of == lang}

        def chances(words):
            total = sum(words[term] for term in kept) + len(kept)
            return {term: 1 + 10**9 * (words[term] + 1) // total for term in kept}

        whole = chances(sum((Counter(words) for words in own.values()), Counter()))
        p = {source: chances(words) for source, words in own.items()}
        for source in own:
            pairs = [(other, sum((p[source][t] - p[other][t]) ** 2 // p[other][t] for t in kept))
                     for other in own if other != source]
            terms = [(t, (p[source][t] - whole[t]) ** 2 // whole[t]) for t in kept
                     if own[source][t] and p[source][t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, ranks)):
                ranked = sorted(items, key=lambda item: (-item[1], item[0].encode()))[:most]
                out |= {(lang, source, part, item, value, i) for i, (item, value) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_whole_table_matches_counting_by_hand(spark, folder):
    docs = spark.read.parquet(sf_dir(folder) + "/documents.parquet").select("text", "lang", "source").collect()
    found = [tuple(r) for r in queries.source_divergence(spark, sf_dir(folder)).collect()]
    assert len(found) == len(set(found)) and set(found) == by_hand(docs)


def test_odd_rows_ties_and_groups_without_terms(spark):
    texts = ["aa bb cc", "AA b\xc4b aa", None, "", "12 _ [] \x7f", "\xe9\xe9 \xe9\xe9 \U0001f600", "aa\x00bb\ncc", "w" * 100_000 + " aa"]
    rows = [(texts[i % 8], [None, "x", "y", ""][i % 4], [None, "s", "t", "u", ""][i % 5], "clash") for i in range(200)]
    rows += [(None, "x", "silent", "clash"), ("once only", "alone", "s", "clash"), ("never", "z", "s", "c"), ("seen", "z", "t", "c")]
    rows += [(" ".join(f"t{i:03}x{chr(97 + i % 26)}" for i in range(300)), "x", "many", "clash")] * 3
    rows += [(" ".join(chr(0x4E00 + i) for i in range(300)), "x", "ties", "clash")] * 3
    docs = spark.createDataFrame(rows, "text string, lang string, source string, value string")
    found = [tuple(r) for r in divergence.source_divergence(docs).collect()]
    assert set(found) == by_hand([row[:3] for row in rows]) and len(found) == len(set(found))
    assert {r[5] for r in found if r[1:3] == ("ties", "term")} == set(range(1, 201))
    few = divergence.source_divergence(docs.repartition(9), least_docs=1, ranks=5).collect()
    assert {tuple(r) for r in few} == by_hand([row[:3] for row in rows], 1, 5)
    assert divergence.source_divergence(docs.limit(0)).count() == 0
