import zlib
from collections import Counter, defaultdict

from sentrylake.llm import queries, sharding
from tests.conftest import sf_dir


def check_layout(rows, shards):
    places = defaultdict(list)
    for r in rows:
        places[r.shard].append(r.slot)
    counts = [len(places[i]) for i in range(shards)]
    assert max(counts) - min(counts) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())


def test_shards_are_even_and_match_the_mixture(spark):
    docs = spark.read.parquet(sf_dir("sf0.01") + "/documents.parquet")
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    rows = queries.mixed_shards(spark, sf_dir("sf0.01")).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    check_layout(rows, 40)
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 16, zlib.crc32(texts[r.doc_id])) for r in rows)
    whole = Counter(r.source for r in rows)
    for shard in range(40):
        own = Counter(r.source for r in rows if r.shard == shard)
        assert all(abs(own[name] - n / 40) < 2 for name, n in whole.items())


def test_result_ignores_partitioning_and_odd_rows(spark):
    rows = [(i % 7 or None, "t" * (i % 5), None if i % 3 else "s", 1) for i in range(90)] + [(9, None, "s", 1)] * 5
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shard int")
    once = sharding.interleaved_shards(docs, shards=8).collect()
    check_layout(once, 8)
    again = sharding.interleaved_shards(docs.repartition(7), shards=8).collect()
    assert sorted(map(str, once)) == sorted(map(str, again))
    assert sharding.interleaved_shards(docs.limit(0)).count() == 0
    check_layout(sharding.interleaved_shards(docs.limit(3), shards=8).collect(), 8)
