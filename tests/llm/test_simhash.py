import random

import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from sentrylake.llm import queries, simhash
from sentrylake.operators.components import smallest_reachable
from tests.conftest import sf_dir

SPACES = " \t\n\r\x0b\x0c"


def plain_simhash(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = "".join(" " if c in SPACES else c for c in lowered).split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(prints))]


@given(st.text(alphabet="aB c\tÄé\x1c\x85\n", max_size=60))
def test_fingerprint_matches_plain_statement(text):
    assert simhash.simhash(text.encode()) == plain_simhash(text)


@settings(max_examples=300)
@given(st.sets(st.integers(0, 63), max_size=3), st.integers(0, 1))
def test_every_difference_within_the_radius_is_free_in_some_mask(bits, turn):
    change = sum(1 << b for b in bits)
    assert any(change & mask == 0 for mask in simhash.covering_masks(3, turn))


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    texts = [None, "", " \n", "one", "One", "one two"]
    for _ in range(40):
        base = rng.choices(words, k=rng.randint(3, 80))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"))
    prints = [plain_simhash(t) for t in texts]
    want = plain_groups(prints)
    assert {r.doc_id: (r.fingerprint & (2**64 - 1), r.component_id) for r in got.collect()} == {
        i: (prints[i], want[i]) for i in range(len(texts))}


def test_large_buckets_keep_their_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 4)
    rng = random.Random(9)
    prints = sorted({sum(1 << b for b in rng.sample(range(20), rng.randint(0, 3))) for _ in range(400)}
                    | {rng.getrandbits(64) for _ in range(50)})
    table = spark.createDataFrame([(simhash._signed(p),) for p in prints], "fingerprint long")
    roots = {r.node: r.root for r in smallest_reachable(simhash.close_fingerprints(table)).collect()}
    want = plain_groups(prints)
    got = [roots.get(simhash._signed(p), simhash._signed(p)) for p in prints]
    assert len(set(zip(want, got))) == len(set(want)) == len(set(got))


def test_chain_reaches_its_smallest_node(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3)],
                                  "node long, other long")
    roots = {r.node: r.root for r in smallest_reachable(links).collect()}
    assert roots == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_empty_repeated_and_nameless_rows(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(3, "a b c d"), (3, "a b c d"), (5, "A B C D"), (None, "a b c d"), (8, "other words here now")]
    docs = spark.createDataFrame(rows, schema)
    assert sorted(r.component_id for r in simhash.near_duplicates(docs).collect()) == [3, 3, 3, 3, 8]
    kept = [r.doc_id for r in simhash.one_per_group(docs).collect()]
    assert sorted(kept, key=str) == [3, 8, None]


def test_job_covers_every_document(spark):
    rows = queries.near_duplicate_groups(spark, sf_dir("sf0.001")).collect()
    assert len(rows) == spark.read.parquet(sf_dir("sf0.001") + "/documents.parquet").count()
    assert all(len(r.fingerprint) == 16 for r in rows)


def test_other_texts_under_one_id_stay(spark):
    rows = [(3, "a b c d", 1), (3, "totally other words here", 2), (3, "a b c d", 3), (4, "a b c d", 4), (None, "a b c d", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    kept = sorted((str(r.doc_id), r.text) for r in simhash.one_per_group(docs).collect())
    assert kept == [("3", "a b c d"), ("3", "totally other words here"), ("None", "a b c d")]
