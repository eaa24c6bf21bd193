import math

import numpy as np
import pytest

from sentrylake.llm import cover_tree, queries
from tests.conftest import sf_dir


def brute(rows, queries_of, k=5):
    vectors = {i: np.array([math.floor(256 * x) for x in v]) for i, v in rows}
    found = []
    for q in filter(queries_of, vectors):
        best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))[:k]
        found += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(found)


@pytest.mark.parametrize("spread", [0.01, 0.3])
def test_search_matches_brute_force_and_prunes(spread, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    vectors = np.floor(256 * (centres[rng.integers(0, 12, 3000)] + spread * rng.normal(size=(3000, 8))))
    compared = []
    plain = cover_tree.Search._compare
    monkeypatch.setattr(cover_tree.Search, "_compare", lambda self, a, b: (compared.append(len(a) * len(b)), plain(self, a, b)))
    ids = np.arange(3000)
    search = cover_tree.Search(vectors[::50], ids[::50], vectors, ids, 5)
    scores = vectors[::50] @ vectors.T
    scores[np.arange(60), ids[::50]] = -np.inf
    assert (search.ids == np.lexsort((np.broadcast_to(ids, scores.shape), -scores), axis=1)[:, :5]).all()
    assert sum(compared) < (0.5 if spread < 0.1 else 1.01) * 60 * 3000


def test_whole_table(spark, monkeypatch):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(sf_dir("sf0.01") + "/embeddings.parquet").collect()]
    want = brute(rows, lambda i: i % 50 == 0)
    assert sorted(map(tuple, queries.nearest_vectors(spark, sf_dir("sf0.01")).collect())) == want
    monkeypatch.setattr(cover_tree, "CANDIDATE_BLOCK", 100)
    monkeypatch.setattr(cover_tree, "QUERY_BLOCK", 4)
    assert sorted(map(tuple, queries.nearest_vectors(spark, sf_dir("sf0.01")).collect())) == want


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.5], 1), (1, [1.0, 0.5], 1), (2, [1.0, 0.5], 1), (3, None, 1), (4, [None, 1.0], 1), (None, [1.0, 1.0], 1),
            (5, [float("nan"), 1.0], 1), (6, [float("inf"), 1.0], 1), (7, [-0.001, 0.0], 1), (8, [3.0], 1), (1, [1.0, 0.5], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    good = [(i, v) for i, v, s in rows if i in (0, 1, 2, 7, 8) and s == 1]
    found = cover_tree.top_inner_products(table, lambda i: i % 2 == 0)
    assert sorted(map(tuple, found.collect())) == brute(good, lambda i: i % 2 == 0)
    assert cover_tree.top_inner_products(table.limit(0), lambda i: i % 2 == 0).count() == 0


def test_whole_cells_are_skipped_on_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = 4 * rng.normal(size=(10, 8))
    points = centres[rng.integers(0, 10, 2000)] + 0.02 * rng.normal(size=(2000, 8))
    rows = [(i, [float(x) for x in np.float32(point)]) for i, point in enumerate(points)] + [(5000 + i, [1.0, 0.5 * i]) for i in range(9)]
    monkeypatch.setattr(cover_tree, "CANDIDATE_BLOCK", 50)
    monkeypatch.setattr(cover_tree, "QUERY_BLOCK", 8)
    plain, shares = cover_tree._meeting_cells, []

    def counted(cells, centres):
        pairs, n = plain(cells, centres), {(c["length"], c["cell"]): c for c in cells}
        met = sum(n[length, a]["n_queries"] * n[length, b]["n"] for length, a, b in pairs if length == 8)
        shares.append(met / (2000 * 40))
        return pairs

    monkeypatch.setattr(cover_tree, "_meeting_cells", counted)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = cover_tree.top_inner_products(table, lambda i: i % 50 == 0)
    assert sorted(map(tuple, found.collect())) == brute(rows, lambda i: i % 50 == 0)
    assert shares[0] < 0.5
