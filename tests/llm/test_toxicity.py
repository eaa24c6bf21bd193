import random

import numpy as np

from sentrylake.llm import queries, toxicity
from sentrylake.llm.terms import text_terms
from tests.conftest import sf_dir


def test_margin_adds_every_pair():
    rng = np.random.default_rng(0)
    model = toxicity.FactorizationMachine(np.arange(9), 0.3, rng.normal(size=9), rng.normal(size=(9, 3)))
    rows = [np.array([0, 2, 5]), np.array([], int), np.array([7])]
    want = [0.3 + sum(model.weights[r]) + sum(model.factors[i] @ model.factors[j] for i in r for j in r if i < j)
            for r in rows]
    assert np.allclose(model.margin(rows), want)


def test_learns_an_interaction_that_weights_cannot_express():
    """Made-up texts: an insult word counts only together with a group word."""
    rng = random.Random(1)
    rows, labels = [], []
    for _ in range(3000):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        rows.append(np.unique([1] * insult + [2] * group + rng.choices(range(10, 40), k=6)))
        labels.append(insult and group)
    model = toxicity.fit(rows, np.array(labels), buckets=64, epochs=40)
    found = model.margin([model.columns[r] for r in map(np.array, ([1, 2], [1], [2]))])
    assert found[0] > 1 and found[1] < -1 and found[2] < -1


def test_held_out_documents_are_ranked_well(spark):
    rows = queries.toxicity_scores(spark, sf_dir("sf0.1")).collect()
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(sf_dir("sf0.1") + "/labels.parquet").collect()}
    docs = {r.doc_id: r for r in spark.read.parquet(sf_dir("sf0.1") + "/documents.parquet").collect()}
    assert len(rows) == len(docs)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    held = [(r.predicted, labels[r.doc_id], set(text_terms(docs[r.doc_id].text or "")))
            for r in rows if r.held_out and r.doc_id in labels]
    # Labels of these tables also mark texts at random; only insults can be learnt.
    insults = set("idiot stupid worthless trash scum moron loser clown disgusting".split())
    caught = [p for p, _, terms in held if terms & insults]
    false = [p for p, toxic, terms in held if not toxic and not terms & insults]
    assert np.mean(caught) > 0.95 and np.mean(false) < 0.01


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, 5), (1, "", 5), (None, "you idiot", 5)], "doc_id long, text string, label int")
    for rows in ([], [(1, None)], [(1, 1), (None, 0)]):
        labels = spark.createDataFrame(rows, "doc_id long, toxic int")
        model = toxicity.train(docs, labels)
        assert all(0 < r.score < 1 for r in toxicity.with_scores(docs, model).collect())
    assert toxicity.with_scores(docs.limit(0), model).count() == 0
