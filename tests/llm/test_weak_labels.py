import numpy as np

from sentrylake.llm import queries, weak_labels
from tests.conftest import sf_dir


def test_em_recovers_labeller_accuracies():
    """Votes drawn from known accuracies, made up for the test."""
    rng = np.random.default_rng(1)
    accuracy = np.array([0.95, 0.8, 0.7, 0.85])
    good = rng.random(20000) < 0.7
    right = rng.random((20000, 4)) < accuracy
    votes = np.where(right == good[:, None], 1, -1) * (rng.random((20000, 4)) < 0.8)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    found = weak_labels.estimate(patterns, counts.astype(float))
    assert abs(found.good - 0.7) < 0.03
    right_votes = found.chances[:, 1, 2] / (found.chances[:, 1, 2] + found.chances[:, 1, 0])
    assert np.abs(right_votes - accuracy).max() < 0.03


def test_scores_agree_with_labels_that_were_never_shown(spark):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(sf_dir("sf0.1") + "/labels.parquet").collect()}
    rows = queries.weak_label_quality(spark, sf_dir("sf0.1")).collect()
    assert len(rows) == spark.read.parquet(sf_dir("sf0.1") + "/documents.parquet").count()
    good = [r.kept for r in rows if labels.get(r.doc_id) == 1]
    poor = [r.kept for r in rows if labels.get(r.doc_id) == 0]
    assert np.mean(good) > 0.97 and np.mean(poor) < 0.1


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, 2), (1, "", 2), (1, "", 2), (2, "One plain sentence.", 2)],
                                 "doc_id long, text string, quality int")
    assert all(0 <= r.quality <= 1 for r in weak_labels.quality_scores(docs).collect())
    assert weak_labels.quality_scores(docs.limit(0)).count() == 0
