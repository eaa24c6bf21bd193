"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight, each term has a small factor vector, and every pair of terms
in a text adds the product of their vectors (Rendle, "Factorization Machines",
ICDM 2010).  The model can therefore learn that an insult counts for more next
to the mention of a group, which a sum of weights cannot express.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .terms import flat_rows, hashed_terms, row_sums
from .worker_memory import release, tidy

BUCKETS = 1 << 20
TRAINING_ROWS = 20_000
TERMS_KEPT = 4096
# Chi-square statistic a term must reach: about one in 20 million unrelated terms does.
EVIDENCE = 28.0
FACTORS = 4
THRESHOLD = 0.3


@dataclass
class FactorizationMachine:
    """``columns`` maps a term number to its row in ``weights`` and ``factors``, or to -1."""

    columns: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, rows: list[np.ndarray]) -> np.ndarray:
        """``rows`` hold the model's own columns."""
        flat, begins = flat_rows(rows)
        return (self.bias + row_sums(self.weights[flat], begins)
                + _pairs(self.factors[flat], begins)[0])

    def score(self, texts: list[str]) -> np.ndarray:
        rows = [self.columns[hashed_terms(text, len(self.columns))] for text in texts]
        return 1 / (1 + np.exp(-self.margin([row[row >= 0] for row in rows])))


def _pairs(factors: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum over all pairs in linear time: half of (squared sum - sum of squares)."""
    total = row_sums(factors, begins)
    return ((total ** 2).sum(axis=1) - row_sums((factors ** 2).sum(axis=1), begins)) / 2, total


def telling_terms(rows: list[np.ndarray], labels: np.ndarray, keep: int, buckets: int = BUCKETS) -> np.ndarray:
    """The ``keep`` terms whose presence depends most on the label, if it clearly does."""
    seen, positive = np.zeros(buckets), np.zeros(buckets)
    for row, label in zip(rows, labels):  # a row holds each of its terms once
        seen[row] += 1
        positive[row] += label
    share = labels.mean()
    expected = seen * share
    score = (positive - expected) ** 2 / np.maximum(expected * (1 - share), 1e-9)
    often = np.flatnonzero((seen >= 5) & (score >= EVIDENCE))
    return np.sort(often[np.argsort(-score[often], kind="stable")[:keep]])


def fit(rows: list[np.ndarray], labels: np.ndarray, buckets: int = BUCKETS, keep: int = TERMS_KEPT,
        factors: int = FACTORS, epochs: int = 20, batch: int = 64, rate: float = 0.03, decay: float = 2e-5,
        seed: int = 0) -> FactorizationMachine:
    """Train on term rows by Adam steps on the log loss with weight decay; without both labels, scores are constant."""
    labels = labels.astype(float)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    terms = telling_terms(rows, labels, keep, buckets) if 0 < labels.sum() < len(labels) else np.empty(0, np.int64)
    columns = np.full(buckets, -1, np.int32)
    columns[terms] = np.arange(len(terms))
    rng = np.random.default_rng(seed)
    model = FactorizationMachine(columns, float(np.log(share / (1 - share))), np.zeros(len(terms)),
                                 rng.normal(0, 0.02, (len(terms), factors)))
    if not len(terms):
        return model
    own = [row[row >= 0] for row in (columns[row] for row in rows)]
    # Start from each term's own log odds, so that rare but certain terms count at once.
    sizes = [len(row) for row in own]
    seen = np.bincount(np.concatenate(own), minlength=len(terms))
    positive = np.bincount(np.concatenate(own), np.repeat(labels, sizes), len(terms))
    model.weights = (np.log((positive + 0.5) / (labels.sum() + 1))
                     - np.log((seen - positive + 0.5) / (len(labels) - labels.sum() + 1)))
    table = np.column_stack((model.weights, model.factors))
    first, second, steps = np.zeros_like(table), np.zeros_like(table), 0
    bias_first = bias_second = 0.0
    for _ in range(epochs):
        for some in np.array_split(rng.permutation(len(own)), max(1, len(own) // batch)):
            model.weights, model.factors = table[:, 0], table[:, 1:]
            flat, begins = flat_rows([own[i] for i in some])
            sizes = np.diff(np.append(begins, len(flat)))
            pairs, total = _pairs(model.factors[flat], begins)
            margin = model.bias + row_sums(model.weights[flat], begins) + pairs
            error = 1 / (1 + np.exp(-margin)) - labels[some]
            each = np.repeat(error, sizes)[:, None]
            slope = np.column_stack((each, each * (np.repeat(total, sizes, axis=0) - model.factors[flat])))
            gradient = decay * table
            for column in range(table.shape[1]):
                gradient[:, column] += np.bincount(flat, slope[:, column], len(terms)) / len(some)
            steps += 1
            first = 0.9 * first + 0.1 * gradient
            second = 0.999 * second + 0.001 * gradient ** 2
            even, odd = 1 - 0.9 ** steps, 1 - 0.999 ** steps
            table = table - rate * (first / even) / (np.sqrt(second / odd) + 1e-8)
            bias_first = 0.9 * bias_first + 0.1 * error.mean()
            bias_second = 0.999 * bias_second + 0.001 * error.mean() ** 2
            model.bias -= rate * (bias_first / even) / (np.sqrt(bias_second / odd) + 1e-8)
    model.weights, model.factors = table[:, 0].copy(), table[:, 1:].copy()
    return model


def term_rows(rows: DataFrame, buckets: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashed terms and labels of ``rows(text, label)``, worked out on the executors."""
    def run(batches):
        for batch in batches:
            terms = [hashed_terms(text or "", buckets).astype(np.int32).tobytes()
                     for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.binary()), batch.column(1)], names=["terms", "label"])

    found = rows.mapInArrow(tidy(run), "terms binary, label int").toArrow()
    return [np.frombuffer(terms, np.int32) for terms in found["terms"].to_pylist()], found["label"].to_numpy()


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
          text_col: str = "text", max_rows: int = TRAINING_ROWS, seed: int = 0) -> FactorizationMachine:
    """Fit on at most ``max_rows`` labelled documents, drawn by a seeded hash of their id.

    Rows without an id, a text or a label teach nothing.  Only the drawn rows'
    term numbers reach the driver.
    """
    drawn = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
             .groupBy(id_col).agg(F.max(F.col(label_col).cast("int")).alias("label"))
             .orderBy(F.xxhash64(F.lit(seed), id_col), id_col).limit(max_rows))
    rows = docs.where(F.col(text_col).isNotNull()).select(id_col, F.col(text_col).alias("text"))
    # At most ``max_rows`` ids and labels are broadcast.
    chosen = rows.join(F.broadcast(drawn), id_col).select("text", "label")
    terms, marks = term_rows(chosen, BUCKETS)
    order = sorted(range(len(terms)), key=lambda i: (terms[i].tobytes(), marks[i]))  # whatever the partitioning
    model = fit([terms[i] for i in order], marks[order] if order else np.empty(0), seed=seed)
    del terms
    release()
    return model


def with_scores(docs: DataFrame, model: FactorizationMachine, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability of a toxic label; null texts are scored as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scores = pd.Series(model.score([text or "" for text in texts]))
        release()
        return scores

    return docs.withColumn(name, score(F.col(text_col)))
