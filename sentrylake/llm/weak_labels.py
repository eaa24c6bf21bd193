"""Text quality from weak labels: heuristic labellers, weighed by EM, train a linear scorer.

Overlapping heuristics each vote good, poor or abstain.  No label is given:
expectation-maximisation (Dawid and Skene, 1979) estimates how accurate every
labeller is from how they agree, and so how likely each pattern of votes comes
from a good text.  These posteriors then train a linear scorer on hashed text
features, which also judges texts on which the labellers abstain or disagree.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import SPACE, WORD, stored
from .terms import flat_rows, row_sums

BUCKETS = 1 << 16
TRAINING_ROWS = 20_000
POOR, ABSTAIN, GOOD = -1, 0, 1
RUNS = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+")

# A word that is said again at once.
ECHO = r"(?<!\S)(\S++)(?=\s++\1(?!\S))"


def votes(text_col: str = "text") -> dict[str, Column]:
    """The heuristic labellers: 1 for good, -1 for poor, 0 to abstain."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    chars = F.greatest(F.char_length(text), F.lit(1))
    words = F.regexp_count(text, F.lit(WORD))

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / chars

    def vote(poor: Column, good: Column) -> Column:
        return F.when(poor, POOR).when(good, GOOD).otherwise(ABSTAIN)

    distinct = F.size(F.array_distinct(F.split(text, SPACE))) / F.greatest(words, F.lit(1))
    upper, lower = share(r"\p{Lu}"), share(r"\p{Ll}")
    echoes = F.regexp_count(text, F.lit(ECHO))
    symbols, ends = share(r"[#*$%&|<>{}=~^]"), F.regexp_count(text, F.lit(r"[.!?](?:\s|$)"))
    return {
        "symbols": vote(symbols > 0.05, symbols < 0.005),
        "letter_case": vote(upper > lower, upper < lower * 0.2),
        "variety": vote((words > 30) & (distinct < 0.3), (words > 30) & (distinct > 0.4)),
        "sentences": vote((words > 40) & (ends * 60 < words), (ends > 0) & (ends * 40 > words)),
        "letters": vote(upper + lower < 0.6, upper + lower > 0.72),
        "repeated_marks": vote(F.regexp_count(text, F.lit(r"([!?*#$%&|])\1")) * 20 > words,
                               ~text.rlike(r"([!?*#$%&|])\1")),
        "echoes": vote(echoes * 10 > words, (words > 0) & (echoes * 50 < words)),
    }


@dataclass
class Accuracies:
    """Share of good texts, and per labeller the chance of each vote given a poor and a good text."""

    good: float
    chances: np.ndarray  # labeller, class (poor, good), vote (poor, abstain, good)

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Probability of a good text for each row of votes."""
        score = np.log([1 - self.good, self.good]) + np.zeros((len(patterns), 2))
        for labeller, chances in enumerate(self.chances):
            score += np.log(chances[:, patterns[:, labeller] + 1]).T
        return 1 / (1 + np.exp(np.clip(score[:, 0] - score[:, 1], -500, 500)))


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> Accuracies:
    """EM over distinct vote patterns and how many texts show them.

    It starts with texts that two labellers call poor as poor, which also fixes
    which class is the good one.  Poor texts differ in their faults, so a majority
    would only find those with most of them.
    """
    good = 1 / (1 + np.exp(4.0 * (patterns == POOR).sum(axis=1) - 6))
    found = None
    for _ in range(rounds):
        before = good
        chances = np.ones((patterns.shape[1], 2, 3))  # one made-up text per cell keeps chances above zero
        for labeller in range(patterns.shape[1]):
            for vote in range(3):
                own = patterns[:, labeller] == vote - 1
                chances[labeller, :, vote] += (counts * (1 - good))[own].sum(), (counts * good)[own].sum()
        chances /= chances.sum(axis=2, keepdims=True)
        found = Accuracies(float(((counts * good).sum() + 1) / (counts.sum() + 2)), chances)
        good = found.posterior(patterns)
        if np.abs(good - before).max(initial=0) < 1e-6:
            break
    return found


def shape_features(text: str, buckets: int = BUCKETS) -> np.ndarray:
    """Hashed features of how a text is written: shares of kinds of runs, in steps."""
    runs = RUNS.findall(text)
    total = max(len(runs), 1)
    kinds: dict[str, int] = {}
    for run in runs:
        kind = ("digits" if run[0].isdigit() else run[:3] if not run[0].isalpha()
                else "upper" if run.isupper() and len(run) > 1 else "title" if run[0].isupper() else "lower")
        kinds[kind] = kinds.get(kind, 0) + 1
    named = [f"{kind}:{min(int(np.log2(count / total) + 12), 12)}" for kind, count in kinds.items()]
    named.append(f"distinct:{int(10 * len(set(runs)) / total)}")
    named.append(f"length:{len(runs).bit_length()}")
    words = text.split()
    named.append(f"echoes:{int(10 * sum(map(eq, words, words[1:])) / max(len(words), 1))}")
    return np.unique([crc32(name.encode()) % buckets for name in named])


def fit_linear(rows: list[np.ndarray], goal: np.ndarray, buckets: int = BUCKETS, steps: int = 300,
               rate: float = 0.1, decay: float = 1e-4) -> np.ndarray:
    """Weights (the last one is the bias) of a logistic scorer for soft labels, by full-batch Adam steps."""
    weights, first, second = (np.zeros(buckets + 1) for _ in range(3))
    if not rows:
        return weights
    flat, begins = flat_rows(rows)
    sizes = np.diff(np.append(begins, len(flat)))
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-row_sums(weights[flat], begins) - weights[-1])) - goal
        slope = np.append(np.bincount(flat, np.repeat(error, sizes), buckets), error.sum()) / len(rows) + decay * weights
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        weights = weights - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return weights


def quality_scores(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                   max_rows: int = TRAINING_ROWS, seed: int = 0) -> DataFrame:
    """``docs`` without its texts, with ``posterior`` from the labellers and ``quality``, the scorer's
    probability of a good text.

    Every text is read once: its votes and features are stored, and all later
    steps read those.  Accuracies are estimated from the votes on all rows: the
    driver gets counts per vote pattern, of which there are at most
    ``3 ** labellers``.  The scorer learns from at most ``max_rows`` rows, drawn by
    a seeded hash of id and text.  Null texts count as empty, and input columns
    named like the results are replaced.
    """
    named = votes(text_col)
    kept = [name for name in docs.columns if name not in (text_col, "posterior", "quality")]

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shape_features(text).astype(np.int64).tobytes())

    seen = stored(docs.select(*kept, F.array(*named.values()).cast("array<int>").alias("_votes"),
                              F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("_draw"),
                              features(F.coalesce(F.col(text_col), F.lit(""))).alias("_features")), "text-votes")
    found = seen.groupBy("_votes").count().collect()
    patterns = np.array([r["_votes"] for r in found], np.int64).reshape(-1, len(named))
    counts = np.array([r["count"] for r in found], float)
    posterior = estimate(patterns, counts).posterior(patterns)
    table = {tuple(p): float(q) for p, q in zip(patterns.tolist(), posterior)}

    drawn = seen.select("_features", "_votes", "_draw").orderBy("_draw", "_features").limit(max_rows).collect()
    weights = fit_linear([np.frombuffer(r["_features"], np.int64) for r in drawn],
                         np.array([table[tuple(r["_votes"])] for r in drawn]))

    @F.pandas_udf("posterior double, quality double")
    def judge(rows: pd.Series, given: pd.Series) -> pd.DataFrame:
        flat, begins = flat_rows([np.frombuffer(row, np.int64) for row in rows])
        margin = row_sums(weights[flat], begins) + weights[-1]
        return pd.DataFrame({"posterior": [table[tuple(p)] for p in given], "quality": 1 / (1 + np.exp(-margin))})

    return (seen.withColumn("_judged", judge("_features", "_votes"))
            .select(*kept, "_judged.posterior", "_judged.quality"))
