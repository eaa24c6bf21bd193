"""Isolation Forest (Liu, Ting and Zhou, ICDM 2008) as a Spark job.

Fit
    Each tree needs psi = min(max_samples, n) rows drawn without replacement.
    A pool of at most ``n_trees * psi`` rows is taken in hash order of
    ``(seed, id)`` (a bounded top-k: every task keeps its own top-k, one task
    merges them).  The pool's size is fixed by the forest parameters, not by
    the batch, so it is shipped to the tasks that grow the trees; each tree
    draws its psi rows from the pool without replacement with a generator
    seeded by (seed, tree_id), so each tree's sample is a uniform sample of
    the batch and nothing depends on partitioning.  The node table has at
    most ``n_trees * (2 * psi - 1)`` rows.

Score
    The node table is shipped to executors with the scoring function and
    evaluated by a vectorised pandas UDF: ``raw = -2^(-mean(h) / c(psi))``
    with ``h = depth + c(leaf size)``.  The offset is the linearly
    interpolated ``contamination`` quantile of ``raw``, selected by counting
    (``quantiles``), so no task holds the scores of a batch.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import IFOREST_NODES
from ..session import materialize
from .features import FEATURE_COLUMNS
from .quantiles import exact_quantiles

EULER_GAMMA = 0.5772156649
MIN_BATCH_ROWS = 10


def average_path_length(m):
    """c(m): expected path length of an unsuccessful BST search among m points."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    out[m == 2] = 1.0
    return out


def feature_vectors(features: DataFrame) -> DataFrame:
    """id plus the seven features as doubles, nulls as 0."""
    return features.select(
        "id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURE_COLUMNS])


def _grow_tree(tree_id: int, ids: np.ndarray, X: np.ndarray, max_depth: int, seed: int) -> pd.DataFrame:
    order = np.argsort(ids, kind="stable")
    X = X[order]
    rng = np.random.default_rng([seed, tree_id])
    rows = []
    stack = [(0, np.arange(len(X)), 0)]
    next_id = 1
    while stack:
        node_id, idx, depth = stack.pop()
        feature = threshold = left = right = None
        if depth < max_depth and len(idx) > 1:
            sub = X[idx]
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            usable = np.flatnonzero(hi > lo)
            if usable.size:
                feature = int(rng.choice(usable))
                threshold = float(rng.uniform(lo[feature], hi[feature]))
                go_left = sub[:, feature] <= threshold
                left, right = next_id, next_id + 1
                next_id += 2
                stack.append((right, idx[~go_left], depth + 1))
                stack.append((left, idx[go_left], depth + 1))
        rows.append((tree_id, node_id, feature, threshold, left, right, depth, len(idx)))
    return pd.DataFrame(rows, columns=[f.name for f in IFOREST_NODES.fields])


def sample_pool(vec: DataFrame, n_trees: int, psi: int, seed: int, n_rows: int) -> pd.DataFrame:
    """The rows every tree samples from: the ``n_trees * psi`` smallest hashes of (seed, id).

    Rows are first kept only when their hash, read as a fraction of the hash
    range, is under a threshold sized for about four pools, so the final
    top-k merges a few pools' worth of rows rather than k rows per task.
    The threshold only widens if too few rows pass, so the pool is exactly
    the k smallest hashes.  Its size does not grow with the batch.
    """
    k = n_trees * psi
    hashed = vec.withColumn("_h", F.xxhash64(F.lit(seed), F.col("id")))
    frac = min(1.0, 4.0 * k / max(n_rows, 1))
    while True:
        kept = hashed
        if frac < 1.0:
            kept = hashed.where(F.col("_h").cast("double") / F.lit(2.0 ** 64) + F.lit(0.5) < F.lit(frac))
        pool = kept.orderBy("_h", "id").limit(k).drop("_h").toPandas()
        if len(pool) >= min(k, n_rows) or frac >= 1.0:
            return pool.sort_values("id", kind="stable").reset_index(drop=True)
        frac = min(1.0, frac * 4)


def fit_iforest(features: DataFrame, n_trees: int = 100, max_samples: int = 256,
                seed: int = 42, n_rows: int | None = None) -> DataFrame:
    """Node table ``(tree_id, node_id, feature, threshold, left_id, right_id, depth, n_samples)``.

    ``features`` must carry ``id`` and the seven feature columns.  Returns an
    empty table for batches under ten rows.  Trees are grown in parallel, a
    few per task; each draws its ``psi`` rows from the shared pool with a
    generator seeded by (seed, tree_id), so the forest does not depend on how
    the batch is partitioned.
    """
    spark = features.sparkSession
    vec = feature_vectors(features)
    n = vec.count() if n_rows is None else n_rows
    if n < MIN_BATCH_ROWS:
        return spark.createDataFrame([], IFOREST_NODES)
    psi = min(max_samples, n)
    max_depth = int(math.ceil(math.log2(max(psi, 2))))
    pool = sample_pool(vec, n_trees, psi, seed, n)
    ids = pool["id"].to_numpy()
    X = pool[FEATURE_COLUMNS].to_numpy(dtype=float)

    def grow(batches):
        for b in batches:
            for tree_id in b["tree_id"].tolist():
                pick = np.sort(np.random.default_rng([seed, tree_id, 1]).choice(len(ids), size=psi, replace=False))
                yield _grow_tree(int(tree_id), ids[pick], X[pick], max_depth, seed)

    trees = spark.range(n_trees).select(F.col("id").cast("int").alias("tree_id"))
    return trees.repartition(min(n_trees, spark.sparkContext.defaultParallelism)).mapInPandas(grow, IFOREST_NODES)


class ForestModel:
    """Dense per-tree arrays for vectorised scoring."""

    def __init__(self, nodes: pd.DataFrame, psi: int):
        nodes = nodes.sort_values(["tree_id", "node_id"])
        trees = sorted(nodes["tree_id"].unique())
        width = int(nodes["node_id"].max()) + 1
        n_trees = len(trees)
        self.feature = np.full((n_trees, width), -1, dtype=np.int64)
        self.threshold = np.zeros((n_trees, width))
        self.left = np.zeros((n_trees, width), dtype=np.int64)
        self.right = np.zeros((n_trees, width), dtype=np.int64)
        self.leaf_value = np.zeros((n_trees, width))
        pos = {t: i for i, t in enumerate(trees)}
        t_idx = nodes["tree_id"].map(pos).to_numpy()
        n_idx = nodes["node_id"].to_numpy()
        internal = nodes["feature"].notna().to_numpy()
        self.feature[t_idx[internal], n_idx[internal]] = nodes["feature"].to_numpy()[internal].astype(np.int64)
        self.threshold[t_idx[internal], n_idx[internal]] = nodes["threshold"].to_numpy()[internal]
        self.left[t_idx[internal], n_idx[internal]] = nodes["left_id"].to_numpy()[internal].astype(np.int64)
        self.right[t_idx[internal], n_idx[internal]] = nodes["right_id"].to_numpy()[internal].astype(np.int64)
        leaf = ~internal
        self.leaf_value[t_idx[leaf], n_idx[leaf]] = (
            nodes["depth"].to_numpy()[leaf] + average_path_length(nodes["n_samples"].to_numpy()[leaf]))
        self.max_depth = int(nodes["depth"].max())
        self.n_trees = n_trees
        self.c_psi = float(average_path_length(np.array([psi]))[0])

    def raw_scores(self, X: np.ndarray) -> np.ndarray:
        """Raw score of each row; each distinct vector is scored once, so equal rows score equally."""
        if X.shape[0] == 0:
            return np.zeros(0)
        uniq, inverse = np.unique(X, axis=0, return_inverse=True)
        return self._raw_scores_distinct(uniq)[inverse.ravel()]

    def _raw_scores_distinct(self, X: np.ndarray) -> np.ndarray:
        n = X.shape[0]
        cols = np.arange(n)
        Xt = np.ascontiguousarray(X.T)
        total = np.zeros(n)
        for t in range(self.n_trees):
            feature, threshold = self.feature[t], self.threshold[t]
            left, right = self.left[t], self.right[t]
            node = np.zeros(n, dtype=np.int64)
            for _ in range(self.max_depth):
                f = feature[node]
                internal = f >= 0
                if not internal.any():
                    break
                values = Xt[np.where(internal, f, 0), cols]
                step = np.where(values <= threshold[node], left[node], right[node])
                node = np.where(internal, step, node)
            total += self.leaf_value[t][node]
        return -np.power(2.0, -(total / self.n_trees) / self.c_psi)


def raw_score_udf(nodes: DataFrame | pd.DataFrame, psi: int):
    """A pandas UDF computing the raw score ``-2^(-mean(h)/c(psi))`` of seven feature columns.

    ``nodes`` is the fitted node table, bounded by the forest size; it is
    collected once and shipped inside the function.
    """
    pdf = nodes.toPandas() if isinstance(nodes, DataFrame) else nodes
    model = ForestModel(pdf, psi)

    @F.pandas_udf(T.DoubleType())
    def raw_score(*cols: pd.Series) -> pd.Series:
        X = np.column_stack([c.to_numpy(dtype=float) for c in cols])
        return pd.Series(model.raw_scores(X))

    return raw_score


def _vector_columns():
    return [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FEATURE_COLUMNS]


def with_iforest_scores(features: DataFrame, n_trees: int = 100, max_samples: int = 256,
                        seed: int = 42, contamination: float = 0.1) -> DataFrame:
    """``features`` plus ``anomaly_score`` and ``is_anomaly`` (null under ten rows).

    ``features`` should be materialized (a Parquet table).  Each row is scored
    once, map-side, and stored with its raw score; the offset is then selected
    from that column alone.
    """
    n = features.count()
    if n < MIN_BATCH_ROWS:
        return (features.withColumn("anomaly_score", F.lit(None).cast("double"))
                        .withColumn("is_anomaly", F.lit(None).cast("int")))
    nodes = fit_iforest(features.select("id", *FEATURE_COLUMNS), n_trees, max_samples, seed, n_rows=n)
    raw_score = raw_score_udf(nodes, min(max_samples, n))
    scored = materialize(features.withColumn("anomaly_score", raw_score(*_vector_columns())), "raw-scores")
    offset = exact_quantiles(scored, "anomaly_score", [contamination]).first()["value"]
    return (scored.withColumn("anomaly_score", F.col("anomaly_score") - F.lit(offset))
                  .withColumn("is_anomaly", (F.col("anomaly_score") < 0).cast("int")))


def iforest_scores(features: DataFrame, n_trees: int = 100, max_samples: int = 256,
                   seed: int = 42, contamination: float = 0.1) -> DataFrame:
    """(id, anomaly_score, is_anomaly) for every feature row."""
    vec = materialize(features.select("id", *FEATURE_COLUMNS), "iforest-features")
    return with_iforest_scores(vec, n_trees, max_samples, seed, contamination).select(
        "id", "anomaly_score", "is_anomaly")
