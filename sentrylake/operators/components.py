"""Connected components of an undirected link table, by star contraction.

Alternates the two star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014): every round re-links nodes to the smallest node
they know, until each component is one star around its smallest node.

The centre of a giant component has most of its links.  Nodes with more than a
thousandth of all links number two thousand at most, so they are looked up in a
broadcast table, and the others spread evenly over a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..session import materialize

BUSY_SHARE = 1000


def _with_smallest(links: DataFrame, n_links: int) -> DataFrame:
    """``links`` with ``least``, the smallest node linked to ``node``."""
    least = links.groupBy("node").agg(F.min("other").alias("least"), F.count(F.lit(1)).alias("n"))
    busy = F.col("n") * BUSY_SHARE > n_links
    near = links.join(F.broadcast(least.where(busy).select("node", F.col("least").alias("_busy"))), "node", "left")
    return (near.where("_busy is not null").select("node", "other", F.col("_busy").alias("least"))
            .unionByName(near.where("_busy is null").drop("_busy").join(least.where(~busy).drop("n"), "node")))


def _large_star(links: DataFrame, n_links: int) -> DataFrame:
    """Every larger neighbour of a node moves to the smallest node that the node knows."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (_with_smallest(both, 2 * n_links).where("other > node")
            .select(F.col("other").alias("node"), F.least("least", "node").alias("other")).distinct())


def _small_star(links: DataFrame, n_links: int) -> DataFrame:
    """Every smaller neighbour of a node, and the node itself, move to the smallest of them."""
    near = _with_smallest(links, n_links)
    return near.select(F.inline(F.array(
        F.struct("node", F.col("least").alias("other")),
        F.struct(F.col("other").alias("node"), F.col("least").alias("other"))))).where("node <> other").distinct()


def smallest_reachable(links: DataFrame, store: Callable[[DataFrame, str], DataFrame] = materialize) -> DataFrame:
    """(node, root) for every node of ``links(node, other)``; roots lead to themselves.

    Both columns have one type that can be ordered.  Self-links and repeated
    links are allowed, null ends are ignored, and an empty table gives an empty
    result.  ``store(df, name)`` keeps each round's links on shared storage.
    """
    links = (links.where("node is not null and other is not null and node <> other")
             .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct())
    mark = None
    while True:
        seen = Observation()
        state = links if mark is None else _small_star(_large_star(links, mark[0]), mark[0])
        links = store(state.observe(seen, F.count(F.lit(1)).alias("links"),
                                    F.sum(F.xxhash64("node", "other").cast("decimal(38,0)")).alias("sum")), "components")
        now = (seen.get["links"], seen.get["sum"])
        if now == mark or now[0] == 0:
            break
        mark = now
    roots = links.select(F.col("other").alias("node")).distinct().withColumn("root", F.col("node"))
    return links.select("node", F.col("other").alias("root")).unionByName(roots)
