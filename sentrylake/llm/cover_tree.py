"""Exact top-k inner products by a dual-tree search over cover trees.

Queries and candidates are each indexed by a cover tree.  For two nodes, the
inner product of any pair below them is at most that of their centres plus what
the covering radii allow; a pair of nodes is skipped when that bound is below
the worst k-th score of the node's queries (Curtin and Ram, "Dual-tree fast
exact max-kernel search", 2014).

The top level of both trees is shared by all tasks: a sample of the vectors are
the centres of cells, and every vector belongs to the nearest.  Queries first
search their own cell.  That gives each query a score to beat, and only those
cells whose bound reaches it meet, each pair in a task of its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

LEAF = 64
QUERY_LEAF = 8  # a node's worst query decides what it may skip
QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 16384
MOST_CELLS = 1024  # the tables of cells and of their pairs are held by the driver
FOUND = "query_id bigint, vec_id bigint, score bigint"


@dataclass
class Node:
    """``points`` are all rows below the node, which lie within ``radius`` of ``centre``."""

    centre: np.ndarray
    radius: float
    points: np.ndarray
    children: list["Node"] = field(default_factory=list)


def _distances(vectors: np.ndarray, squares: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """From one point to all of ``vectors``; whole-number components make the squares exact."""
    return np.sqrt(np.maximum(squares + centre @ centre - 2 * (vectors @ centre), 0))


def cover_tree(vectors: np.ndarray, leaf: int = LEAF, points: np.ndarray | None = None,
               centre: int | None = None) -> Node:
    """Split points among centres that cover them at half the radius and lie further apart than that.

    Points too spread out for a few centres to cover stay together in a leaf.
    """
    points = np.arange(len(vectors)) if points is None else points
    centre = points[0] if centre is None else centre
    own = vectors[points]
    squares = np.einsum("ij,ij->i", own, own)
    away = _distances(own, squares, vectors[centre])
    node = Node(vectors[centre], float(away.max()), points)
    if len(points) <= leaf or not node.radius:
        return node
    nearest, owner, centres = away, np.zeros(len(points), np.int64), [centre]
    while nearest.max() > node.radius / 2:
        if len(centres) * leaf > 2 * len(points):
            return node
        new = points[nearest.argmax()]
        distance = _distances(own, squares, vectors[new])
        closer = distance < nearest
        nearest, owner = np.where(closer, distance, nearest), np.where(closer, len(centres), owner)
        centres.append(new)
    node.children = [cover_tree(vectors, leaf, points[owner == i], c) for i, c in enumerate(centres)]
    return node


def highest_products(a: np.ndarray, a_radius: np.ndarray, b: np.ndarray, b_radius: np.ndarray) -> np.ndarray:
    """For every pair of balls, a bound on the inner product of any two points in them."""
    a_length, b_length = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    slack = np.outer(a_radius, b_length) + np.outer(a_length, b_radius) + np.outer(a_radius, b_radius)
    return a @ b.T + slack * (1 + 1e-9) + 1e-6


class Search:
    """Best ``k`` candidates of every query; ties go to the smaller id, a query never finds its own id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int,
                 to_beat: np.ndarray | None = None):
        self.queries, self.query_ids, self.rows, self.row_ids, self.k = queries, query_ids, rows, row_ids, k
        # Scores below these are of no use: other rows are known to reach them k times.
        self.to_beat = np.full(len(queries), -np.inf) if to_beat is None else to_beat
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        if len(queries) and len(rows):
            self._visit(cover_tree(queries, QUERY_LEAF), cover_tree(rows))

    @staticmethod
    def _bound(a: Node, b: Node) -> float:
        return float(highest_products(a.centre[None], np.array([a.radius]), b.centre[None], np.array([b.radius]))[0, 0])

    def _floor(self, queries: np.ndarray) -> np.ndarray:
        return np.maximum(self.scores[queries, -1], self.to_beat[queries])

    def _visit(self, a: Node, b: Node) -> None:
        if self._bound(a, b) < self._floor(a.points).min():
            return
        if not a.children and not b.children:
            self._compare(a.points, b.points)
        elif b.children and (not a.children or b.radius >= a.radius):
            for child in sorted(b.children, key=lambda node: -self._bound(a, node)):
                self._visit(a, child)
        else:
            for child in a.children:
                self._visit(child, b)

    def _compare(self, a: np.ndarray, b: np.ndarray) -> None:
        for at in range(0, len(b), 4096):
            some = b[at:at + 4096]
            scores = self.queries[a] @ self.rows[some].T
            scores[self.row_ids[some] == self.query_ids[a][:, None]] = -np.inf
            # Only scores that reach a query's k-th best so far, ties included, are sorted.
            floor = self._floor(a)
            if np.isinf(floor).any() and len(some) > self.k:
                floor = np.maximum(floor, np.partition(scores, -self.k, axis=1)[:, -self.k])
            query, row = np.nonzero((scores >= floor[:, None]) & (scores > -np.inf))
            owner = np.concatenate((np.repeat(np.arange(len(a)), self.k), query))
            ids = np.concatenate((self.ids[a].ravel(), self.row_ids[some][row]))
            found = np.concatenate((self.scores[a].ravel(), scores[query, row]))
            order = np.lexsort((ids, -found, owner))
            best = order[np.searchsorted(owner[order], np.arange(len(a)))[:, None] + np.arange(self.k)]
            self.scores[a], self.ids[a] = found[best], ids[best]


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as a matrix."""
    flat = pa.chunked_array([chunk.flatten() for chunk in column.chunks], pa.int64()).to_numpy()
    return flat.astype(float).reshape(len(column), len(flat) // max(len(column), 1))


def _search_blocks(k: int):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        search = Search(_vectors(queries["vector"]), queries["id"].to_numpy().astype(np.int64), _vectors(rows["row_vector"]),
                        rows["row_id"].to_numpy().astype(np.int64), k, queries["to_beat"].to_numpy().astype(float))
        query, rank = np.nonzero(np.isfinite(search.scores))
        return pa.table({"query_id": search.query_ids[query], "vec_id": search.ids[query, rank],
                         "score": search.scores[query, rank].astype(np.int64)})

    return run


def _nearest_centre(centres: dict[int, np.ndarray]):
    """Rows with the number of the nearest centre of their length, and the distance to it."""
    def run(batches):
        for batch in batches:
            lengths, cells, away = batch["length"].to_numpy(), np.zeros(len(batch), np.int32), np.zeros(len(batch))
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                vectors = _vectors(pa.chunked_array([batch["vector"].take(pa.array(own))]))
                squares = np.einsum("ij,ij->i", vectors, vectors)
                to_each = np.stack([_distances(vectors, squares, centre) for centre in centres[int(length)]])
                cells[own], away[own] = to_each.argmin(axis=0), to_each.min(axis=0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells), pa.array(away)],
                                             names=[*batch.schema.names, "cell", "away"])

    return run


def _in_cells(rows: DataFrame, n_rows: int) -> tuple[DataFrame, dict[int, np.ndarray]]:
    """``rows`` with their cells, and the centres by length of the vectors."""
    n_cells = min(-(-n_rows // CANDIDATE_BLOCK) or 1, MOST_CELLS)
    place = F.row_number().over(Window.partitionBy("length").orderBy(F.xxhash64("id"), "id"))
    drawn = rows.withColumn("_place", place).where(F.col("_place") <= n_cells).select("length", "vector", "_place").collect()
    centres: dict[int, list] = {}
    for r in sorted(drawn, key=lambda r: (r["length"], r["_place"])):
        centres.setdefault(r["length"], []).append(np.array(r["vector"], float))
    found = {length: np.stack(own) for length, own in centres.items()}
    fields = "id bigint, vector array<bigint>, length int, is_query boolean, cell int, away double"
    return stored(rows.mapInArrow(_nearest_centre(found), fields), "search-cells"), found


def _meeting_cells(cells: list, centres: dict[int, np.ndarray]) -> list[tuple[int, int, int]]:
    """(length, query cell, row cell) of the pairs in which some query may find a better row than it knows."""
    pairs = []
    for length, points in centres.items():
        own = sorted((c for c in cells if c["length"] == length), key=lambda c: c["cell"])
        asking = [c for c in own if c["n_queries"]]
        at, of = ([c["cell"] for c in side] for side in (asking, own))
        bounds = highest_products(points[at], np.array([c["query_radius"] for c in asking]),
                                  points[of], np.array([c["radius"] for c in own]))
        reached = bounds >= np.array([c["to_beat"] for c in asking])[:, None]
        pairs += [(length, at[i], of[j]) for i, j in zip(*np.nonzero(reached))]
    return pairs


def top_inner_products(table: DataFrame, is_query, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other rows for each row where ``is_query`` holds.

    Components become ``floor(scale * x)``.  Rows without an id, and vectors
    that are null or hold a null or non-finite component, take no part; rows
    that share an id count once, with their smallest vector.  Only vectors of
    one length are compared.  Scores must stay below 2^53.
    """
    spark = table.sparkSession
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(table.where(F.col(id_col).isNotNull() & usable)
                  .groupBy(F.col(id_col).cast("bigint").alias("id")).agg(F.min(vector_col).alias("vector"))
                  .select("id", F.transform("vector", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
                  .select("*", F.size("vector").alias("length"), is_query(F.col("id")).alias("is_query")), "search-vectors")
    placed, centres = _in_cells(rows, rows.count())
    query = F.col("is_query")
    sizes = placed.groupBy("length", "cell").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(query).alias("n_queries"), F.max("away").alias("radius"),
        F.max(F.when(query, F.col("away"))).alias("query_radius"))
    cells = stored(sizes, "search-cell-sizes")

    def part(n: str, block: int):
        """The part of a large cell that a row is in."""
        return F.pmod(F.xxhash64("id"), F.ceil(F.col(n) / block)).cast("int")

    def parts(n: str, block: int):
        return F.sequence(F.lit(0), F.ceil(F.col(n) / block).cast("int") - 1)

    keys = ["length", "query_cell", "query_part", "row_cell", "row_part"]

    def met(queries: DataFrame, others: DataFrame) -> DataFrame:
        others = others.toDF(*[f"row_{name}" if name in ("id", "vector") else name for name in others.columns])
        return queries.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInArrow(_search_blocks(k), FOUND)

    sized = placed.join(cells.select("length", "cell", "n", "n_queries"), ["length", "cell"])
    asked = sized.where("is_query").withColumn("query_part", part("n_queries", QUERY_BLOCK))
    # First every query meets one part of its own cell.
    near = sized.where("n_queries > 0").withColumn("row_part", part("n", CANDIDATE_BLOCK)).where("row_part = 0")
    first = met(asked.select("id", "vector", F.lit(float("-inf")).alias("to_beat"), "length", F.col("cell").alias("query_cell"),
                             "query_part", F.col("cell").alias("row_cell"), F.lit(0).alias("row_part")),
                near.select("id", "vector", "length", F.col("cell").alias("query_cell"),
                            F.explode(parts("n_queries", QUERY_BLOCK)).alias("query_part"), F.col("cell").alias("row_cell"), "row_part"))
    known = first.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count(F.lit(1)) >= k, F.min("score")).cast("double").alias("to_beat"))
    asked = stored(asked.join(known, "id", "left").na.fill(float("-inf"), ["to_beat"]), "search-queries")

    # At most ``MOST_CELLS`` cells per length of vector, and their pairs, are held by the driver.
    worst = {(r["length"], r["cell"]): r["to_beat"] for r in
             asked.groupBy("length", "cell").agg(F.min("to_beat").alias("to_beat")).collect()}
    summary = [r.asDict() | {"to_beat": worst.get((r["length"], r["cell"]))} for r in cells.collect()]
    pairs = spark.createDataFrame(_meeting_cells(summary, centres), "length int, query_cell int, row_cell int")
    pairs = (pairs.join(cells.select("length", F.col("cell").alias("row_cell"), "n"), ["length", "row_cell"])
             .join(cells.select("length", F.col("cell").alias("query_cell"), "n_queries"), ["length", "query_cell"]))
    found = met(asked.select("id", "vector", "to_beat", "length", F.col("cell").alias("query_cell"), "query_part")
                .join(pairs.select("length", "query_cell", "row_cell", F.explode(parts("n", CANDIDATE_BLOCK)).alias("row_part")),
                      ["length", "query_cell"]),
                sized.select("id", "vector", "length", F.col("cell").alias("row_cell"), part("n", CANDIDATE_BLOCK).alias("row_part"))
                .join(pairs.select("length", "query_cell", "row_cell", F.explode(parts("n_queries", QUERY_BLOCK)).alias("query_part")),
                      ["length", "row_cell"]))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
