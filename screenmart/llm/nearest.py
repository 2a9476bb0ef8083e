"""Approximate nearest neighbours by a forest of random-projection trees.

The trees split a bounded sample of the vectors, each node by the plane halfway
between two of its members, until ``leaf`` of them are left.  Every vector is
then filed under its leaf of each tree.  A query walks all trees at once through
one priority queue, nearest side first, until the leaves it has reached held
``reach`` of the sample; the vectors filed there are ranked by their exact inner
product in double precision.

For the largest inner product rather than the smallest angle, vectors get one
more component that makes all norms equal, and queries a zero in its place.

Equal vectors are filed once, with the smallest of their ids, so a crowd of
copies costs no more than one vector.  Large leaves are split in blocks.
Vectors that are null, zero or hold null or non-finite components take no part.
The sample, and with it the number of leaves, should grow with the table:
a leaf holds about ``rows * leaf / sample`` vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenmart.llm.vectors import matrix, sample_matrix, usable
from screenmart.workspace import cut_lineage

BLOCK = 4096


class Tree:
    """Planes of one tree in arrays; a negative child ``-1 - k`` is leaf ``k``."""

    def __init__(self, points: np.ndarray, leaf: int, random: np.random.Generator) -> None:
        self.planes: list[np.ndarray] = []
        self.shifts: list[float] = []
        self.children: list[list[int]] = []
        self.held: list[int] = []
        self.root = self.grow(points, leaf, random)
        self.normals = np.array(self.planes).reshape(-1, points.shape[1])

    def grow(self, points: np.ndarray, leaf: int, random: np.random.Generator) -> int:
        for _ in range(3 if len(points) > leaf else 0):
            a, b = points[random.choice(len(points), 2, replace=False)]
            plane = (a - b) / (np.linalg.norm(a - b) or 1.0)
            shift = float(plane @ (a + b) / 2)
            side = points @ plane > shift
            if 0.05 < side.mean() < 0.95:
                node = len(self.planes)
                self.planes.append(plane)
                self.shifts.append(shift)
                self.children.append([0, 0])
                self.children[node] = [
                    self.grow(points[~side], leaf, random), self.grow(points[side], leaf, random)
                ]
                return node
        self.held.append(len(points))
        return -len(self.held)

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """The leaf of every point."""
        out, todo = np.zeros(len(points), np.int64), [(self.root, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                out[rows] = -1 - node
            elif len(rows):
                side = points[rows] @ self.planes[node] > self.shifts[node]
                todo += [(self.children[node][0], rows[~side]), (self.children[node][1], rows[side])]
        return out


def search(trees: list[Tree], query: np.ndarray, reach: int) -> list[tuple[int, int]]:
    """(tree, leaf) pairs around a query, by its margin to the planes between, over all trees at once."""
    margins = [tree.normals @ query - np.array(tree.shifts) for tree in trees]
    queue = [(-np.inf, t, tree.root) for t, tree in enumerate(trees)]
    found, held = [], 0
    while queue and held < reach:
        far, t, node = heapq.heappop(queue)
        while node >= 0:
            margin = margins[t][node]
            near = int(margin > 0)
            heapq.heappush(queue, (max(far, abs(margin)), t, trees[t].children[node][1 - near]))
            node = trees[t].children[node][near]
        found.append((t, -1 - node))
        held += trees[t].held[-1 - node]
    return found


def lifted(x: np.ndarray, largest: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(largest**2 - (x * x).sum(axis=1), 0))
    return np.column_stack([x, rest])


def rank_leaf(k: int, width: int):
    """The best ``k`` vectors of one leaf block for each query that reached it."""

    def rank(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(queries) or not len(vectors):
            return pa.table({"query": pa.array([], pa.int64()), "node": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        vectors = vectors.sort_by("node")
        node, x = vectors["node"].to_numpy(), matrix(vectors["vector"].combine_chunks(), width)
        asked, q = queries["query"].to_numpy(), matrix(queries["vector"].combine_chunks(), width)
        best = min(k, len(node))
        rows, picks, scores = [], [], []
        for at in range(0, len(q), 256):
            # Summed in one fixed order, so that a pair has one score wherever it is compared.
            score = np.einsum("qd,vd->qv", q[at : at + 256], x)
            order = np.argsort(-score, axis=1, kind="stable")[:, :best]
            rows.append(np.repeat(asked[at : at + 256], best))
            picks.append(node[order].ravel())
            scores.append(np.take_along_axis(score, order, axis=1).ravel())
        return pa.table({"query": np.concatenate(rows), "node": np.concatenate(picks), "score": np.concatenate(scores)})

    return rank


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, trees: int = 16, sample: int = 20_000, leaf: int = 128,
    reach: int = 16_000, seed: int = 3,
) -> DataFrame:
    """The ``k`` nearest other rows of ``vectors`` (vec_id, embedding) for each row that ``is_query``.

    Returns query_id, rank from 1, vec_id and score, ties to the smaller vec_id.
    A vector shorter than others counts as one that zeros follow.
    """
    sound = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").alias("vector"), is_query.alias("asks")
    )
    # Of equal vectors only the k + 1 smallest ids can be among anybody's k nearest.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    ids = sound.withColumn("place", place).where(F.col("place") <= k + 1)
    distinct = cut_lineage(ids.groupBy("vector").agg(
        F.min("vec_id").alias("node"), F.sort_array(F.collect_list("vec_id")).alias("ids")
    ))
    members = sound.where("asks").join(distinct.select("vector", "node"), "vector").select(
        F.col("vec_id").alias("query_id"), F.col("node").alias("query")
    )
    members = cut_lineage(members)
    width = distinct.agg(F.max(F.size("vector"))).first()[0] or 0
    points = sample_matrix(distinct, "vector", sample, width)
    if not len(points):
        return members.select(
            "query_id", F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias("vec_id"), F.lit(0.0).alias("score")
        ).limit(0)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    largest = distinct.agg(F.max(norm)).first()[0]
    random = np.random.default_rng(seed)
    forest = vectors.sparkSession.sparkContext.broadcast(
        [Tree(lifted(points, largest), leaf, random) for _ in range(trees)]
    )

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = lifted(matrix(batch.column("vector"), width), largest)
                for t, tree in enumerate(forest.value):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("node"), pa.array(np.full(len(x), t, np.int32)), pa.array(tree.leaves(x)),
                         batch.column("vector")], ["node", "tree", "leaf", "vector"]
                    )

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.column_stack([matrix(batch.column("vector"), width), np.zeros(batch.num_rows)])
                hits = [search(forest.value, q, reach) for q in x]
                rows = pa.array(np.repeat(np.arange(len(x)), [len(h) for h in hits]))
                flat = np.array([pair for h in hits for pair in h])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").take(rows), pa.array(flat[:, 0].astype(np.int32)), pa.array(flat[:, 1]),
                     batch.column("vector").take(rows)], ["query", "tree", "leaf", "vector"]
                )

    kind = distinct.schema["vector"].dataType.simpleString()
    filed = distinct.select("node", "vector").mapInArrow(file, f"node bigint, tree int, leaf bigint, vector {kind}")
    queries = distinct.join(members.select(F.col("query").alias("node")).distinct(), "node", "left_semi")
    asked = queries.select("node", "vector").mapInArrow(ask, f"query bigint, tree int, leaf bigint, vector {kind}")
    blocks = max(1, round(distinct.count() * leaf / max(len(points), 1) / BLOCK))
    key = ["tree", "leaf", "block"]
    found = (
        asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy(*key)
        .cogroup(filed.withColumn("block", F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int")).groupBy(*key))
        .applyInArrow(rank_leaf(k + 1, width), "query bigint, node bigint, score double")
    )
    pairs = found.groupBy("query", "node").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    best = pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    answers = best.join(distinct.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("vec_id"))
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return members.join(answers, "query").where("query_id != vec_id").withColumn(
        "rank", F.row_number().over(final)
    ).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
