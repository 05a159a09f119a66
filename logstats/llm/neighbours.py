"""Nearest neighbours by inner product with vantage-point trees.

Vectors are dealt into shards of bounded size, and each shard gets a tree. A tree
works with distances: one more component gives all its vectors the same length,
after which the nearest vector has the largest inner product. A node splits its
vectors by their distance from a vantage point; the triangle inequality tells when
the far side cannot hold a neighbour. Dividing the search radius by a factor above
one skips more nodes and may miss neighbours; factor one restores exact search.

Vectors that are null, zero, of another length than most, or that hold null or
non-finite components take no part. Of rows with the same id, one takes part.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

SHARD_ROWS = 8192
BLOCK_ROWS = 1024
LEAF_ROWS = 256


@dataclass
class Node:
    """An inner node has a vantage point, a radius and two sides; a leaf has rows."""

    rows: slice
    vantage: np.ndarray | None = None
    radius: float = 0.0
    near: Node | None = None
    far: Node | None = None


@dataclass
class Tree:
    """Vectors in the order of the leaves; ``reach`` is the length that all have after the added component."""

    ids: np.ndarray
    vectors: np.ndarray
    reach: float
    root: Node


def build_tree(ids: np.ndarray, vectors: np.ndarray, seed: int = 7) -> Tree:
    squares = (vectors**2).sum(axis=1)
    reach = float(squares.max(initial=0))
    lifted = np.column_stack([vectors, np.sqrt(np.maximum(reach - squares, 0))])
    order, random = np.argsort(ids, kind="stable"), np.random.default_rng(seed)

    def split(start: int, stop: int) -> Node:
        if stop - start <= LEAF_ROWS:
            return Node(slice(start, stop))
        rows = order[start:stop]
        vantage = lifted[random.choice(rows)]
        distance = np.sqrt(np.maximum(((lifted[rows] - vantage) ** 2).sum(axis=1), 0))
        by_distance = np.argsort(distance, kind="stable")
        middle = (stop - start) // 2
        order[start:stop] = rows[by_distance]
        radius = float(distance[by_distance[middle]])
        return Node(slice(start, stop), vantage, radius, split(start, start + middle), split(start + middle, stop))

    root = split(0, len(ids))
    return Tree(ids[order], vectors[order], np.sqrt(reach), root)


class _Best:
    """The best candidates so far of every query in a block, best first, ties to the smaller id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = query_ids, queries, k
        self.lengths = (queries**2).sum(axis=1)
        self.score = np.full((len(queries), k), -np.inf)
        self.id = np.full((len(queries), k), np.iinfo(np.int64).max)

    def radius(self, q: np.ndarray, reach: float) -> np.ndarray:
        """Distance within which a better candidate must lie."""
        return np.sqrt(np.maximum(self.lengths[q] + reach**2 - 2 * self.score[q, -1], 0))

    def offer(self, q: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        score = self.queries[q] @ vectors.T
        score[self.query_ids[q][:, None] == ids] = -np.inf
        some = (score >= self.score[q, -1:]).any(axis=1)
        q, score = q[some], score[some]
        all_scores = np.concatenate([self.score[q], score], axis=1)
        all_ids = np.concatenate([self.id[q], np.broadcast_to(ids, score.shape)], axis=1)
        best = np.lexsort((all_ids, -all_scores), axis=1)[:, : self.k]
        self.score[q] = np.take_along_axis(all_scores, best, axis=1)
        self.id[q] = np.take_along_axis(all_ids, best, axis=1)


def search_tree(tree: Tree, best: _Best, factor: float = 1.0) -> None:
    """Offer to ``best`` every vector that pruning with ``factor`` does not rule out."""

    def visit(node: Node, q: np.ndarray) -> None:
        if not len(q):
            return
        if node.vantage is None:
            best.offer(q, tree.ids[node.rows], tree.vectors[node.rows])
            return
        to_vantage = best.lengths[q] + tree.reach**2 - 2 * best.queries[q] @ node.vantage[:-1]
        gap = np.sqrt(np.maximum(to_vantage, 0)) - node.radius
        visit(node.near, q[gap <= 0])
        visit(node.far, q[gap > 0])
        # the side that a query is not on, unless it lies beyond the query's radius
        within = np.abs(gap) <= best.radius(q, tree.reach) / factor + 1e-9
        visit(node.far, q[(gap <= 0) & within])
        visit(node.near, q[(gap > 0) & within])

    visit(tree.root, np.arange(len(best.queries)))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: Column, k: int, factor: float = 1.0, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of every row for which ``queries`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double precision.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), queries.alias("q"))
    rows = rows.where(F.col("id").isNotNull() & _usable(F.col("v")))
    sizes = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length, count = (sizes["n"], sizes["count"]) if sizes else (0, 0)
    rows = rows.where(F.size("v") == length).groupBy("id").agg(F.min("v").alias("v"), F.max("q").alias("q"))
    shards = max(1, -(-count // SHARD_ROWS))

    def plant(frame: pd.DataFrame) -> pd.DataFrame:
        tree = build_tree(frame["id"].to_numpy(), np.stack(frame["v"]))
        return pd.DataFrame({"shard": frame["shard"][:1], "tree": [pickle.dumps(tree)]})

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        block = (frame["id"].to_numpy(), np.stack(frame["v"]))
        return pd.DataFrame({"block": frame["block"][:1], "queries": [pickle.dumps(block)]})

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        query_ids, wanted = pickle.loads(frame["queries"].iloc[0])
        best = _Best(query_ids, wanted, k)
        search_tree(pickle.loads(frame["tree"].iloc[0]), best, factor)
        found = best.score > -np.inf
        return pd.DataFrame({"query_id": np.repeat(query_ids, found.sum(axis=1)), "vec_id": best.id[found], "score": best.score[found]})

    def dealt(n: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")

    trees = rows.withColumn("shard", dealt(shards, 1)).groupBy("shard").applyInPandas(plant, "shard int, tree binary")
    blocks = rows.where("q").withColumn("block", dealt(max(1, -(-count // (10 * BLOCK_ROWS))), 2))
    blocks = blocks.groupBy("block").applyInPandas(pack, "block int, queries binary")
    # every block of queries meets every shard
    meetings = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).join(trees, "shard")
    result = T.StructType([T.StructField(n, t) for n, t in (("query_id", T.LongType()), ("vec_id", T.LongType()), ("score", T.DoubleType()))])
    found = meetings.groupBy("shard", "block").applyInPandas(search, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
