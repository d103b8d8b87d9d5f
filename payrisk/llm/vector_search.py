"""Nearest neighbours by cosine, with a vantage-point tree per shard.

Vectors are scaled to length one, where the largest cosine is the smallest
distance.  A tree splits its vectors into the nearer and the farther half around
a vantage point.  By the triangle inequality a half can be skipped if it lies
farther from a query than the neighbours found so far; dividing their distance
by a factor above one skips more and may miss some.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from payrisk.llm.tables import written

#: Slack for rounding in distances, so that equal vectors are never skipped.
SLACK = 1e-7


class VantagePointTree:
    """Unit vectors in a binary tree of distance shells; ``ids`` break ties, smaller first."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, leaf: int = 128, seed: int = 5):
        self.vectors, self.ids, self.leaf = vectors, ids, leaf
        self.random = np.random.default_rng(seed)
        self.root = self._node(np.arange(len(ids)))

    def _node(self, rows: np.ndarray):
        if len(rows) <= self.leaf:
            return rows
        vantage = self.vectors[self.random.choice(rows)]
        away = _distances(self.vectors[rows] @ vantage)
        order = np.argsort(away, kind="stable")
        half = len(rows) // 2
        near, far = order[:half], order[half:]
        return vantage, away[near[-1]], away[far[0]], self._node(rows[near]), self._node(rows[far])

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` nearest to each query but the row with the query's ``own`` id; -1 fills up."""
        self.queries, self.own, self.k, self.factor = queries, own, k, factor
        self.best = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), -1, np.int64)
        self._visit(self.root, np.arange(len(queries)))
        return self.found, self.best

    def _visit(self, node, asking: np.ndarray) -> None:
        if not len(asking):
            return
        if isinstance(node, np.ndarray):
            self._compare(node, asking)
            return
        vantage, inner, outer, near, far = node
        away = _distances(self.queries[asking] @ vantage)
        inside = away <= (inner + outer) / 2
        self._visit(near, asking[inside])
        self._visit(far, asking[~inside])
        # The other half, for queries whose neighbours so far leave room for nearer ones there.
        reach = _distances(self.best[asking, -1]) / self.factor + SLACK
        self._visit(far, asking[inside & (away + reach >= outer)])
        self._visit(near, asking[~inside & (away - reach <= inner)])

    def _compare(self, rows: np.ndarray, asking: np.ndarray) -> None:
        # Rounded, so that equal vectors score the same wherever they stand in the product.
        scores = np.round(self.queries[asking] @ self.vectors[rows].T, 13)
        scores[self.own[asking][:, None] == self.ids[rows]] = -np.inf
        better = scores.max(axis=1, initial=-np.inf) >= self.best[asking, -1]
        asking, scores = asking[better], scores[better]
        if not len(asking):
            return
        scores = np.hstack([self.best[asking], scores])
        ids = np.hstack([self.found[asking], np.broadcast_to(self.ids[rows], (len(asking), len(rows)))])
        order = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.best[asking] = np.take_along_axis(scores, order, 1)
        self.found[asking] = np.where(np.isneginf(self.best[asking]), -1, np.take_along_axis(ids, order, 1))


def _distances(cosines: np.ndarray) -> np.ndarray:
    """Distances between unit vectors; infinite where no neighbour is known yet."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of the rows of two arrays, in double precision."""
    dot = lambda x, y: np.einsum("ij,ij->i", x, y)
    return dot(a, b) / np.sqrt(dot(a, a) * dot(b, b))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


FOUND = "query_id long, vec_id long, score double"


def _search(k: int, factor: float):
    def run(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids, vectors = table.column("id").to_numpy(), _matrix(table.column("vector"))
        # First down to a common size, so that squares neither overflow nor vanish.
        unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit /= np.sqrt(np.einsum("ij,ij->i", unit, unit))[:, None]
        rows, questions = np.flatnonzero(~asks), np.flatnonzero(asks)
        if not len(rows) or not len(questions):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        rows = rows[np.argsort(ids[rows], kind="stable")]
        # The tree answers with places in ``rows``, which stand in order of the ids.
        own = np.searchsorted(ids[rows], ids[questions])
        own = np.where(ids[rows][np.minimum(own, len(rows) - 1)] == ids[questions], own, -2)
        tree = VantagePointTree(unit[rows], np.arange(len(rows)))
        found, _ = tree.search(unit[questions], own, k, factor)
        asked, place = np.nonzero(found >= 0)
        to = rows[found[asked, place]]
        return pa.table({"query_id": ids[questions][asked], "vec_id": ids[to],
                         "score": cosine(vectors[questions][asked], vectors[to])})
    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, factor: float = 1.15,
                       rows_per_shard: int = 16_384, queries_per_block: int = 16_384, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest cosine to each row of ``queries``, but for the query's own id.

    Returns ``query_id``, ``rank`` (from 1; ties go to the smaller id),
    the id and ``score``.  All shards are searched for all queries, in blocks.
    ``factor`` 1 gives exact results; a larger one is faster and may miss some.

    Vectors that are null or zero, hold nulls or values that are not finite, or
    differ in length from most take no part.  With fewer than ``k`` other rows, all are returned.
    """
    vector = F.col("vector")
    usable = (F.col("id").isNotNull() & vector.isNotNull() & F.exists(vector, lambda x: x != 0)
              & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    shaped = lambda df: df.select(F.col(id_column).cast("long").alias("id"),
                                  F.col(vector_column).cast("array<double>").alias("vector")).where(usable)
    length = shaped(vectors).agg(F.mode(F.size("vector"), True)).first()[0]
    rows, asked = (shaped(df).where(F.size("vector") == F.lit(length)) for df in (vectors, queries))
    shards = max(1, -(-rows.count() // rows_per_shard))
    blocks = max(1, -(-asked.count() // queries_per_block))
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    grid = (rows.select(spread(shards).alias("shard"), every(blocks).alias("block"), F.lit(False).alias("asks"), "id", "vector")
            .union(asked.select(every(shards).alias("shard"), spread(blocks), F.lit(True), "id", "vector")))
    found = written(grid.groupBy("shard", "block").applyInArrow(_search(k, factor), FOUND), "neighbours")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("vec_id").alias(id_column), "score"))
