"""Nearest neighbours by inner product with vantage-point trees, one per shard.

With a further component that gives all vectors the same length, the largest inner
product belongs to the nearest vector, so the triangle inequality can rule out
whole branches of a tree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridline.llm.tables import saved
from gridline.sources.tables import read_table

#: Vectors in one tree and queries searched together.
SHARD_ROWS, QUERY_ROWS = 8_192, 4_096
LEAF = 256
#: Rounding slack of squared distances, as a share of the largest squared length.
SLACK = 1e-9


class VantageTree:
    """Vectors split again and again at the median distance from one of them."""

    def __init__(self, vectors: np.ndarray, leaf: int = LEAF):
        self.vectors, self.leaf = vectors, leaf
        self.root = self._split(np.arange(len(vectors)), np.random.default_rng(1))

    def _split(self, rows: np.ndarray, rng: np.random.Generator):
        if len(rows) <= self.leaf:
            return rows
        centre = self.vectors[rng.choice(rows)]
        away = np.sqrt(((self.vectors[rows] - centre) ** 2).sum(axis=1))
        radius = np.median(away)
        near = away <= radius
        if near.all():
            return rows  # all as far from the centre as each other
        return centre, radius, self._split(rows[near], rng), self._split(rows[~near], rng)

    def search(self, queries: np.ndarray, k: int, factor: float = 1.0) -> list[tuple[np.ndarray, np.ndarray]]:
        """(query, vector) index pairs that hold each query's ``k`` nearest vectors.

        A branch is skipped if even its closest possible vector, ``factor`` times
        the triangle inequality's bound away, is farther than the k-th best so
        far.  Factor 1 is exact; larger ones skip more.
        """
        best = np.full((len(queries), k), np.inf)
        lengths = (self.vectors**2).sum(axis=1), (queries**2).sum(axis=1)
        slack = SLACK * (1 + max(part.max(initial=0) for part in lengths))
        found = []

        def visit(node, asked: np.ndarray) -> None:
            if not len(asked):
                return
            if isinstance(node, np.ndarray):
                away = lengths[1][asked, None] + lengths[0][node] - 2 * queries[asked] @ self.vectors[node].T
                best[asked] = np.partition(np.concatenate([best[asked], away], axis=1), k - 1, axis=1)[:, :k]
                q, v = np.nonzero(away <= best[asked].max(axis=1)[:, None] + slack)
                found.append((asked[q], node[v], away[q, v]))
                return
            centre, radius, near, far = node
            gap = np.sqrt(((queries[asked] - centre) ** 2).sum(axis=1)) - radius
            inner = gap <= 0
            visit(near, asked[inner])
            visit(far, asked[~inner])
            open_ = (factor * np.abs(gap)) ** 2 <= best[asked].max(axis=1) + slack
            visit(far, asked[inner & open_])
            visit(near, asked[~inner & open_])

        visit(self.root, np.arange(len(queries)))
        q, v, away = (np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, int),) * 3
        kept = away <= best.max(axis=1)[q] + slack
        return q[kept], v[kept]


def _search_shard(key, queries: pa.Table, rows: pa.Table, k: int, factor: float, longest: float) -> pa.Table:
    """The best ``k`` rows of one shard for one block of queries, with exact scores."""
    matrix = lambda t: np.array(t["vector"].to_pylist(), np.float64).reshape(len(t), -1)
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    if not len(queries) or not len(rows):
        return schema.empty_table()
    ids, asked, vectors, wanted = np.asarray(rows["vec_id"]), np.asarray(queries["vec_id"]), matrix(rows), matrix(queries)
    # Equal vectors are one point of the tree; of their ids only the smallest can be among the best.
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    points, point = np.unique(vectors, axis=0, return_inverse=True)
    by_point = np.argsort(point.ravel(), kind="stable")
    starts = np.searchsorted(point.ravel()[by_point], np.arange(len(points) + 1))
    lift = lambda m, free: np.column_stack([m, np.sqrt(np.maximum(free, 0))])
    tree = VantageTree(lift(points, longest**2 - (points**2).sum(axis=1)))
    # One more than k, as a query may meet itself.
    q, p = tree.search(lift(wanted, np.zeros(len(wanted))), k + 1, factor)
    score = (wanted[q] * points[p]).sum(axis=1)
    copies = np.minimum(np.diff(starts)[p], k + 1)
    at = np.repeat(starts[p] - np.append(0, np.cumsum(copies))[:-1], copies) + np.arange(copies.sum())
    q, score, found = np.repeat(q, copies), np.repeat(score, copies), ids[by_point[at]]
    other = found != asked[q]
    q, score, found = q[other], score[other], found[other]
    order = np.lexsort((found, -score, q))
    q, score, found = q[order], score[order], found[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    top = place < k
    return pa.table([asked[q[top]], found[top], score[top]], schema=schema)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each query but its own.

    Both tables have vec_id (long) and vector (array of numbers); vectors of one
    length are compared.  Returns query_id, rank (from 1), vec_id and score, in
    double precision; ties go to the smaller vec_id.  Rows whose id or vector is
    null, and vectors that are all zero or hold null or non-finite components,
    take no part.  Repeated rows count one by one.

    Every tree answers every block of queries, so work is spread over shards times
    blocks, and only k rows of each pair meet in the final ranking.
    """
    def sound(rows: DataFrame) -> DataFrame:
        wide = rows.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).where("vec_id is not null and vector is not null")
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return wide.where(finite).where(F.exists("vector", lambda x: x != 0)).withColumn("width", F.size("vector"))

    rows, asked = saved(sound(vectors), "vectors"), saved(sound(queries), "queries")
    count, longest = rows.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()
    shards, blocks = max(1, -(-count // SHARD_ROWS)), max(1, -(-asked.count() // QUERY_ROWS))
    part = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.withColumn("block", part(blocks, 1)).withColumn("shard", every(shards)).groupBy("width", "block", "shard")
    right = rows.withColumn("shard", part(shards, 2)).withColumn("block", every(blocks)).groupBy("width", "block", "shard")
    longest = float(np.sqrt(longest or 0.0))
    found = left.cogroup(right).applyInArrow(
        lambda key, q, r: _search_shard(key, q, r, k, factor, longest), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings nearest to every twentieth one, by inner product."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(rows, rows.where("vec_id % 20 = 0"))
