"""Nearest vectors by counting collisions in single projections.

Every projection of a block of vectors is one sorted array. A query looks at a window around
its own projection in each array and counts how often it meets each vector. Vectors met often
enough are compared exactly. Windows widen, without rebuilding anything, until they cover the
distance of the worst neighbour kept, where near vectors are unlikely to be missed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PROJECTIONS = 64
#: Chance that a vector at exactly the window's distance meets a query in one projection.
MEETING = math.erf(1 / math.sqrt(2))
#: Collisions from which a vector is compared: missed by about one in fifty at that distance.
THRESHOLD = math.floor(PROJECTIONS * MEETING - 2.05 * math.sqrt(PROJECTIONS * MEETING * (1 - MEETING)))
VECTOR_BLOCK = 20_000
QUERY_BLOCK = 2_000


class CollisionIndex:
    """Sorted projections of unit-scaled vectors. The added last coordinate makes all lengths equal."""

    def __init__(self, vectors: np.ndarray, longest: float):
        self.vectors = vectors
        scaled = vectors / longest
        rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        self.scaled = np.column_stack((scaled, rest)).astype(np.float32)
        self.axes = np.random.default_rng(7).normal(size=(self.scaled.shape[1], PROJECTIONS)).astype(np.float32)
        projected = self.scaled @ self.axes
        self.order = np.argsort(projected, axis=0).T.astype(np.int32).copy()
        self.sorted = np.take_along_axis(projected.T, self.order, axis=1)

    def search(self, query: np.ndarray, k: int) -> np.ndarray:
        """Places of vectors that hold, very likely, the ``k`` with the largest inner product, and all their ties."""
        point = np.append(query / np.linalg.norm(query), 0).astype(np.float32)
        centre, total = point @ self.axes, len(self.vectors)
        low = np.array([np.searchsorted(s, c) for s, c in zip(self.sorted, centre, strict=True)])
        high, met = low.copy(), np.zeros(total, dtype=np.int64)
        seen, near, reach = np.zeros(total, dtype=bool), np.full(total, -np.inf, dtype=np.float32), 0.1
        while True:
            parts = []
            for i in range(PROJECTIONS):
                start, stop = np.searchsorted(self.sorted[i], (centre[i] - reach, centre[i] + reach))
                parts += [self.order[i, min(start, low[i]) : low[i]], self.order[i, high[i] : max(stop, high[i])]]
                low[i], high[i] = min(start, low[i]), max(stop, high[i])
            met += np.bincount(np.concatenate(parts), minlength=total)
            new = np.flatnonzero((met >= THRESHOLD) & ~seen)
            seen[new] = True
            near[new] = self.scaled[new] @ point
            if seen.sum() >= min(k, total):
                worst = np.partition(near, -min(k, total))[-min(k, total)]
                distance = math.sqrt(max(0.0, 2 - 2 * float(worst)))
                if distance <= reach or reach >= 2:
                    return np.flatnonzero(near >= worst - 1e-5)
                reach = min(distance + 1e-4, 2 * reach) if distance > 2 * reach else distance + 1e-4
            else:
                reach *= 1.5


def _usable(vector: Column) -> Column:
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, fine) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame, queries: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` other rows with the largest inner product for every row that satisfies ``queries``.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score`` in double precision, ties
    by id. Vectors that are NULL, all zero, or hold a NULL or non-finite component take no part,
    nor do rows without an id. All queries meet all vectors, block by block, so no task holds
    more than one block of each; every block returns only its own best.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), queries.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & _usable(F.col("vector")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    total, asking, longest = rows.agg(F.count("*"), F.count_if("asks"), F.max(norm)).first()
    vector_blocks, query_blocks = max(1, -(-total // VECTOR_BLOCK)), max(1, -(-asking // QUERY_BLOCK))
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    held = rows.select("id", "vector", spread(vector_blocks).alias("v"), every(query_blocks).alias("q"))
    asked = rows.where("asks").select("id", "vector", spread(query_blocks).alias("q"), every(vector_blocks).alias("v"))

    def best(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(held) and len(asked):
            ids, index = held["id"].to_numpy(), CollisionIndex(np.stack(held["vector"]), longest)
            for own, query in zip(asked["id"], asked["vector"], strict=True):
                at = index.search(query, k + 1)
                at = at[ids[at] != own]
                score = (index.vectors[at] * query).sum(axis=1)
                top = np.lexsort((ids[at], -score))[:k]
                found.append(pd.DataFrame({"query_id": own, "id": ids[at][top], "score": score[top]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    pairs = held.groupBy("v", "q").cogroup(asked.groupBy("v", "q")).applyInPandas(best, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_column), "score")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
