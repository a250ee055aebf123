"""Nearest neighbours by cosine, found by counting collisions of single projections.

Vectors are scaled to length one and projected on 128 random directions. Every block of vectors keeps one sorted array
for each direction. Around a query's own projection a window is laid in each array; a vector that stands in enough of
the windows is verified with its exact cosine. The answer comes from the narrowest windows (virtual rehashing) for which the
k-th best found is closer than the radius they were made for, or they cover everything. A vector within the radius is
missed with a probability under 1%. Wider windows hold all that narrower ones do, so the search begins with the radius
that the query before needed, and leaves out all that are less than the distance found.

Vectors that are null or zero, or that hold null or non-finite numbers, take no part. Vectors of different lengths are never
compared: each length is searched on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIRECTIONS = 128
# Share of a unit normal within one standard deviation, less 2.5 standard errors of that share.
LEAST_COLLISIONS = int(DIRECTIONS * 0.683 - 2.5 * (DIRECTIONS * 0.683 * 0.317) ** 0.5)
RADII = [0.05, *(0.5 * 1.2**k for k in range(9))]
_EDGES = np.array([*(-r for r in RADII), *RADII])
_SQUARES = np.square(RADII)
BLOCK = 1 << 15
QUERY_BLOCK = 20_000
# Queries whose windows are looked up together.
LOOKED_UP = 64


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return vectors.filter(x.isNotNull() & finite & F.exists(x, lambda v: v != 0))


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Block:
    """Sorted projections of up to 32,768 vectors, and the exact search among the candidates they give."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows, self.unit = ids, rows, _unit(rows)
        self.directions = np.random.default_rng(29).normal(size=(rows.shape[1], DIRECTIONS))
        projected = (self.unit @ self.directions).T
        order = projected.argsort(1)
        self.sorted = np.take_along_axis(projected, order, 1)
        self.ranks = np.empty(order.shape, np.uint16)
        np.put_along_axis(self.ranks, order, np.arange(order.shape[1], dtype=np.uint16)[None, :], 1)
        # Used again by every query: new arrays of this size would cost more than the counting itself.
        self._shifted, self._inside = np.empty_like(self.ranks), np.empty(order.shape, bool)

    def _collisions(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each vector the number of directions in which its rank lies in the window."""
        wide = np.minimum(high - low, 65535).astype(np.uint16)
        np.subtract(self.ranks, low.astype(np.uint16)[:, None], out=self._shifted)
        np.less(self._shifted, wide[:, None], out=self._inside)
        return np.add.reduce(self._inside.view(np.uint8), axis=0, dtype=np.uint8)

    def windows(self, units: np.ndarray) -> np.ndarray:
        """For each query and direction, the places where the windows of all radii begin and end."""
        edges = (units @ self.directions).T[:, :, None] + _EDGES
        return np.stack([np.searchsorted(a, e) for a, e in zip(self.sorted, edges, strict=True)], axis=1)

    def nearest(self, places: np.ndarray, unit: np.ndarray, k: int, step: int = 0) -> tuple[np.ndarray, np.ndarray, int]:
        """Places and cosines of the k nearest found, nearest first, and the step of the radius that gave them.

        ``places`` are the query's windows; any ``step`` to begin with gives the same answer."""
        last = len(RADII) - 1
        cosines = np.full(len(self.ids), np.nan)

        def within(step: int) -> tuple[np.ndarray, float]:
            """The vectors in enough windows, and the squared distance of the k-th best of them."""
            if step == last:
                near = np.arange(len(self.ids))
            else:
                near = np.flatnonzero(self._collisions(places[:, step], places[:, step + len(RADII)]) >= LEAST_COLLISIONS)
                if len(near) < k:
                    return near, np.inf
            new = near[np.isnan(cosines[near])]
            # Copying most vectors takes longer than multiplying all where they are.
            cosines[new] = (self.unit @ unit)[new] if 2 * len(new) > len(self.ids) else self.unit[new] @ unit
            return near, 2 - 2 * np.partition(cosines[near], -k)[-k] if len(near) >= k else np.inf

        near, distance = within(step)
        narrowest = int(np.searchsorted(_SQUARES, distance))
        if narrowest < step:
            step = narrowest
            near, distance = within(step)
        while step < last and distance > _SQUARES[step]:
            step += 1
            near, distance = within(step)
        near = near[2 - 2 * cosines[near] <= distance]
        best = near[np.lexsort((self.ids[near], -cosines[near]))[:k]]
        return best, cosines[best], step


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest rows of ``vectors`` found for each row of ``queries``.

    A query's own row (same id, same numbers) is left out once; ties go to the smaller id. Queries are sent to the
    vectors in blocks of bounded size, and each task returns only its best rows.
    """
    spark = vectors.sparkSession
    vectors = usable(vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v")), "v")
    queries = usable(queries.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v")), "v").distinct()
    sizes = queries.groupBy(F.size("v").alias("size")).count().orderBy("size").collect()
    blocks = [(size, part, -(-many // QUERY_BLOCK)) for size, many in sizes for part in range(-(-many // QUERY_BLOCK))] or [(1, 0, 1)]
    cores = spark.sparkContext.defaultParallelism
    count = vectors.count()
    vectors = vectors.repartition(max(1, -(-count // BLOCK), min(cores, count // 2048)))
    found = []
    for block, (size, part, parts) in enumerate(blocks):
        own = queries.filter((F.size("v") == size) & (F.pmod(F.xxhash64("vec_id", "v"), F.lit(parts)) == part)).toPandas()
        rows = np.stack(own["v"].to_list()) if len(own) else np.zeros((0, size))
        shared = spark.sparkContext.broadcast((own["vec_id"].to_numpy(), rows, _unit(rows) if len(rows) else rows))

        def search(batches: Iterator[pd.DataFrame], shared=shared, block=block) -> Iterator[pd.DataFrame]:
            ids, rows, units = shared.value
            held: list[tuple[np.ndarray, np.ndarray]] = []

            def answers() -> pd.DataFrame:
                index = Block(np.concatenate([x for x, _ in held]), np.concatenate([x for _, x in held]))
                found, scores, own, step = [], [], [], 0
                for first in range(0, len(ids), LOOKED_UP):
                    for n, places in enumerate(index.windows(units[first : first + LOOKED_UP]), first):
                        near, cosines, step = index.nearest(places, units[n], k + 1, step)
                        found.append(index.ids[near])
                        scores.append(cosines)
                        own.append((index.ids[near] == ids[n]) & (index.rows[near] == rows[n]).all(1))
                query = np.repeat(np.arange(len(ids)), [len(x) for x in found])
                out = {"query": query, "query_id": ids[query], "vec_id": np.concatenate(found), "score": np.concatenate(scores)}
                return pd.DataFrame(out | {"own": np.concatenate(own), "block": block})

            for batch in batches:
                batch = batch[batch["v"].map(len) == rows.shape[1]]
                for first in range(0, len(batch) if len(ids) else 0, BLOCK // 2):
                    part = batch.iloc[first : first + BLOCK // 2]
                    held.append((part["vec_id"].to_numpy(), np.stack(part["v"].to_list())))
                    if sum(len(x) for x, _ in held) > BLOCK // 2:
                        yield answers()
                        held.clear()
            if held:
                yield answers()

        found.append(vectors.mapInPandas(search, "query int, query_id long, vec_id long, score double, own boolean, block int"))
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    query = Window.partitionBy("block", "query")
    every = every.withColumn("n", F.row_number().over(query.orderBy(F.desc("own"), F.desc("score")))).filter(~(F.col("own") & (F.col("n") == 1)))
    every = every.withColumn("rank", F.row_number().over(query.orderBy(F.desc("score"), "vec_id"))).filter(F.col("rank") <= k)
    return every.select("query_id", "rank", "vec_id", "score")
