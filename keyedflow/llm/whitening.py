"""Whitening of embeddings: principal components with mean 0 and variance 1, from a covariance worked out by Spark.

Vectors are turned into whole numbers first (``STEPS`` of them to one unit), so that sums over any number of rows are
the same in whatever order tasks deliver them. Each distinct vector counts once in the fit. The covariance is centred
on the whole numbers nearest to the mean before anything is multiplied; the rest of the mean, at most one half, is taken
off afterwards.

The eigenvectors start as those of the covariance in single precision. Refinement by Ogita and Aishima then squares
their error in each round, with matrix products in extended precision only. Eigenvalues too close together for it are
handled as clusters: the covariance within a cluster's few directions, less their mean eigenvalue, is solved by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.tables import staged, unused_name

STEPS = 256
COMPONENTS = 4
MOST_ROUNDS = 12
# Eigenvalues that differ by less, where the largest entry of the matrix is 1, always count as a cluster.
LEAST_GAP = 1e-10


def refined(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, float]:
    """One round of refinement of approximate eigenvectors: eigenvalues, better vectors, the largest change, and the gap below which eigenvalues are a cluster."""
    eye = np.eye(len(matrix), dtype=matrix.dtype)
    skew, inside = eye - vectors.T @ vectors, vectors.T @ matrix @ vectors
    inside = (inside + inside.T) / 2
    values = np.diag(inside) / (1 - np.diag(skew))
    # Eigenvalues nearer to each other than this can't be told apart at the present precision of the vectors.
    off, size, bent = (float(np.linalg.norm(x.astype(float))) for x in (inside - np.diag(values), matrix, skew))
    close = max(2 * (off + size * bent), LEAST_GAP)
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > close
    change = np.where(apart, (inside + values * skew) / np.where(apart, gaps, 1), skew / 2)
    return values, vectors + vectors @ change, float(np.abs(change).max()), close


def eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and eigenvectors (columns) of a symmetric matrix, good to double precision."""
    scale = float(np.abs(matrix).max(initial=0)) or 1.0
    matrix = (matrix + matrix.T).astype(np.longdouble) / (2 * scale)
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(MOST_ROUNDS):
        values, vectors, change, close = refined(matrix, vectors)
        order = np.argsort(-values, kind="stable")
        values, vectors = values[order], vectors[:, order]
        ends = [0, *(np.flatnonzero(values[:-1] - values[1:] > close) + 1).tolist(), len(values)]
        for start, stop in zip(ends[:-1], ends[1:], strict=True):
            if stop - start > 1:
                own = vectors[:, start:stop]
                small = own.T @ (matrix @ own) - values[start:stop].mean() * (own.T @ own)
                spread = float(np.abs(small).max()) or 1.0
                vectors[:, start:stop] = own @ np.linalg.eigh((small / spread).astype(float))[1][:, ::-1]
        # The error after a round is about the square of the change made in it.
        if change < 1e-9:
            break
    vectors = vectors / np.sqrt((vectors**2).sum(0))
    return (values * scale).astype(float), vectors.astype(float)


@dataclass(frozen=True)
class Whitening:
    """``count`` distinct vectors with sums ``sums``; ``axes`` (dimensions x components) gives whitened components."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None


def whole_vector(vector: Column) -> Column:
    """``floor(256 c)`` for each entry c; null for a vector that is null or has a null, infinite or undefined entry."""
    sound = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.when(sound, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *column]).reshape(-1, width)


def _added_up(parts: DataFrame, size: int) -> np.ndarray:
    """The sum of one array a row, added up by Spark entry by entry."""
    sums = parts.select(F.posexplode("part").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(size)
    out[sums["at"]] = sums["value"]
    return out


def _products(vectors: DataFrame, width: int, centred) -> np.ndarray:
    """Sum over all vectors of the products of each two entries and, last, of the entries, after ``centred``."""
    size = centred(np.zeros((0, width), np.int64)).shape[1]

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            x = centred(_matrix(batch["x"], width))
            total += np.concatenate([x.T @ x, x.sum(0)[None, :]])
        yield pd.DataFrame({"part": [total.ravel()]})

    return _added_up(vectors.mapInPandas(add, "part array<double>"), size * (size + 1)).reshape(size + 1, size)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the column ``x`` of whole-number vectors, all of one length, each distinct one once; None without rows.

    Only sums and one covariance matrix reach the driver. Directions without variance give no component.
    """
    vectors = staged(vectors.select("x").distinct(), "distinct_vectors")
    sums = vectors.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"), F.count("*").alias("n")).orderBy("at").toPandas()
    if sums.empty:
        return None
    count, width = int(sums["n"].iloc[0]), len(sums)
    sums = sums["value"].to_numpy(np.int64)
    middle = np.rint(sums / count).astype(np.int64)
    products = _products(vectors, width, lambda x: (x - middle).astype(float)).astype(np.longdouble)
    rest = products[-1] / count
    covariance = products[:-1] / count - np.outer(rest, rest)
    values, axes = eigenpairs(covariance)
    total = float(np.trace(covariance))
    used = np.flatnonzero(values[:components] > total * 1e-12)
    fit = Whitening(count, sums, axes[:, used] / np.sqrt(values[used]), values[used] / total if total else values[used])
    if not len(used):
        return fit
    white = _products(vectors, width, lambda x: (x - fit.sums / fit.count) @ fit.axes) / count
    error = np.abs(white[:-1] - np.outer(white[-1], white[-1]) - np.eye(len(used))).max()
    return Whitening(fit.count, fit.sums, fit.axes, fit.explained, float(error))


def whiten(rows: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """The rows with a sound vector and the columns count, deviation, whitened, explained and identity_error.

    ``whitened`` and ``explained`` are arrays with an entry for each component, at most ``components`` and no more than
    there are directions with variance. ``deviation`` is the exact squared distance from the mean, times the squared
    number of fitted vectors; null if it exceeds 64 bits. ``identity_error`` tells how far the covariance of the whitened
    vectors is from the identity.

    Left out are vectors that are null or hold null, infinite or undefined entries, and those of another length than most
    vectors have (of equally frequent lengths the larger). Repeated rows stay, but count once in the fit.
    """
    whole, length = unused_name(rows, "x"), F.size(unused_name(rows, "x"))
    found = rows.withColumn(whole, whole_vector(F.col(vector))).filter(F.col(whole).isNotNull() & (length > 0))
    usual = found.groupBy(length.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    found = found.filter(length == (usual["length"] if usual else 0))
    fit = fit_whitening(found.select(F.col(whole).alias("x")), components)
    fit = fit or Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0))

    @F.arrow_udf("deviation long, whitened array<double>")
    def project(x: pa.Array) -> pa.Array:
        entries = x.flatten().to_numpy().reshape(len(x), -1)
        away = fit.count * entries - fit.sums
        # Whole numbers wrap around, so the sum is right whenever the true one fits.
        deviation, estimate = (away * away).sum(1), (away.astype(float) ** 2).sum(1)
        white = (entries - fit.sums / fit.count) @ fit.axes
        ends = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
        parts = [pa.array(deviation, mask=estimate >= 2.0**63), pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))]
        return pa.StructArray.from_arrays(parts, ["deviation", "whitened"])

    out, new = found.withColumn(done := unused_name(found, "done"), project(F.col(whole))), {}
    for name, value in {
        "count": F.lit(fit.count).cast("long"),
        "deviation": F.col(done)["deviation"],
        "whitened": F.col(done)["whitened"],
        "explained": F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>"),
        "identity_error": F.lit(fit.identity_error).cast("double"),
    }.items():
        new[unused_name(rows, name)] = value
    return out.select(*(F.col(c) for c in rows.columns), *(value.alias(name) for name, value in new.items()))
