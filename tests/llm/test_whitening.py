"""Whitening against eigenvectors worked out in numpy; all vectors are made up here."""

import numpy as np

from keyedflow.llm import queries
from keyedflow.llm.whitening import eigenpairs, whiten


def symmetric(values, seed=1):
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return (basis * np.array(values)) @ basis.T


def test_eigenvectors_are_good_to_double_precision():
    clusters = [5.0, 5.0, 5.0 - 1e-9, 3.0, 1.0 + 1e-7, 1.0, 1e-3, 1e-3, 0.0]
    for values in (np.linspace(40, 1, 40), clusters, [1e9, 1.0, 1e-6], [7.0], [0.0, 0.0]):
        matrix = symmetric(values)
        found, vectors = eigenpairs(matrix)
        size = max(values) or 1
        assert np.allclose(found, sorted(values, reverse=True), rtol=0, atol=4e-15 * size)
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 5e-15
        assert np.abs(matrix @ vectors - vectors * found).max() < 5e-15 * size


def test_near_equal_eigenvalues_still_give_their_own_vectors():
    values = [2.0, 2.0 - 1e-8, 1.0, 1.0 - 1e-5]
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(4, 4)))[0].astype(np.longdouble)
    matrix = (basis * np.array(values, np.longdouble)) @ np.linalg.inv(basis.astype(float))
    vectors = eigenpairs((matrix + matrix.T) / 2)[1]
    assert np.abs(np.abs((basis.T @ vectors).astype(float)) - np.eye(4)).max() < 1e-7


def made_up(seed=3, n=300, width=6):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, width)) * np.arange(width, 0, -1) + 3
    return [[float(np.float32(c)) for c in v] for v in x]


def test_whitened_components_match_numpy(spark, tmp_path):
    vectors = made_up()
    odd = [None, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0], []]
    rows = list(enumerate(vectors + vectors[:50] + odd))
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    result = queries.whitened_embeddings(spark, str(tmp_path))
    assert result.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    found = result.toPandas()
    assert sorted(zip(found["vec_id"], found["component"])) == [(k, c) for k in range(350) for c in (1, 2, 3, 4)]

    x = np.floor(256 * np.array(vectors)).astype(np.int64)
    values, axes = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    white = (x - x.mean(0)) @ axes[:, ::-1] / np.sqrt(values[::-1])
    assert (found["n"] == 300).all() and (found["identity_error"] < 1e-12).all()
    for component, part in found.sort_values("vec_id").groupby("component"):
        want = np.concatenate([white, white[:50]])[:, component - 1]
        got = part["whitened"].to_numpy()
        assert np.allclose(got * np.sign(got[0] * want[0]), want, atol=1e-10)
        assert np.allclose(part["explained"], values[::-1][component - 1] / values.sum(), rtol=1e-10)
        assert part["deviation"].tolist() == [int(((300 * v - x.sum(0)) ** 2).sum()) for v in np.concatenate([x, x[:50]])]


def test_few_directions_clashing_columns_and_empty_tables(spark):
    rows = [(1, [1.0, 2.0]), (1, [2.0, 4.0]), (None, [3.0, 6.0])]
    table = spark.createDataFrame(rows, "x long, embedding array<double>").selectExpr("*", "'a' as whitened", "'b' as done")
    found = whiten(table)
    assert found.columns == ["x", "embedding", "whitened", "done", "count", "deviation", "whitened_", "explained", "identity_error"]
    assert [len(r["whitened_"]) for r in found.collect()] == [1, 1, 1]
    assert whiten(table.limit(1)).first()["whitened_"] == []
    assert whiten(table.limit(0)).count() == 0
    assert whiten(spark.createDataFrame([([1e15, 0.0],), ([0.0, 1.0],)], "embedding array<double>")).first()["deviation"] is None
