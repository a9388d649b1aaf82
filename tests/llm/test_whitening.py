"""Whitening against numpy's own decomposition. All vectors are made up for the tests."""

import numpy as np
import pytest

from tidemark.llm import whitening as wh


def covariance(size, rank, seed=3):
    rows = np.random.default_rng(seed).normal(size=(200, rank)) @ np.random.default_rng(seed + 1).normal(size=(rank, size))
    return np.cov(rows.T, bias=True).reshape(size, size)


@pytest.mark.parametrize("size, rank", [(1, 1), (2, 2), (7, 7), (9, 4), (64, 64)])
def test_factor_gives_eigenvectors(size, rank):
    spread = covariance(size, rank)
    factor = wh.cholesky_factor(spread)
    assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, spread)
    turned = wh.orthogonal_columns(factor)
    variances = np.sort((turned * turned).sum(0))[::-1]
    assert np.allclose(variances, np.linalg.eigvalsh(spread)[::-1][:rank], rtol=1e-10)
    products = turned.T @ turned
    assert np.abs(products - np.diag(products.diagonal())).max() <= 1e-10 * variances[0]


def vectors(n=400, size=10):
    return np.random.default_rng(8).normal(size=(n, size)) * np.linspace(0.3, 0.01, size) + 0.05


def write(spark, rows, folder):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string").repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return wh.whitened_embeddings_job(spark, str(folder))


def test_query_equals_numpy(spark, tmp_path):
    good = [(k, [float(c) for c in row], "x") for k, row in enumerate(vectors())]
    odd = [(900, None, ""), (901, [None] + [0.0] * 9, ""), (902, [float("nan")] * 10, ""), (903, [float("inf")] * 10, ""), (904, [], ""),
           (905, [1.0], "")]
    got = write(spark, [*good, good[5], (None, good[6][1], None), *odd], tmp_path).toPandas()
    values = np.array([r[1] for r in [*good, good[5], good[6]]], np.float32).astype(float)
    x = np.floor(1024 * values).astype(int) + 100000
    n, sums = len(x), x.sum(0)
    variances, components = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 8 * n and set(got.n) == {n} and got.identity_error.max() < 1e-9
    assert got[got.vec_id == 5].shape[0] == 16 and got.vec_id.isna().sum() == 8
    for k in range(1, 9):
        mine = got[(got.component == k) & got.vec_id.notna()].drop_duplicates("vec_id").sort_values("vec_id")
        projected = (x - sums / n)[:400] @ components[:, -k] / np.sqrt(variances[-k])
        sign = np.sign(projected[0] * mine.whitened.iloc[0])
        assert np.allclose(mine.whitened, sign * projected, atol=1e-8)
        assert np.allclose(mine.explained, variances[-k] / variances.sum())
        assert list(mine.deviation) == [int(((n * row - sums) ** 2).sum()) for row in x[:400]]


def test_vectors_without_spread(spark, tmp_path):
    assert write(spark, [(1, [0.5, 0.5], "")] * 3, tmp_path / "same").count() == 0
    assert write(spark, [(1, None, "")], tmp_path / "none").count() == 0
    line = write(spark, [(k, [float(k), 2.0 * k], "") for k in range(5)], tmp_path / "line")
    assert {r["component"] for r in line.collect()} == {1}
