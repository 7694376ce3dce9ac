"""Whitening against numpy's own eigenvectors, and its query against exact whole-number sums."""

import math

import numpy as np
import pytest

from autolot.llm import queries, whitening

rng = np.random.default_rng(5)


@pytest.mark.parametrize("spectrum", [
    [5.0], [3.0, 3.0, 3.0], [0.0, 0.0], [4.0, 0.0, 0.0, 0.0], [2.0, 2.0, 1.0, 1.0, 1.0], list(range(1, 41)),
    [10.0 ** -i for i in range(12)], [1.0, 1.0 + 1e-9, 5.0], [1.0] * 30 + [1e6]])
def test_components_of_any_spectrum(spectrum):
    size = len(spectrum)
    turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
    matrix = turn @ np.diag(spectrum) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, axes = whitening.principal_components(matrix, 8)
    scale = max(spectrum) or 1
    assert np.allclose(values, sorted(spectrum, reverse=True)[:8], atol=1e-13 * scale * size, rtol=0)
    assert np.abs(matrix @ axes - axes * values).max() < 1e-13 * scale * size
    assert np.abs(axes.T @ axes - np.eye(axes.shape[1])).max() < 1e-13


def test_query_on_odd_rows(spark, scratch):
    vectors = [(i, (rng.standard_normal(6) * [3, 2, 1, 1, .5, .1]).astype("f4").tolist()) for i in range(300)]
    odd = [(900, None), (901, []), (902, [1.0, None] + [0.0] * 4), (903, [math.nan] * 6), (904, [math.inf] + [0.0] * 5),
           (905, [1.0, 2.0]), (906, [0.0] * 6), (7, vectors[7][1]), (None, vectors[8][1])]
    rows = vectors + odd
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = queries.whitened_embeddings(spark, scratch).toPandas()
    fit = [(k, np.floor(1024 * np.array(v, "f8")).astype(int) + 100000) for k, v in vectors + odd[-3:]]
    x = np.array([v for _, v in fit])
    n, sums = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == n * 6 and set(found.n) == {n}
    assert found.identity_error.max() < 1e-9
    assert np.allclose(found.groupby("component").explained.first(), values[::-1] / values.sum(), rtol=1e-9)
    expected = (x - sums / n) @ axes[:, ::-1] / np.sqrt(values[::-1])
    for key, row in zip([k for k, _ in fit], zip(x, expected), strict=True):
        if key is None or key == 7:
            continue
        mine = found[found.vec_id == key].sort_values("component")
        assert set(mine.deviation) == {sum((n * int(a) - int(s)) ** 2 for a, s in zip(row[0], sums))}
        assert np.allclose(np.abs(mine.whitened), np.abs(row[1]), atol=1e-8)
    assert len(found[found.vec_id == 7]) == 12 and found.vec_id.isna().sum() == 6


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, scratch).count() == 0


def test_other_columns_pass(spark):
    rows = spark.createDataFrame([("a", [1.0, 2.0]), ("b", [3.0, 4.0])], "whitened string, embedding array<double>")
    model = whitening.fit_whitening(whitening.same_length(rows, "embedding"))
    found = whitening.whiten(rows, model)
    assert found.columns == ["whitened", "embedding"]
    # Both vectors lie on one line: a second component has no variance and gives zeros.
    assert np.allclose(np.abs([r.whitened for r in found.collect()]), [[1, 0], [1, 0]])
