import math

import numpy as np
import pytest

from vecflow.llm import whitening


def covariance(values, seed=0):
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return q @ np.diag(values) @ q.T


@pytest.mark.parametrize("values", [
    np.arange(40.0, 0, -1), np.r_[9, 9, 9, 4, 1, np.zeros(20)], np.r_[5, 5 - 1e-9, 5 - 2e-9, 1, 0.5], np.r_[3.0], np.r_[1e9, 1, 1e-3], np.ones(20),
    np.zeros(4), 1 + np.arange(30) * 1e-5])
def test_slicing_finds_all_leading_eigenpairs(values):
    matrix = covariance(values)
    got, vectors = whitening.leading_eigenpairs(matrix, 16)
    wanted = np.sort(values[values > values.sum() * 1e-13])[::-1][:16]
    assert np.allclose(got, wanted, rtol=1e-9, atol=1e-12 * values.sum())
    assert np.allclose(vectors.T @ vectors, np.eye(len(wanted)), atol=1e-6)
    assert np.allclose(matrix @ vectors, vectors * got, atol=1e-9 * max(1, values.sum()))


def test_counts_follow_the_spectrum():
    matrix = covariance(np.array([4.0, 2, 2, 0, -1]))
    assert [whitening.eigenvalues_above(matrix, s) for s in (5, 3, 1, -0.5, -2)] == [0, 1, 3, 4, 5]
    # zero diagonals need pivots of two rows
    assert whitening.eigenvalues_above(np.array([[0.0, 1, 0], [1, 0, 0], [0, 0, 0]]), 0.0) == 1


def test_matches_plain_components(spark):
    rng = np.random.default_rng(5)
    data = (rng.standard_normal((300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).astype(np.float32)
    rows = [(n, v.tolist(), "extra") for n, v in enumerate(data)] + [(1000 + n, data[7].tolist(), "copy") for n in range(50)]
    rows += [(2000, None, ""), (2001, [1.0, None, 0.0, 0.0, 0.0, 0.0], ""), (2002, [math.nan] * 6, ""), (2003, [math.inf] + [0.0] * 5, ""), (2004, [1.0], ""), (2005, [], ""), (None, data[3].tolist(), "")]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string"), 4).toPandas()
    x = np.floor(data.astype(float) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 351 * 4 and (got.n == len(fit)).all() and got.identity_error.max() < 1e-9
    for k in range(1, 5):
        part = got[(got.component == k) & (got.vec_id < 300)].sort_values("vec_id")
        plain = (x - fit.mean(axis=0)) @ vectors[:, -k] / math.sqrt(values[-k])
        assert np.allclose(np.abs(part.whitened), np.abs(plain), atol=1e-7) and np.allclose(part.explained, values[-k] / values.sum())
        assert (part.deviation.to_numpy() == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)).all()
        assert got[(got.component == k) & (got.vec_id >= 1000)].whitened.nunique() == 1


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([], schema)).collect() == []
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect() == []
