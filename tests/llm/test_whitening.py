import numpy as np
import pytest

from eventgate.llm.whitening import cholesky_factor, fit, orthogonal_columns, usable, whiten


def frame(spark, matrix, parts=3):
    return spark.createDataFrame([(k, [float(x) for x in row]) for k, row in enumerate(matrix)], "id long, vector array<double>").repartition(parts)


@pytest.mark.parametrize(("size", "rank"), [(1, 1), (2, 2), (7, 7), (30, 11), (64, 64)])
def test_same_eigenvalues_and_components_as_a_direct_solver(size, rank):
    values = np.random.default_rng(size).normal(size=(size, rank)) * np.logspace(0, -4, rank)
    scatter = values @ values.T
    factor = cholesky_factor(scatter)
    assert factor.shape == (size, rank)
    assert np.allclose(factor @ factor.T, scatter, rtol=0, atol=1e-13 * np.trace(scatter))
    turned = orthogonal_columns(factor)
    found, (want, vectors) = (turned**2).sum(0), np.linalg.eigh(scatter)
    assert np.allclose(found, want[::-1][:rank], rtol=1e-7)
    assert np.allclose(np.abs((turned / np.sqrt(found)).T @ vectors[:, ::-1][:, :rank]), np.eye(rank), atol=1e-6)


def test_whitened_vectors_have_unit_covariance(spark):
    pick = np.random.default_rng(3)
    matrix = np.floor(pick.normal(size=(500, 12)) @ pick.normal(size=(12, 12)) * 20) + 1_000_000
    matrix = np.vstack([matrix, matrix[:100]])  # repeated rows count
    fitted = fit(frame(spark, matrix), 5)
    out = np.array([r.whitened for r in sorted(whiten(frame(spark, matrix), fitted).collect())])
    values, vectors = np.linalg.eigh(np.cov(matrix.T, bias=True))
    want = (matrix - matrix.mean(0)) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert fitted.count == 600 and np.array_equal(fitted.total, matrix.sum(0))
    assert np.allclose(np.abs(out), np.abs(want), atol=1e-8)
    assert np.allclose(np.cov(out.T, bias=True), np.eye(5), atol=1e-9) and fitted.identity_error < 1e-9
    assert np.allclose(fitted.explained, values[::-1][:5] / values.sum())


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [None, [], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 2.0], [1.0, 2.0], [3.0, 2.0], [1.0], [9.0, 9.0, 9.0]]
    docs = spark.createDataFrame([(r, "x") for r in rows], "vector array<double>, whitened string")
    kept = usable(docs)
    assert sorted(r.vector for r in kept.collect()) == [[1.0, 2.0], [1.0, 2.0], [3.0, 2.0]]
    fitted = fit(kept)
    assert fitted.variances.tolist() == pytest.approx([8 / 9]) and fitted.explained.tolist() == pytest.approx([1.0])
    equal = fit(kept.filter("vector[0] = 1"))
    assert equal.count == 2 and equal.variances.size == 0
    assert [r.out for r in whiten(kept.filter("vector[0] = 1"), equal, "out").collect()] == [[], []]
    none = usable(docs.limit(0))
    assert fit(none).count == 0 and whiten(none, fit(none)).count() == 0
