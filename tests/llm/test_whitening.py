"""White components against a direct eigendecomposition of all vectors."""

from __future__ import annotations

import numpy as np
import pytest

from shoplens.llm import queries
from shoplens.llm.whitening import Spectrum, fit_whitening, secular_roots

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def vectors(n: int, width: int, seed: int = 3) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(n, width)) * np.linspace(0.1, 0.5, width)) @ rng.normal(size=(width, width))


def scatter(matrix: np.ndarray) -> np.ndarray:
    return (matrix - matrix.mean(0)).T @ (matrix - matrix.mean(0))


def followed(matrix: np.ndarray) -> Spectrum:
    spectrum = Spectrum(matrix.shape[1])
    for row in matrix:
        spectrum.add(row)
    return spectrum


def test_roots_solve_the_equation():
    poles = np.array([0.0, 1e-9, 1.0, 1.0 + 1e-7, 50.0])
    weights = np.array([1e-12, 3.0, 1e-8, 2.0, 1e-3])
    roots, _ = secular_roots(poles, weights)
    np.testing.assert_allclose(roots, np.linalg.eigvalsh(np.diag(poles) + np.outer(np.sqrt(weights), np.sqrt(weights))), atol=1e-13)


@pytest.mark.parametrize("matrix", [
    vectors(300, 12), np.repeat(vectors(5, 12), 30, axis=0), np.ones((20, 6)), np.zeros((3, 4)), vectors(40, 1), np.tile(vectors(50, 1), 7), vectors(1, 5),
], ids=["many", "few distinct", "equal", "zero", "one entry", "one direction", "one vector"])
def test_spectrum_follows_the_scatter(matrix):
    half = len(matrix) // 2
    joined = followed(matrix[:half])
    joined.join(followed(matrix[half:]))
    for spectrum in (followed(matrix), joined):
        np.testing.assert_allclose(spectrum.axes * spectrum.spread @ spectrum.axes.T, scatter(matrix), atol=1e-10 * len(matrix))
        np.testing.assert_allclose(spectrum.axes.T @ spectrum.axes, np.eye(matrix.shape[1]), atol=1e-12)
        np.testing.assert_allclose(spectrum.mean, matrix.mean(0))


def test_whitened_equals_direct_computation(spark):
    matrix = vectors(200, 6).astype("f4").astype(float)
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    rows = [(i, v.tolist(), "old") for i, v in enumerate(matrix)] + [(1000 + i, v, "old") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    model = fit_whitening(table, "embedding")
    found = {r.vec_id: r.whitened for r in model.apply(table, "embedding", 4).collect()}
    values, axes = np.linalg.eigh(scatter(matrix) / len(matrix))
    want = ((matrix - matrix.mean(0)) @ axes / np.sqrt(values))[:, ::-1][:, :4]
    assert sorted(found) == list(range(200))
    np.testing.assert_allclose(np.abs([found[i] for i in range(200)]), np.abs(want), atol=1e-9)
    np.testing.assert_allclose(model.variances, values[::-1])


def test_tables_without_spread(spark):
    empty = spark.createDataFrame([(1, None, ""), (2, [], "")], SCHEMA)
    assert fit_whitening(empty, "embedding").apply(empty, "embedding").count() == 0
    equal = spark.createDataFrame([(1, [1.0, 2.0], ""), (1, [1.0, 2.0], "")], SCHEMA)
    assert [r.whitened for r in fit_whitening(equal, "embedding").apply(equal, "embedding").collect()] == [[None, None]] * 2


def test_job_reports_exact_deviation(spark, tmp_path):
    matrix = vectors(50, 3).astype("f4")
    spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(matrix)] + [(99, None, "")], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    x = np.floor(matrix.astype(float) * 1024).astype(int) + 100_000
    deviation = ((50 * x - x.sum(0)) ** 2).sum(1)
    values = np.linalg.eigvalsh(scatter(x.astype(float)))[::-1]
    assert sorted((r.vec_id, r.component) for r in rows) == [(i, c) for i in range(50) for c in (1, 2, 3)]
    assert all(r.n == 50 and r.deviation == deviation[r.vec_id] and r.identity_error < 1e-9 for r in rows)
    np.testing.assert_allclose([r.explained for r in rows], [values[r.component - 1] / values.sum() for r in rows])
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert queries.whitened_embeddings(spark, f"{tmp_path}/none").collect() == []


def test_job_passes_over_entries_that_are_not_finite(spark, tmp_path):
    matrix = vectors(40, 3).astype("f4")
    matrix[:, 0] += 2e10  # sums that doubles don't hold exactly
    odd = [[float("nan"), 0.0, 0.0], [0.0, float("-inf"), 0.0], [0.0, 0.0, float("inf")], [0.0, None, 0.0]]
    rows = [(i, v.tolist(), "") for i, v in enumerate(matrix)] + [(100 + i, v, "") for i, v in enumerate(odd)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {r.vec_id: (r.n, r.deviation) for r in queries.whitened_embeddings(spark, str(tmp_path)).collect()}
    x = [[int(np.floor(float(c) * 1024)) + 100_000 for c in v] for v in matrix]
    sums = [sum(column) for column in zip(*x, strict=True)]
    deviation = [sum((40 * c - s) ** 2 for c, s in zip(v, sums, strict=True)) for v in x]
    assert found == {i: (40, d if d < 2**63 else None) for i, d in enumerate(deviation)}
    assert None not in [d for _, d in found.values()]
