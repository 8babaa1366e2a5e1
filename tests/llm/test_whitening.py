"""Whitening against the eigenvectors of the covariance matrix.  All vectors
are made up for these tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tidewater.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, component string"


def vectors(count, size):
    rng = np.random.default_rng(3)
    return (rng.standard_normal((count, size)) * np.linspace(1, 0.1, size) @ rng.standard_normal((size, size))).astype("f4").tolist()


def test_equals_the_covariance_matrix(spark, tmp_path):
    good = vectors(300, 12)
    bad = [None, [math.nan] * 12, [1.0] * 11 + [math.inf], [None] + [0.0] * 11]
    rows = [(i, v, "a", "b") for i, v in enumerate(good + good[:20] + bad)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas().sort_values(["vec_id", "component"])

    x = np.floor(1024 * np.array(good + good[:20], float)).astype(int) + 100_000
    n, total = len(x), x.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    wanted = (x - total / n) @ basis[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert len(got) == 8 * n and set(got.n) == {n}
    assert got.deviation.to_numpy().reshape(n, 8)[:, 0].tolist() == ((n * x - total) ** 2).sum(axis=1).tolist()
    values_of = got.whitened.to_numpy().reshape(n, 8)
    assert np.allclose(values_of * np.sign(values_of[0]), wanted * np.sign(wanted[0]), atol=1e-9)
    assert np.allclose(got.explained[:8], values[::-1][:8] / values.sum(), rtol=1e-10)
    assert got.identity_error.max() < 1e-10 and got.identity_error.nunique() == 1


def test_dependent_and_constant_entries_have_no_variance(spark):
    halves = [[round(x * 64) / 64 for x in v] for v in vectors(50, 2)]  # doubling them stays exact
    rows = [(i, [a, 2 * a, 5.0, b]) for i, (a, b) in enumerate(halves)]
    got = whitening.whiten(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v").toPandas()
    assert got.groupby("component").whitened.count().tolist() == [50, 50, 0, 0] and got.identity_error.max() < 1e-6


def test_odd_tables(spark):
    def result(rows):
        return whitening.whiten(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v").collect()

    assert result([]) == [] == result([(1, None)])
    same = result([(None, [1.0, 2.0]), (2, [1.0, 2.0])])
    assert len(same) == 4 and {(r.deviation, r.whitened, r.explained, r.identity_error) for r in same} == {(0, None, None, None)}
    far = result([(1, [1e6, 0.0]), (2, [-1e6, 1.0]), (3, [0.0, 3.0])])
    assert {r.vec_id: r.deviation for r in far}[1] is None and all(r.distance > 0 for r in far)
    with pytest.raises(ValueError, match="length"):
        result([(1, [1.0]), (2, [1.0, 2.0])])
