"""Principal components and whitening against plain linear algebra."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetscope.llm.contour import count_above, largest_eigenpairs, tridiagonal
from fleetscope.llm.whitening import usable, whiten, whole_numbers


def test_eigenpairs_equal_a_full_decomposition():
    random = np.random.default_rng(3)
    for size, k in ((1, 1), (5, 8), (40, 8), (90, 3)):
        a = random.standard_normal((size, size))
        a = a @ a.T
        values, vectors = largest_eigenpairs(a, min(k, size))
        full = np.linalg.eigvalsh(a)[::-1][:k]
        assert np.allclose(values, full, rtol=1e-12, atol=1e-12 * full[0])
        assert np.allclose(a @ vectors, vectors * values, atol=1e-12 * full[0])
        assert count_above(*tridiagonal(a), full.mean()) == (np.linalg.eigvalsh(a) > full.mean()).sum()
    assert np.allclose(largest_eigenpairs(np.diag([5.0, 5, 5, 1, 0]), 2)[0], [5, 5])  # equal values on both sides of the cut


def test_eigenvalues_close_to_the_last_wanted_one():
    turn = np.linalg.qr(np.random.default_rng(5).standard_normal((64, 64)))[0]
    for gap in (1e-2, 1e-4, 1e-6):
        full = np.r_[1000, 300, 10 - gap * np.arange(62)]  # two directions hold most of the variance, the others are nearly alike
        a = (turn * full) @ turn.T
        values, vectors = largest_eigenpairs(a, 8)
        assert np.allclose(values, full[:8], rtol=1e-12, atol=1e-10)
        assert np.allclose(a @ vectors, vectors * values, atol=1e-10)


@pytest.mark.parametrize("rows", [3, 700])
def test_whitening_equals_numpy(spark, rows):
    data = np.random.default_rng(rows).standard_normal((rows, 12)) * np.arange(1, 13) / 20
    odd = [(9001, None), (9002, [1.0, None] * 6), (9003, [float("nan")] * 12), (9004, [float("inf")] * 12), (9005, [])]
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(data)] + [(i, v, "x") for i, v in odd], "vec_id long, e array<float>, n string")
    vectors = table.where(usable("e")).select("vec_id", "n", whole_numbers("e", 1024, 100_000).alias("x"))
    got = whiten(vectors).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(1024 * data.astype(np.float32).astype(float)).astype(int) + 100_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    k = min(8, rows - 1)
    values, axes = values[::-1][:k], axes[:, ::-1][:, :k]
    white = (x - x.mean(0)) @ axes / np.sqrt(values)
    found = got["whitened"].to_numpy().reshape(rows, k)
    assert np.allclose(np.abs(found), np.abs(white), atol=1e-7)
    assert np.allclose(np.cov(found.T, bias=True), np.eye(k), atol=1e-9) and got["identity_error"].max() < 1e-9
    assert np.allclose(got["explained"][:k], values / np.cov(x.T, bias=True).trace())
    exact = [sum((rows * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(0))) for row in x]
    assert [int(v) for v in got["deviation"][::k]] == exact


def test_nothing_to_whiten(spark):
    same = spark.createDataFrame([(1, [5, 6]), (2, [5, 6])], "vec_id long, x array<long>")
    assert whiten(same).collect() == [] and whiten(same.where("false")).collect() == []
    with pytest.raises(ValueError):
        whiten(same.withColumn("x", F.when(F.col("vec_id") == 1, F.col("x")).otherwise(F.array(F.lit(1).cast("long")))))
