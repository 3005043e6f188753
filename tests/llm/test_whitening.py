"""Whitening against exact arithmetic on the driver. All vectors are made up."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolag.llm import whitening


def exact_covariance(x):
    n, columns = len(x), [[int(v) for v in c] for c in zip(*x)]
    means = [Fraction(sum(c), n) for c in columns]
    return [[float(sum((a - ma) * (b - mb) for a, b in zip(ca, cb)) / n) for cb, mb in zip(columns, means)] for ca, ma in zip(columns, means)]


def test_whitened_embeddings_equal_exact_ones(spark, tmp_path):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1] + 10).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate([*vectors, *vectors[:50], vectors[0]])]
    odd = [(1000, None, "x"), (1001, [float("nan")] + [1.0] * 5, "x"), (1002, [None] * 6, "x"), (1003, [float("inf")] * 6, "x"), (1004, [], "x")]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label string").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = whitening.embeddings_whitened(spark, str(tmp_path)).toPandas()

    x = np.floor(np.array([r[1] for r in rows]) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, totals = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.array(exact_covariance(fit)))
    assert len(found) == 4 * len(rows) and set(found.n) == {n}
    assert found.identity_error.max() < 1e-9
    for component in range(1, 5):
        own = found[found.component == component].sort_values("vec_id")
        y = (x - totals / n) @ axes[:, -component] / np.sqrt(values[-component])
        sign = np.sign(y[0] * own.whitened.iloc[0])
        assert np.allclose(own.whitened, sign * y, atol=1e-9)
        assert np.allclose(own.explained, values[-component] / values.sum())
        assert own.deviation.tolist() == [sum((n * int(a) - int(t)) ** 2 for a, t in zip(v, totals)) for v in x]


def test_sums_stay_exact_for_large_entries(spark):
    x = [[2**40 + i, -(2**39) * i, i % 2] for i in range(5)]
    fitted = whitening.fit_whitening(spark.createDataFrame([(v,) for v in x], "x array<long>"), 3)
    assert fitted.totals == [sum(c) for c in zip(*x)]
    assert np.isclose(fitted.trace, sum(exact_covariance(x)[i][i] for i in range(3)), rtol=1e-15)


def test_vectors_that_do_not_vary(spark):
    rows = spark.createDataFrame([(i, [1.0, float(i % 2)]) for i in range(6)], "row long, x array<double>")
    found = whitening.whitened_vectors(rows, F.col("x")).collect()
    assert len(found) == 6 and all(r.whitened[1] is None and abs(abs(r.whitened[0]) - 1) < 1e-12 for r in found)
    same = whitening.whitened_vectors(rows.where("row = 1"), F.col("x")).first()
    assert same.n == 1 and same.whitened == [None, None] and same.deviation == 0 and same.explained == [None, None]
    assert whitening.whitened_vectors(rows.limit(0), F.col("x")).count() == 0


def test_vectors_of_different_lengths_raise_an_error(spark):
    rows = spark.createDataFrame([([1.0],), ([1.0, 2.0],)], "v array<double>")
    with pytest.raises(ValueError, match="same number"):
        whitening.whitened_vectors(rows, F.col("v"))
