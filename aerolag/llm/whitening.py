"""Whitening of vectors with a covariance that is exact up to its last rounding.

Entries become whole numbers first. For two dimensions x and y,

    2 cov(x, y) = var(x + y) - var(x) - var(y)

so that squares alone are added up: one sum for every dimension and one for every pair of
dimensions. They are whole numbers and need no particular order, so that every run gives
the same result however the rows are spread. Only these sums, whose number depends on the
dimensions alone, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.llm.staging import packed, staged
from aerolag.sources.tables import read_table

# Steps that an entry of 1 is cut into.
STEPS = 256
COMPONENTS = 4
# Rows squared together, and the size of an entry above which a product could pass 64 bits.
ROWS_TOGETHER = 1_024
LARGE = 1 << 29


def whole_entries(vector: Column, steps: int = STEPS) -> Column:
    """Entries rounded down to whole steps; null where the vector or an entry is missing or not finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(vector.isNotNull() & finite & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, terms: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Column sums of ``terms`` over all vectors ``x``: whole numbers of any size."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            x = _matrix(batch.column("x"))
            for at in range(0, len(x), ROWS_TOGETHER):
                total = total + terms(x[at : at + ROWS_TOGETHER]).astype(object)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"place": pa.array(range(len(total)), pa.int32()), "part": [str(t) for t in total]})

    parts = rows.select("x").mapInArrow(partial, "place int, part string")
    sums = parts.groupBy("place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()
    return [int(r["total"]) for r in sorted(sums, key=lambda r: r["place"])]


def _pair_squares(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Sums of squares of every centred dimension, then of every sum of two dimensions."""
    centred = x - centre
    if np.abs(centred).max(initial=0) >= LARGE:
        centred = centred.astype(object)
    columns = np.ascontiguousarray(centred.T)
    parts = [(columns**2).sum(1)]
    for i in range(len(columns) - 1):
        both = columns[i + 1 :] + columns[i]
        parts.append((both * both).sum(1) if both.dtype == object else np.einsum("ij,ij->i", both, both))
    return np.concatenate(parts)


@dataclass
class Whitening:
    """``n`` fitted vectors with sums ``totals``; the columns of ``axes`` are unit eigenvectors
    of their covariance, with falling ``variances``."""

    n: int
    totals: list[int]
    axes: np.ndarray
    variances: np.ndarray
    trace: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Centred vectors projected on the axes, each to a variance of 1; NaN on an axis without any."""
        whole = np.array([t // self.n for t in self.totals])
        rest = np.array([t % self.n / self.n for t in self.totals])
        with np.errstate(divide="ignore", invalid="ignore"):
            scale = np.where(self.variances > 0, 1 / np.sqrt(self.variances), np.nan)
        return ((x - whole) - rest) @ self.axes * scale

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """Sum over dimensions of (n x - total) squared, exact as long as it fits 64 bits."""
        # Arithmetic modulo 2**64 gives the exact result whenever that fits.
        n, totals = np.uint64(self.n % 2**64), np.array([t % 2**64 for t in self.totals], dtype=np.uint64)
        away = x.astype(np.int64).view(np.uint64) * n - totals
        return (away * away).sum(1, dtype=np.uint64).view(np.int64)


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all vectors ``x`` of whole numbers; None if there are none.

    Squares are taken of vectors centred at the whole part of the mean. What the fraction
    adds to a sum of squares is known exactly, and taken off.
    """
    n = distinct.count()
    if n == 0:
        return None
    totals = _summed(distinct, lambda x: x.astype(object).sum(0) if np.abs(x).max(initial=0) >= 1 << 50 else x.sum(0))
    centre = np.array([t // n for t in totals])
    squares = _summed(distinct, lambda x: _pair_squares(x, centre))
    d = len(totals)
    rest = [t % n for t in totals]  # sums of the centred vectors

    def variance(square: int, total: int) -> Fraction:
        return Fraction(n * square - total * total, n * n)

    own = [variance(squares[i], rest[i]) for i in range(d)]
    covariance, at = np.diag([float(v) for v in own]), d
    for i in range(d):
        for j in range(i + 1, d):
            covariance[i, j] = covariance[j, i] = float((variance(squares[at], rest[i] + rest[j]) - own[i] - own[j]) / 2)
            at += 1
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    # Rounding leaves traces on axes along which nothing varies.
    values = np.where(values > values[0] * d * np.finfo(float).eps, values, 0.0)
    return Whitening(n, totals, axes, values, float(sum(own)))


def identity_error(distinct: DataFrame, fitted: Whitening) -> float:
    """Largest absolute difference between the covariance of the whitened fit vectors and the identity."""
    k = len(fitted.variances)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, np.zeros(k), np.zeros((k, k))
        for batch in batches:
            y = fitted.apply(_matrix(batch.column("x")))
            n, sums, products = n + len(y), sums + y.sum(0), products + y.T @ y
        yield pa.RecordBatch.from_pydict({"place": pa.array(range(k + k * k), pa.int32()), "part": np.concatenate([sums, products.ravel()])})

    parts = distinct.select("x").mapInArrow(partial, "place int, part double")
    found = np.array([r["total"] for r in parts.groupBy("place").agg(F.sum("part").alias("total")).orderBy("place").collect()])
    means = found[:k] / fitted.n
    apart = found[k:].reshape(k, k) / fitted.n - np.outer(means, means) - np.eye(k)
    varies = fitted.variances > 0
    return float(np.abs(apart[np.ix_(varies, varies)]).max(initial=0.0))


def whitened_vectors(rows: DataFrame, vector: Column, components: int = COMPONENTS) -> DataFrame:
    """For every row with a usable vector, a struct ``row`` of its columns, an array ``whitened``
    of up to ``components`` numbers, ``deviation``, and per run ``n``, ``explained`` and ``identity_error``.

    Each distinct vector counts once in the fit. Rows whose vector is null, empty or holds
    null or non-finite entries are left out. All vectors need the same length; others raise
    an error. An axis along which the vectors don't vary gives null. ``deviation`` is exact
    while it fits 64 bits.
    """
    usable = packed(rows, x=whole_entries(vector)).where("x is not null")
    distinct = staged(usable.select("x").distinct(), "distinct-vectors")
    lengths = distinct.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if lengths[0] != lengths[1]:
        raise ValueError(f"vectors have from {lengths[0]} to {lengths[1]} entries; all need the same number")
    fitted = fit_whitening(distinct, components)
    if fitted is None:
        fitted, error = Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0), 0.0
    else:
        error = identity_error(distinct, fitted)

    @F.arrow_udf("struct<whitened: array<double>, deviation: bigint>")
    def applied(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = _matrix(batch)
            y = fitted.apply(x)
            flat = pa.array(y.ravel(), pa.float64(), mask=np.isnan(y.ravel()))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(y) + 1) * y.shape[1], pa.int32()), flat)
            yield pa.StructArray.from_arrays([lists, pa.array(fitted.deviations(x), pa.int64())], names=["whitened", "deviation"])

    shares = [float(v) / fitted.trace if fitted.trace else None for v in fitted.variances]
    return usable.select("row", applied("x").alias("found")).select(
        "row",
        "found.whitened",
        "found.deviation",
        F.lit(fitted.n).cast("long").alias("n"),
        F.array(*[F.lit(s).cast("double") for s in shares]).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def embeddings_whitened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on the first components, one row for each."""
    found = whitened_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), F.col("embedding"))
    each = found.select("*", F.posexplode("whitened").alias("place", "value"))
    return each.select(
        "row.vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        F.col("value").alias("whitened"),
        F.get("explained", F.col("place")).alias("explained"),
        "identity_error",
    )
