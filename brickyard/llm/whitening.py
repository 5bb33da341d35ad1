"""Whitening of embeddings by their covariance, which is found from variances alone.

Vectors are rounded to whole steps, so that every sum over them is exact.  Tasks add up the squares
of the centred values of each dimension, and of each sum of two dimensions.  Because

    var(a + b) = var(a) + var(b) + 2 cov(a, b)

the differences of these variances give every covariance.  Only sums leave the tasks: one number for
each pair of dimensions, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.session import materialize

#: Steps beyond this would not fit an INT.
STEP_LIMIT = 2.0 ** 31
#: Squares of smaller numbers can be added up in 64 bits over a whole batch.
SMALL = 2 ** 23


@dataclass
class Whitening:
    """Centre and principal axes of a set of vectors, counted in whole steps."""
    count: int
    sums: list[int]
    axes: np.ndarray       # one row per component, of length 1
    variances: np.ndarray  # of the components, falling
    total_variance: float

    def project(self, steps: np.ndarray) -> np.ndarray:
        """Uncorrelated coordinates of unit variance, one column per component."""
        centred = steps - np.array([s / self.count for s in self.sums])
        return centred @ self.axes.T / np.sqrt(self.variances)

    def deviation(self, steps: np.ndarray) -> list[int]:
        """Squared distance from the centre times the squared count, exactly."""
        apart = steps.astype(object) * self.count - np.array(self.sums, dtype=object)
        return (apart * apart).sum(axis=1).tolist()


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    steps = batch.column("steps")
    return steps.flatten().to_numpy().astype(np.int64).reshape(len(steps), -1)


def _steps(vector: Column, scale: int) -> Column:
    """A vector's entries in whole steps of ``1 / scale``; null if it has none or one that is no number."""
    def fits(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < STEP_LIMIT)
    entries = vector.cast("array<double>")
    return F.when((F.size(entries) > 0) & F.forall(entries, fits),
                  F.transform(entries, lambda x: F.floor(x * scale).cast("int")))


def _squares(distinct: DataFrame, centre: list[int]) -> dict[tuple[int, int], int]:
    """Sum of the squared centred values of each dimension ``(i, i)`` and of each sum ``(i, j)``."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centre), len(centre)), dtype=object)
        for batch in batches:
            values = _matrix(batch) - np.array(centre)
            if len(values) and np.abs(values).max() >= SMALL:
                values = values.astype(object)
            for i in range(len(centre)):
                pairs = values[:, i + 1:] + values[:, i:i + 1]
                totals[i, i] += int((values[:, i] ** 2).sum())
                totals[i, i + 1:] += (pairs ** 2).sum(axis=0)
        i, j = np.triu_indices(len(centre))
        sums = [Decimal(int(total)) for total in totals[i, j]]
        yield pa.record_batch({"i": i.astype(np.int32), "j": j.astype(np.int32),
                               "total": pa.array(sums, pa.decimal128(38, 0))})

    partial = distinct.mapInArrow(add_up, "i int, j int, total decimal(38,0)")
    return {(r.i, r.j): int(r.total) for r in partial.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}


def _covariance(squares: dict[tuple[int, int], int], rest: list[int], count: int) -> np.ndarray:
    """Covariances, from sums of squares about a whole number near each mean; ``rest`` is the sum of
    each dimension about it."""
    def variance(i: int, j: int) -> int:  # times the squared count
        total = rest[i] if i == j else rest[i] + rest[j]
        return count * squares[i, j] - total * total

    found = np.empty((len(rest), len(rest)))
    for i, j in squares:
        own = variance(i, j)
        shared = own if i == j else (own - variance(i, i) - variance(j, j)) // 2
        found[i, j] = found[j, i] = shared / count ** 2
    return found


def learn_whitening(distinct: DataFrame, components: int) -> Whitening:
    """Fit the column ``steps`` of ``distinct``, whose vectors have one length and are not empty.

    Components without variance are left out, so there may be fewer than asked for."""
    per_dimension = (distinct.select(F.posexplode("steps").alias("i", "x")).groupBy("i")
                     .agg(F.sum("x").alias("total"), F.count(F.lit(1)).alias("n")).orderBy("i").collect())
    count, sums = per_dimension[0].n, [int(r.total) for r in per_dimension]
    centre = [s // count for s in sums]
    covariance = _covariance(_squares(distinct, centre),
                             [s - count * c for s, c in zip(sums, centre, strict=True)], count)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors.T[::-1]
    used = values > max(values[0], 0) * len(values) * np.finfo(float).eps
    values, vectors = values[used][:components], vectors[used][:components]
    largest = np.abs(vectors).argmax(axis=1)[:, None]
    return Whitening(count, sums, vectors * np.sign(np.take_along_axis(vectors, largest, axis=1)), values,
                     float(np.trace(covariance)))


def identity_error(distinct: DataFrame, fitted: Whitening) -> float | None:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"w": pa.array(list(fitted.project(_matrix(batch))), pa.list_(pa.float64()))})

    k = len(fitted.variances)
    if not k:
        return None
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    w = F.col("w")
    found = distinct.mapInArrow(project, "w array<double>").agg(
        *[F.covar_pop(w[i], w[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs, strict=True))


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component: ``id, component, n, deviation, whitened, explained,
    identity_error``.

    Entries are taken in whole steps of ``1 / scale``.  Every distinct vector counts once for the
    fit; ``n`` is their number.  ``component`` counts from 1 by falling variance, ``explained`` is its
    share of the whole, and ``identity_error`` is the largest entry by which the whitened vectors'
    covariance misses the identity.  ``deviation`` is the squared distance of ``n`` times the vector
    from the sum of all, in steps.

    Vectors that are null or empty, or hold an entry that is null, not finite or beyond 2^31 steps,
    get no rows; nor do those of another length than most have (of equally frequent lengths, the
    greatest counts).  Repeated rows get rows of their own.  Components without variance have no
    rows, so a table without two different vectors gives none.
    """
    spark = vectors.sparkSession
    schema = ("id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    known = vectors.select(F.col(id_col).cast("bigint").alias("id"), _steps(F.col(vector_col), scale).alias("steps"))
    known = known.filter("steps is not null")
    length = known.groupBy(F.size("steps").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return spark.createDataFrame([], schema)
    known = known.filter(F.size("steps") == length["length"])
    distinct = materialize(known.select("steps").distinct(), "distinct-vectors")
    fitted = learn_whitening(distinct, components)
    error = identity_error(distinct, fitted)
    shares = fitted.variances / fitted.total_variance if len(fitted.variances) else fitted.variances

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(shares)
        for batch in batches:
            steps = _matrix(batch)
            deviation = np.repeat(np.array([Decimal(d) for d in fitted.deviation(steps)], dtype=object), k)
            rows = len(steps) * k
            yield pa.record_batch({
                "id": batch.column("id").take(pa.array(np.repeat(np.arange(len(steps)), k))),
                "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(steps)),
                "n": np.full(rows, fitted.count), "deviation": pa.array(deviation, pa.decimal128(38, 0)),
                "whitened": fitted.project(steps).ravel(), "explained": np.tile(shares, len(steps)),
                "identity_error": pa.array([error] * rows, pa.float64())})

    return known.mapInArrow(project, schema)
