"""Whitening of embeddings: principal components scaled to variance one, from exact integer statistics.

Entries are cut to multiples of 1/256, which makes every sum exact and
independent of the order and partitioning of the rows.  The covariance of two
dimensions comes from variances alone: that of their sum, less that of each,
is twice their covariance.  So tasks add up one squared centred value for each
dimension and one for the sum of each pair of dimensions; what they return has
a size fixed by the number of dimensions.  The assembled matrix is decomposed
on Spark's driver.

Every distinct vector counts once in the statistics, and every row is
whitened.  Rows whose vector is null, has null, infinite or NaN entries or
entries of 2**40 or more, or has another length than most vectors, are left
out.  Components without variance can't be scaled and are left out too, so
tables with a single distinct vector, or without rows, give no rows.
Repeated rows are returned as often as they occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.frames import read_table
from marketframe.session import new_work_dir

STEPS = 256
LARGEST = float(2**40)
COMPONENTS = 4
_EXACT = 1 << 20  # sums of squares of a batch below this stay within 64 bits


class Whitening(NamedTuple):
    """A fitted whitening; ``sums / n`` is the mean, ``directions`` has a row per component, ``variances`` fall."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    trace: float


def whole_vectors(rows: DataFrame, embedding: str = "embedding") -> DataFrame:
    """The usable rows with ``steps``, the vector in whole multiples of 1/256."""
    usable = F.forall(embedding, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    rows = rows.where(F.coalesce(usable, F.lit(False)) & (F.size(embedding) > 0))
    usual = rows.groupBy(F.size(embedding).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).select("n").first()
    return rows.where(F.size(embedding) == (usual[0] if usual else 0)).withColumn(
        "steps", F.transform(embedding, lambda c: F.floor(c.cast("double") * STEPS)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> dict[int, int]:
    """Exact sums over all ``steps`` of what ``measure`` gives per batch, by position."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(_matrix(batch.column(0))).astype(object)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([Decimal(int(v)) for v in total], pa.decimal128(38, 0))],
                                             names=["at", "value"])

    sums = vectors.select("steps").mapInArrow(run, "at int, value decimal(38,0)").groupBy("at").agg(F.sum("value").alias("value"))
    return {r.at: int(r.value) for r in sums.toLocalIterator()}


def pair_squares(centred: np.ndarray) -> np.ndarray:
    """Sums of squares of every dimension and, after each, of its sums with the later dimensions."""
    if len(centred) and np.abs(centred).max() >= _EXACT:
        centred = centred.astype(object)
    out = []
    for i in range(centred.shape[1]):
        pairs = centred[:, i:] + centred[:, i:i + 1]
        pairs[:, 0] = centred[:, i]
        out.append((pairs * pairs).sum(axis=0))
    return np.concatenate(out)


def covariance_of_squares(squares: list[int], n: int, rest: list[int]) -> np.ndarray:
    """The covariance matrix from ``pair_squares`` of values centred at whole numbers.

    ``rest`` is what those centred values add up to in each dimension; it is taken off exactly before dividing.
    """
    size = len(rest)
    at, found = 0, {}
    for i in range(size):
        for j in range(i, size):
            own = rest[i] if i == j else rest[i] + rest[j]
            found[i, j] = n * squares[at] - own * own  # n * n times the variance
            at += 1
    out = np.empty((size, size))
    for (i, j), value in found.items():
        cross = value if i == j else value - found[i, i] - found[j, j]
        out[i, j] = out[j, i] = cross / ((1 if i == j else 2) * n * n)
    return out


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on every row of ``steps``; None without rows."""
    n = vectors.count()
    if not n:
        return None
    sums = _total(vectors, lambda x: (x if np.abs(x).max() < _EXACT else x.astype(object)).sum(axis=0))
    sums = [sums[i] for i in range(len(sums))]
    centre = np.array([s // n for s in sums], np.int64)
    squares = _total(vectors, lambda x: pair_squares(x - centre))
    covariance = covariance_of_squares([squares[i] for i in range(len(squares))], n, [s % n for s in sums])
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1][:components], directions.T[::-1][:components]
    kept = variances > np.trace(covariance) * len(sums) * np.finfo(float).eps
    return Whitening(n, sums, directions[kept], variances[kept], float(np.trace(covariance)))


def project(steps: np.ndarray, fit: Whitening) -> np.ndarray:
    """Whitened values, a column per component.  The whole part of the mean is taken off as integers."""
    centre = np.array([s // fit.n for s in fit.sums], np.int64)
    rest = np.array([s % fit.n / fit.n for s in fit.sums])
    return (steps - centre - rest) @ (fit.directions / np.sqrt(fit.variances)[:, None]).T


def squared_deviations(steps: np.ndarray, fit: Whitening) -> list[int]:
    """Per row the exact sum of ``(n * x - sum) ** 2`` over the dimensions."""
    whole = steps - np.array([s // fit.n for s in fit.sums], np.int64)
    rest = [s % fit.n for s in fit.sums]
    if max(int(np.abs(whole).max(initial=0)), 1) * max(max(rest), _EXACT) * len(rest) >= 1 << 62:
        whole = whole.astype(object)
    squares, crossed = (whole * whole).sum(axis=1).tolist(), (whole * np.array(rest, whole.dtype)).sum(axis=1).tolist()
    fixed = sum(r * r for r in rest)
    return [fit.n * fit.n * int(a) - 2 * fit.n * int(b) + fixed for a, b in zip(squares, crossed)]


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """How far the covariance of the whitened fit vectors is from the identity at most, measured over all of them."""
    size = len(fit.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            if batch.num_rows:
                values = project(_matrix(batch.column(0)), fit)
                total += np.vstack([values.T @ values, values.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["at", "value"])

    sums = vectors.select("steps").mapInArrow(run, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    total = np.zeros((size + 1) * size)
    for row in sums.toLocalIterator():
        total[row.at] = row.value
    second, mean = total.reshape(size + 1, size)[:-1] / fit.n, total.reshape(size + 1, size)[-1] / fit.n
    return float(np.abs(second - np.outer(mean, mean) - np.eye(size)).max(initial=0))


def whiten(rows: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Per usable row and component: ``whitened``, ``explained`` (share of the variance), and the fit's ``n`` and ``identity_error``.

    ``deviation`` is the row's exact squared distance from the mean, in 1/256 and times ``n`` squared; null beyond 38 digits.
    """
    spark = rows.sparkSession
    whole = whole_vectors(rows.select(F.col(vec_id).alias("id"), F.col(embedding).alias("embedding")))
    path = new_work_dir(spark, "distinct-vectors")
    whole.select("steps").distinct().write.parquet(path)
    vectors = spark.read.parquet(path)
    fit = fit_whitening(vectors, components)
    id_type = whole.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if fit is None or not len(fit.variances):
        return spark.createDataFrame([], schema).withColumnRenamed("id", vec_id)
    error = identity_error(vectors, fit)
    size, explained = len(fit.variances), fit.variances / fit.trace

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                steps, rows = _matrix(batch.column(1)), batch.num_rows
                deviations = pa.array([Decimal(d) if d < 10**38 else None for d in squared_deviations(steps, fit)], pa.decimal128(38, 0))
                each = pa.array(np.repeat(np.arange(rows), size))
                columns = [batch.column(0).take(each), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), rows)),
                           pa.array(np.full(rows * size, fit.n)), deviations.take(each), pa.array(project(steps, fit).ravel()),
                           pa.array(np.tile(explained, rows)), pa.array(np.full(rows * size, error))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.select("id", "steps").mapInArrow(run, schema).withColumnRenamed("id", vec_id)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first whitened components of every embedding; a deviation too large for a long is null."""
    found = whiten(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
