"""Whitening of embeddings: project vectors on their main components at unit variance.

Entries are counted in steps of 1/256, so means and covariances come from whole
numbers and don't depend on the order of the rows. The covariance is taken over
distinct vectors, about the whole number nearest to the mean; its eigenvectors
come from contour integration on the driver, which only ever holds matrices of
the vectors' length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.eigen import largest_eigenpairs
from tillroll.llm.scratch import Scratch

STEPS = 256


@dataclass(frozen=True)
class Whitening:
    n: int  # distinct vectors
    sums: list[int]  # of their entries, by dimension
    values: np.ndarray  # variance along each component, falling
    components: np.ndarray  # unit columns
    trace: float  # of the covariance
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        whole = np.array([s // self.n for s in self.sums], np.float64)
        part = np.array([s % self.n / self.n for s in self.sums])
        return ((x - whole) - part) @ (self.components / np.sqrt(self.values))


def stepped(vectors: DataFrame) -> DataFrame:
    """Complete vectors of the most common length, with entries as whole steps (`x`, array of long)."""
    entry = lambda c: F.floor(c.cast("double") * STEPS)
    complete = vectors.where("size(embedding) > 0").where(
        ~F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    )
    length = complete.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    complete = complete.where(F.size("embedding") == (length.length if length else 0))
    return complete.select("vec_id", F.transform("embedding", entry).alias("x"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            yield batch, batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _summed(fit: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of the matrix that `part` makes of some of them."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _rows(batches):
            own = part(x)
            total = own if total is None else total + own
        if total is not None:
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], names=["i", "row"])

    def combine(table: pa.Table) -> pa.Table:
        total = np.sum([np.array(row, np.float64) for row in table.column("row").to_pylist()], axis=0)
        return pa.table({"i": table.column("i").slice(0, 1), "row": pa.array([total])})

    schema = "i int, row array<double>"
    found = fit.select("x").mapInArrow(add, schema).groupBy("i").applyInArrow(combine, schema).collect()
    return np.array([row.row for row in sorted(found, key=lambda row: row.i)])


def fit_whitening(fit: DataFrame, components: int) -> Whitening | None:
    """Fit over distinct vectors `x`; None for an empty table."""
    totals = fit.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(
        F.count("*").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("total")
    )
    totals = totals.orderBy("i").collect()
    if not totals:
        return None
    n, sums = totals[0].n, [int(row.total) for row in totals]
    near = np.array([(2 * s + n) // (2 * n) for s in sums], np.float64)
    off = np.array([(s - n * int(m)) / n for s, m in zip(sums, near)])

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - near
        return centred.T @ centred

    covariance = _summed(fit, products) / n - np.outer(off, off)
    values, vectors = largest_eigenpairs(covariance, components)
    fitted = Whitening(n, sums, values, vectors, float(np.trace(covariance)))
    if not len(values):
        return fitted

    def white_products(x: np.ndarray) -> np.ndarray:
        white = fitted.apply(x)
        return white.T @ white

    error = np.abs(_summed(fit, white_products) / n - np.eye(len(values))).max()
    return Whitening(n, sums, values, vectors, fitted.trace, float(error))


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Whitened coordinates of each vector along the first `components` components.

    `vectors` needs vec_id and embedding (array of numbers); other columns are
    ignored. Rows whose vector is null, empty, or holds a null or non-finite entry
    are left out, as are vectors of another length than most. Repeated vectors count
    once in the fit, and each of their rows is returned.

    Returns a row for each remaining row and component: vec_id, component (from 1,
    by falling variance), n (distinct vectors), deviation (exact squared distance
    from the mean times n squared; null beyond 38 digits), whitened, explained (share of all
    variance) and identity_error (largest entry by which the covariance of the
    whitened vectors differs from the identity). Without variance no row is returned.
    """
    scratch = Scratch(vectors.sparkSession, "whitening")
    rows = scratch.save("rows", stepped(vectors))
    fit = scratch.save("fit", rows.select("x").distinct())
    fitted = fit_whitening(fit, components)
    scratch.drop("fit")
    kind = dict(rows.dtypes)["vec_id"]
    schema = f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if fitted is None or not len(fitted.values):
        return vectors.sparkSession.createDataFrame([], schema)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = len(fitted.values), np.array(fitted.sums, object)
        squares = int((sums * sums).sum())
        for batch, x in _rows(batches):
            largest = float(np.abs(x).max())
            safe = largest * max(largest, *map(abs, fitted.sums)) * x.shape[1] < 2**62
            exact, by = (x, sums.astype(np.int64)) if safe else (x.astype(object), sums)
            # sum of (n x - S)^2, from whole numbers of any size
            own, cross = (exact * exact).sum(axis=1).astype(object), (exact @ by).astype(object)
            deviation = fitted.n**2 * own - 2 * fitted.n * cross + squares
            deviation = [d if d < 10**38 else None for d in deviation]
            repeated = np.repeat(np.arange(batch.num_rows), count)
            total = len(repeated)
            yield pa.record_batch(
                [
                    batch.column("vec_id").take(pa.array(repeated)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                    pa.array(np.full(total, fitted.n)),
                    pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(repeated)),
                    pa.array(fitted.apply(x).reshape(-1)),
                    pa.array(np.tile(fitted.values / fitted.trace, batch.num_rows)),
                    pa.array(np.full(total, fitted.identity_error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(project, schema)
