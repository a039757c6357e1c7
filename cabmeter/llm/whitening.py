"""Whitening of embeddings: uncorrelated leading components of unit variance.

Tasks add up sums and centred products of their vectors; only those totals, which grow
with the number of dimensions and not of rows, reach the driver. The components found
there go to every task with the projection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.eigen import leading_eigen

#: Components with less than this share of the variance are rounding, not directions of the data.
LEAST_SHARE = 1e-10


@dataclass(frozen=True)
class Whitening:
    """What whitening learned: ``n`` vectors with ``sums`` per dimension, the total variance,
    and the leading components (columns of ``vectors``) with their variances ``values``."""

    n: int
    sums: np.ndarray
    variance: float
    values: np.ndarray
    vectors: np.ndarray


def _matrices(column: pa.Array, size: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, matrix) of the complete vectors of each length, or of one length only.

    Vectors that are null or hold null or non-finite entries are left out.
    """
    lengths = column.value_lengths().fill_null(-1).to_numpy()
    for length in np.unique(lengths[lengths > 0]) if size is None else [size]:
        rows = np.flatnonzero(lengths == length)
        flat = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        matrix = flat.reshape(-1, length)
        whole = np.isfinite(matrix).all(axis=1)
        yield rows[whole], matrix[whole]


def _totals(rows: DataFrame, vector_col: str, add: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all tasks of the matrices that ``add`` returns for each batch of vectors."""

    def run(batches):
        total = 0
        for batch in batches:
            for _, matrix in _matrices(batch.column(0), size):
                total = total + add(matrix)
        total = np.atleast_2d(total)
        for i, row in enumerate(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(row), i)), pa.array(np.arange(len(row))), pa.array(row, pa.float64())], names=["i", "j", "part"])

    parts = rows.select(vector_col).mapInArrow(run, "i bigint, j bigint, part double")
    found = parts.groupBy("i", "j").agg(F.sum("part").alias("part")).toArrow()
    i, j, part = (c.to_numpy() for c in found.columns)
    total = np.zeros((i.max(initial=0) + 1, j.max(initial=0) + 1))
    total[i, j] = part
    return total


def fit_whitening(rows: DataFrame, vector_col: str = "embedding", components: int = 8) -> Whitening | None:
    """Learns up to ``components`` leading components from all complete vectors of ``rows``.

    If vectors differ in length, the most frequent length counts, the smaller one on a
    tie. Repeated rows count each time. Without a complete vector there is nothing to
    learn and the result is None. Sums of whole numbers are exact up to 2**53.
    """

    def add_up(batches):
        known: dict = {}
        for batch in batches:
            for _, matrix in _matrices(batch.column(0)):
                n, total = known.get(matrix.shape[1], (0, 0.0))
                known[matrix.shape[1]] = n + len(matrix), total + matrix.sum(axis=0)
        for size, (n, total) in known.items():
            columns = [np.full(size, size), np.arange(size), np.full(size, n), total]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["size", "j", "n", "total"])

    parts = rows.select(vector_col).mapInArrow(add_up, "size bigint, j bigint, n bigint, total double")
    sums = parts.groupBy("size", "j").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    by_size = sums.groupBy("size").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("j", "total"))).alias("sums"))
    first = by_size.where("n > 0").orderBy(F.desc("n"), "size").select("n", "sums.total").first()
    if first is None:
        return None
    n, total = first.n, np.array(first.total)
    mean = total / n

    def products(matrix):
        centred = matrix - mean
        return centred.T @ centred

    covariance = _totals(rows, vector_col, products, len(total)) / n
    values, vectors = leading_eigen((covariance + covariance.T) / 2, components)
    variance = float(np.trace(covariance))
    kept = values > LEAST_SHARE * variance
    return Whitening(n, total, variance, values[kept], vectors[:, kept])


def whiten(rows: DataFrame, model: Whitening, vector_col: str = "embedding", out_col: str = "whitened") -> DataFrame:
    """``rows`` with their components over their standard deviations as the array ``out_col``.

    Rows without a complete vector of the learned length are left out.
    """
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), f"`{out_col}` array<double>"])
    mean, scaled = model.sums / model.n, model.vectors / np.sqrt(model.values)
    names, at = [*rows.columns, out_col], rows.columns.index(vector_col)

    def run(batches):
        for batch in batches:
            for chosen, matrix in _matrices(batch.column(at), len(mean)):
                white = (matrix - mean) @ scaled
                ends = pa.array(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1], pa.int32())
                column = pa.ListArray.from_arrays(ends, pa.array(white.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(chosen)).columns, column], names=names)

    return rows.mapInArrow(run, schema)


def identity_error(whitened: DataFrame, model: Whitening, column: str = "whitened") -> float:
    """The largest difference between the covariance of whitened vectors and the identity matrix."""
    size = len(model.values)
    if not size:
        return 0.0

    def add(matrix):
        return np.vstack([matrix.T @ matrix, matrix.sum(axis=0)])

    total = _totals(whitened, column, add, size) / model.n
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(size)).max())
