"""Whitening of embeddings: their largest principal components, each scaled to unit variance.

Only sums over all vectors reach the driver: one per dimension, then the
covariance matrix, whose size depends on the dimensions alone.  Its largest
eigenpairs are found there by contour integration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.common import map_batches
from fleetscope.llm.contour import largest_eigenpairs

ROWS = 4096  # vectors handled at once in a task


def usable(vector: str) -> Column:
    """Whether a vector is neither null nor empty and all its entries are finite numbers (below 2**50, to fit a long when scaled)."""
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < 2.0**50), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def whole_numbers(vector: str, scale: int, offset: int) -> Column:
    """``floor(scale * c) + offset`` for each entry c of a usable vector, as longs; null for others."""
    return F.when(usable(vector), F.transform(vector, lambda c: F.try_add(F.floor(c.cast("double") * scale), F.lit(offset).cast("long"))))


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of a batch with their vectors x as the rows of a matrix."""
    for at in range(0, batch.num_rows, ROWS):
        part = batch.slice(at, ROWS)
        yield part, part.column("x").flatten().to_numpy().reshape(part.num_rows, -1)


def _product_sums(vectors: DataFrame, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of the products of every two entries of ``centred(x)``."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for _, x in _blocks(batch):
                y = centred(x)
                total = total + y.T @ y
        if np.ndim(total):
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "v"])

    cells = map_batches(vectors.select("x"), summed, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    side = int(cells["i"].max()) + 1 if len(cells) else 0
    out = np.zeros((side, side))
    out[cells["i"], cells["j"]] = cells["v"]
    return out


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Whitened values of all vectors on their largest principal components.

    ``vectors`` has vec_id and x, an array of longs of one length in all rows;
    other columns are ignored.  Components are unit eigenvectors of the
    covariance (divisor n) over all rows, numbered from 1 by falling
    eigenvalue; each points to the side where its largest entry is positive.
    Directions in which the vectors do not vary can't be scaled and are left
    out, so equal vectors alone give no rows.

    Per row and component: vec_id, component, n, deviation (squared distance
    of n * x from the sum of all vectors, exact), whitened, explained (the
    component's share of the variance) and identity_error (the largest
    difference of the whitened values' covariance from the identity, measured
    over all rows).  Repeated rows count, and are returned, each time.
    """
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    entry = vectors.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.count("*").alias("n"), F.sum(F.col("v").cast("decimal(38,0)")).alias("s"))
    sums = sorted(entry.collect())
    if not sums:
        return vectors.sparkSession.createDataFrame([], schema)
    if len({r.n for r in sums}) > 1:
        raise ValueError("vectors differ in their number of dimensions")
    n, total = sums[0].n, [int(r.s) for r in sums]
    # the mean's whole part is taken off in whole numbers, so that nothing is rounded before it
    whole = np.array([s // n for s in total], np.int64)
    rest = np.array([s % n / n for s in total])
    centred = lambda x: (x - whole) - rest

    covariance = _product_sums(vectors, centred) / n
    values, axes = largest_eigenpairs(covariance, min(components, len(total)))
    varied = values > len(total) * np.finfo(float).eps * np.trace(covariance)
    values, axes = values[varied], axes[:, varied]
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    axes = axes * np.sign(axes[np.abs(axes).argmax(0), np.arange(len(values))])
    whitening, explained = axes / np.sqrt(values), values / np.trace(covariance)
    error = float(np.abs(_product_sums(vectors, lambda x: centred(x) @ whitening) / n - np.eye(len(values))).max())

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, sums = len(values), np.array(total, object)
        for batch in batches:
            for part, x in _blocks(batch):
                far = ((x.astype(object) * n - sums) ** 2).sum(1)  # Python's whole numbers have no largest value
                each = lambda column: np.repeat(column, k)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("vec_id").take(pa.array(each(np.arange(part.num_rows)))),
                        pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), part.num_rows)),
                        pa.array(np.full(part.num_rows * k, n)),
                        pa.array(each(np.array([Decimal(v) for v in far], object)), pa.decimal128(38, 0)),
                        pa.array((centred(x) @ whitening).ravel()), pa.array(np.tile(explained, part.num_rows)),
                        pa.array(np.full(part.num_rows * k, error)),
                    ],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return map_batches(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "x"), whitened, schema)
