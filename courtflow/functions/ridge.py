"""Ridge regression whose equations stay on the cluster.

The sums of products of a least-squares problem are one row per pair of
unknowns that occur together.  Conjugate gradients solve the system with these rows:
each step multiplies them by the current direction in one Spark job, and only
vectors with one value per unknown reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TOLERANCE = 1e-13


def _multiplied(products: DataFrame, vector: np.ndarray) -> np.ndarray:
    """The matrix (``i``, ``j``, ``value``) times ``vector``; each task sends one partial sum."""
    shared = products.sparkSession.sparkContext.broadcast(vector)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value))
        for batch in batches:
            i, j, value = (column.to_numpy() for column in batch.columns)
            total += np.bincount(i, value * shared.value[j], len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["i", "value"])

    parts = products.select("i", "j", "value").mapInArrow(run, "i long, value double").toArrow()
    shared.destroy()
    return np.bincount(parts.column("i").to_numpy(), parts.column("value").to_numpy(), len(vector))


def solve(products: DataFrame, right: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """The x with (products + diag(penalty)) x = right.

    ``products`` should be stored, since every step reads it.  The matrix is scaled
    by its diagonal, which keeps the number of steps low.
    """
    diagonal = penalty.copy()
    own = products.where("i = j").select("i", "value").toArrow()
    diagonal[own.column("i").to_numpy()] += own.column("value").to_numpy()
    scale = 1 / np.sqrt(np.where(diagonal > 0, diagonal, 1))
    x, rest = np.zeros(len(right)), scale * right
    direction, size = rest.copy(), rest @ rest
    enough = TOLERANCE ** 2 * size
    for _ in range(10 * len(right)):
        if size <= enough:
            break
        moved = scale * (_multiplied(products, scale * direction) + penalty * scale * direction)
        step = size / (direction @ moved)
        x += step * direction
        rest -= step * moved
        size, before = rest @ rest, size
        direction = rest + size / before * direction
    return scale * x
