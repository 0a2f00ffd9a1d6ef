"""Embedding columns as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dimensions(rows: DataFrame, vector_col: str) -> int:
    """The length that most vectors have, the greater one of equally frequent lengths; 0 without vectors."""
    lengths = rows.groupBy(F.size(vector_col).alias("length")).count().where("length > 0")
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return most["length"] if most else 0


def matrix(column: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors as a float64 matrix, and the positions of their rows.

    Null vectors, those of another length, zero vectors and those that hold a null, NaN or
    infinite component are left out.
    """
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(sizes == dims)
    flat = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    values = flat.reshape(len(rows), dims)
    good = np.isfinite(values).all(axis=1) & (values != 0).any(axis=1)
    return values[good], rows[good]


def unit(values: np.ndarray) -> np.ndarray:
    """The rows scaled to length one; scaled by their largest component first, so none overflows."""
    values = values / np.abs(values).max(axis=1, initial=0, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def lists(values: np.ndarray) -> pa.ListArray:
    """A matrix as a column of arrays."""
    return pa.ListArray.from_arrays(
        pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel())
    )
