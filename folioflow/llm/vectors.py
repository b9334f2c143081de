"""Vectors held in array columns: which are usable, and as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(column: str) -> Column:
    """Whether an array is there and has only finite numbers."""
    return F.coalesce(F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """One row per vector; shorter vectors are filled up with zeros."""
    values, lengths = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)
    if (lengths == size).all():
        return values.reshape(len(column), size)
    rows = np.zeros((len(column), size), values.dtype)
    rows[np.arange(size) < lengths[:, None]] = values
    return rows
