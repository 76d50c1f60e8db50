"""Vectors as compact binary rows, and what counts as a usable one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector has a direction: not NULL, empty or all zero, every component finite."""
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(column).isNotNull() & ~bad & F.exists(column, lambda x: x != 0))


def to_matrix(column):
    """An Arrow list column of equally long vectors as a matrix of doubles."""
    import numpy as np
    import pyarrow.compute as pc

    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(set(pc.list_value_length(column).to_pylist())) > 1:
        raise ValueError("vectors differ in length")
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def unit(matrix):
    """Rows scaled to length one; scaled by their largest component first, so no square overflows or vanishes."""
    import numpy as np

    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
