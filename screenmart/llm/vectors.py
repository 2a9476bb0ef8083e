"""Preparation shared by the vector operators: usable vectors, each distinct one once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for a vector that is not null, not all zero, and holds finite components only."""
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """A column of lists as rows of doubles, ``width`` of them at least; zeros follow shorter lists."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    length = column.value_lengths().to_numpy()
    width = max(width, int(length.max(initial=0)))
    if len(values) == len(column) * width:
        return values.reshape(len(column), width)
    out = np.zeros((len(column), width))
    out[np.arange(width) < length[:, None]] = values
    return out


def sample_matrix(frame: DataFrame, column: str, size: int, width: int) -> np.ndarray:
    """At most ``size`` vectors, those whose contents hash lowest."""
    rows = frame.select(column).orderBy(F.xxhash64(column)).limit(size).collect()
    return matrix(pa.array([row[0] for row in rows], pa.list_(pa.float64())), width)
