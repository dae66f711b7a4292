"""Vectors as whole numbers, so that scores and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 256


def complete(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))


def whole(vector: Column, scale: int = SCALE) -> Column:
    """The components times `scale`, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def matrix(column: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """One row for each vector of longs; shorter ones are followed by zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes, values = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64), column.flatten().to_numpy()
    width = max(width, int(sizes.max(initial=0)))
    if len(values) == len(sizes) * width:
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out
