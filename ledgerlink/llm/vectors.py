"""Embeddings as whole numbers, so that distances and means are exact.

A component x becomes floor(scale * x), held within ``LIMIT`` either side so
that squared distances fit 64 bits (65,536 at a scale of 256).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path

LIMIT = 1 << 24


def usable(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` components, none of them null, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == size) & finite, F.lit(False))


def whole(column: pa.Array, size: int, scale: int) -> np.ndarray:
    """Vectors of a batch as a matrix of integers, one row each."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(values * scale), -LIMIT, LIMIT).astype(np.int64).reshape(-1, size)


def matrix(column: pa.Array, *shape: int) -> np.ndarray:
    """A column of integer lists as an array of ``shape`` per row."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, *shape)


def lists(rows: np.ndarray) -> pa.Array:
    """An array with one row per record as a column of integer lists."""
    flat = rows.reshape(len(rows), -1)
    ends = np.arange(len(rows) + 1, dtype=np.int32) * flat.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.ravel().astype(np.int32)))


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back, column by column as needed."""
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)
