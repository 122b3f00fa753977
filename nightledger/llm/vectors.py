"""Vectors of a table as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vector_length(rows: DataFrame, column: str = "embedding") -> int:
    """The commonest length of the table's vectors, of equally common ones the longest; 0 without any."""
    sizes = rows.where(F.size(column) > 0).groupBy(F.size(column).alias("length")).count()
    found = sizes.orderBy(F.desc("count"), F.desc("length")).first()
    return found["length"] if found else 0


def usable_vectors(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and values (as doubles) of the vectors that have ``length`` entries, all of them finite."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    at = np.flatnonzero(pc.list_value_length(column).fill_null(-1).to_numpy(zero_copy_only=False) == length)
    entries = column.take(pa.array(at)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, length)
    finite = np.isfinite(entries).all(axis=1)
    return at[finite], entries[finite]
