"""Rows of an embedding table as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """``id, vector`` and the ``others`` for the vectors that have a direction.

    A vector that is null, empty, zero, or holds a null or non-finite component
    is left out, and so is a row without an id.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = table.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), *others)
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is larger than infinity
    return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    flat = [c.flatten() for c in column.chunks if len(c)]
    return (pa.concat_arrays(flat) if flat else pa.array([], pa.float64())).to_numpy(zero_copy_only=False).reshape(len(column), -1)
