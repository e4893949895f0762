"""Helpers for validating vector columns and converting them to NumPy matrices inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, infinite or NaN components."""
    return F.coalesce(
        F.forall(vector, lambda component: F.abs(component) < float("inf")),
        F.lit(False),
    )


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type, width: int | None = None
) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padded to ``width`` or, by default, to the longest vector."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros(
        (len(lengths), lengths.max(initial=1) if width is None else width), dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
