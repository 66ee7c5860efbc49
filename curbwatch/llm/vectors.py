"""Shared utilities for embedding operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(embedding_col: str = "embedding") -> Column:
    """Check that a vector is non-null, non-zero, and has only finite components."""
    is_finite = F.forall(
        embedding_col, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return F.coalesce(
        is_finite & F.exists(embedding_col, lambda value: value != 0), F.lit(False)
    )


def as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero vectors, rescaling first so that squaring large components cannot overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
