"""Embedding columns as matrices."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: str) -> Column:
    """True for a vector that is not null, not zero, and has finite components only."""
    v = F.col(vector)
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(v.isNotNull() & ~F.exists(v, bad) & F.exists(v, lambda x: x != 0), F.lit(False))


def to_matrix(column, size: int) -> np.ndarray:
    """Rows of an Arrow list column whose lists all have ``size`` components."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def unit(matrix: np.ndarray) -> np.ndarray:
    """Rows in double precision, scaled to length one; safe for very large and very small components."""
    matrix = matrix.astype(np.float64)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def usable(rows: DataFrame, vector: str) -> DataFrame:
    return rows.filter(is_usable(vector))
