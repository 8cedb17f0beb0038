"""Integer-quantized embeddings, whose sums and products are exact regardless of partitioning."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shelfwatch.llm.arrays import offsets_to_parent_indices, concat_ranges, unpack_lists

LOWEST, HIGHEST = -(2**63), 2**63 - 1


def is_finite(vector_col: str) -> Column:
    """Check that the vector is non-null and all its components are finite."""
    return F.forall(vector_col, lambda value: F.abs(value.cast("double")) < math.inf)


def quantize_embeddings(df: DataFrame, scale: int) -> DataFrame:
    """Keep rows with a finite ``embedding`` and quantize each component ``x`` to ``floor(scale * x)``."""
    quantized = F.transform(
        "embedding", lambda value: F.floor(scale * value.cast("double"))
    )
    return df.filter(is_finite("embedding")).withColumn("embedding", quantized)


def select_integer_vectors(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` as bigints, plus ``extra_cols``, dropping vectors that are or contain null."""
    if not isinstance(df.schema["embedding"].dataType.elementType, IntegralType):
        raise TypeError("embedding must hold integers; see quantized()")
    vector_cols = F.col("vec_id").cast("bigint"), F.col("embedding").cast(
        "array<bigint>"
    )
    return df.filter(F.forall("embedding", lambda value: value.isNotNull())).select(
        *vector_cols, *extra_cols
    )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors of at most ``dim`` components as the rows of a zero-padded matrix."""
    values, offsets = unpack_lists(vectors)
    if len(values) == len(vectors) * dim:
        return values.reshape(len(vectors), dim)
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[offsets_to_parent_indices(offsets), concat_ranges(0, np.diff(offsets))] = (
        values
    )
    return matrix


def select_exact_dtype(*matrices: np.ndarray) -> type:
    """Return the fastest dtype in which inner products and squared distances of these integer rows are exact."""
    max_abs = max(
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in matrices
    )
    return np.float64 if (2 * max_abs) ** 2 * matrices[0].shape[1] < 2**53 else object


def to_bigint(values: np.ndarray) -> np.ndarray:
    """Cast results computed in a dtype from ``select_exact_dtype`` to int64, clipping to the int64 range."""
    return (values.clip(LOWEST, HIGHEST) if values.dtype == object else values).astype(
        np.int64
    )
