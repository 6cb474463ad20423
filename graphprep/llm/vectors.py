"""What the embedding operators share: which vectors count, and a bounded sample."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for a vector with finite components of which one is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equally long vectors as a matrix in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sample(vectors: DataFrame, id_col: str, vector_col: str, rows: int) -> np.ndarray:
    """Up to ``rows`` unit vectors with the smallest id hashes, brought to the driver."""
    taken = (vectors.select(F.xxhash64(F.col(id_col)).alias("h"), F.col(vector_col).cast("array<float>").alias("v"))
             .orderBy("h", "v").limit(rows).collect())
    return unit(np.array([r["v"] for r in taken], dtype=np.float64)) if taken else np.zeros((0, 0))


def common_length(vectors: DataFrame, vector_col: str) -> int:
    """The most frequent vector length (the larger on a tie); 0 without vectors."""
    top = vectors.groupBy(F.size(vector_col).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return top["d"] if top else 0
