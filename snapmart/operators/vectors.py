"""Helpers for processing fixed-length numeric array columns as one matrix per Arrow batch."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow column of vectors."""
    num_rows, dimension = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * dimension, matrix.ravel()
    )


def gram_matrix(df: DataFrame, vector_col: str, dimension: int) -> np.ndarray:
    """Compute the Gram matrix: the sum of each vector's outer product with itself.

    Each task pre-aggregates its rows, so only ``dimension`` squared values are shuffled per task
    or collected to the driver.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dimension, dimension))
        for batch in batches:
            matrix = to_matrix(batch[vector_col])
            gram += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    partial_sums = df.select(vector_col).mapInArrow(
        compute_partial_sums, "cell bigint, value double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(dimension * dimension)
    gram[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return gram.reshape(dimension, dimension)
