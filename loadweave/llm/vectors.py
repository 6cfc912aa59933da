"""Helpers for embedding tables with the columns ``vec_id``, ``embedding`` and ``label``."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadweave.functions.numbers import is_finite
from loadweave.llm.batches import expand_group_indices
from loadweave.llm.corpus import read_corpus_table


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``embeddings`` table from ``data_dir``."""
    return read_corpus_table(
        spark, data_dir, "embeddings", "vec_id", "embedding", "label"
    )


def is_valid_embedding() -> Column:
    """Return a null-safe check that a row has an id, a label and a vector with no null or non-finite components."""
    all_finite = F.forall("embedding", is_finite).eqNullSafe(True)
    return F.col("vec_id").isNotNull() & F.col("label").isNotNull() & all_finite


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Stack variable-length vectors into a float64 matrix, zero-padded to the longest and to at least ``min_width``.

    Each row is scaled by a power of two, which preserves cosine similarity exactly and prevents overflow when squaring.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)))
    matrix[expand_group_indices(lengths)] = pc.list_flatten(vectors).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
