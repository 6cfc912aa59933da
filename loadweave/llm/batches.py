"""Helpers for Arrow UDFs that process their input in batches of roughly equal byte size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 2**20


def offsets_of(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive items with the given sizes, followed by the end offset."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given consecutive group sizes."""
    group_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        group_indices,
        np.arange(len(group_indices)) - offsets_of(sizes)[group_indices],
    )


def balanced_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices that each exceed ``target_size`` by at most their last item."""
    starts = np.flatnonzero(
        np.diff(offsets_of(sizes)[:-1] // target_size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def to_utf8_buffers(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes and the offsets of the strings in it."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from UTF-8 bytes and offsets; the inverse of ``to_utf8_buffers``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting the values at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _bytes_per_value(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        return (
            pc.list_value_length(values).to_numpy().astype(np.int64)
            * values.type.value_type.byte_width
        )
    return pc.binary_length(values).to_numpy()


def apply_in_batches(
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` in batches to a column of strings or numeric arrays that contains no nulls.

    Spark sizes its batches by row count. Splitting them further by byte size bounds memory usage
    regardless of document length.
    """

    @F.arrow_udf(return_type)
    def batched_udf(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks:
            values = (
                chunk.cast(pa.string())
                if pa.types.is_large_string(chunk.type)
                else chunk
            )
            for batch_slice in balanced_slices(_bytes_per_value(values), batch_bytes):
                yield func(values[batch_slice])

    return batched_udf(column)


def broadcast_factory[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Broadcast a factory function. Each Python worker calls it once and caches the result across tasks."""
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_instance():
        cache = broadcast.value
        if "product" not in cache:
            cache["product"] = cloudpickle.loads(cache["recipe"])()
        return cache["product"]

    return get_instance
