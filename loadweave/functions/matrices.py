"""Conversions between Arrow lists and NumPy matrices, and sparse matrix multiplication, for use on executors."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_MIN_DENSE_FRACTION = 1 / 16
_ENTRIES_PER_GATHER = 2048
_SLICE_ROWS = 512


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert an array to one list per entry of the first axis, flattening the remaining axes."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (matrix.size // len(matrix))
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def in_slices[T](rows: T) -> Iterator[T]:
    """Yield small views of consecutive rows, to limit the size of temporary arrays when rows are wide."""
    return (
        rows[start : start + _SLICE_ROWS] for start in range(0, len(rows), _SLICE_ROWS)
    )


def take_rows(lists: pa.ChunkedArray, indices: np.ndarray) -> np.ndarray:
    """Return the rows of ``to_matrix(lists)`` at ``indices`` without copying the other rows."""
    chunks = [to_matrix(chunk) for chunk in lists.chunks if len(chunk)]
    result = np.empty((len(indices), chunks[0].shape[1]), chunks[0].dtype)
    start = 0
    for chunk in chunks:
        for positions in in_slices(
            np.flatnonzero((indices >= start) & (indices < start + len(chunk)))
        ):
            result[positions] = chunk[indices[positions] - start]
        start += len(chunk)
    return result


def rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``n_rows`` rows, preserving order; the last may be shorter."""
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else ()), batch]
        )
        while len(buffer) >= n_rows:
            yield buffer[:n_rows]
            buffer = buffer[n_rows:]
    if buffer:
        yield buffer


def is_dense(n_entries: int, shape: tuple[int, int]) -> bool:
    """Return whether a matrix has enough non-zero entries to use dense multiplication."""
    return n_entries >= _MIN_DENSE_FRACTION * shape[0] * shape[1]


def estimate_matrix_bytes(n_entries: int, shape: tuple[int, int]) -> int:
    """Return an upper bound on the size of a ``SparseMatrix`` in bytes."""
    return 8 * (
        shape[0] * shape[1] if is_dense(n_entries, shape) else 2 * n_entries + shape[0]
    )


class SparseMatrix(NamedTuple):
    """A sparse matrix, built from unique non-zero entries, that supports multiplication by a dense array.

    Rows with the same number of entries are grouped, so multiplication reduces to a few gathers and
    batched dot products. A matrix above the density threshold is stored in dense form instead.
    """

    n_rows: int
    dense: np.ndarray | None
    groups: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(
        cls,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        shape: tuple[int, int],
    ) -> "SparseMatrix":
        """Build a matrix from coordinate (COO) entries, laid out for repeated multiplication."""
        if is_dense(len(values), shape):
            dense = np.zeros(shape)
            dense[rows, columns] = values
            return cls(shape[0], dense, [])
        order = np.lexsort((columns, rows))
        lengths = np.bincount(rows, minlength=shape[0])
        starts = np.cumsum(lengths) - lengths
        groups = []
        for length in np.unique(lengths[lengths > 0]):
            matching_rows = np.flatnonzero(lengths == length)
            step = max(1, _ENTRIES_PER_GATHER // length)
            for group_rows in np.split(
                matching_rows, range(step, len(matching_rows), step)
            ):
                entries = order[starts[group_rows, None] + np.arange(length)]
                groups.append(
                    (group_rows, columns[entries], values[entries][:, None, :])
                )
        return cls(shape[0], None, groups)

    def __matmul__(self, other: np.ndarray) -> np.ndarray:
        """Multiply along the first axis of ``other``, using its dtype."""
        flat = other.reshape(len(other), -1)
        if self.dense is not None:
            product = self.dense.astype(flat.dtype, copy=False) @ flat
        else:
            product = np.zeros((self.n_rows, flat.shape[1]), flat.dtype)
            for group_rows, columns, values in self.groups:
                product[group_rows] = (
                    values.astype(flat.dtype, copy=False) @ flat[columns]
                )[:, 0]
        return product.reshape(self.n_rows, *other.shape[1:])
