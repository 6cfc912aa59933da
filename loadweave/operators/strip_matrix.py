"""A graph's mixing matrix with its nodes reordered for CPU cache locality during multiplication."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from loadweave.operators.components import union_edges

_NODES_PER_STRIP = 2048
_ENTRIES_PER_GATHER = 2048
# Nodes above this multiple of the mean degree are hubs. Their edges carry no locality, so clustering ignores them.
_HUB_FACTOR = 8


class StripMatrix(NamedTuple):
    """A sparse matrix in row blocks. ``order`` sorts the nodes by cluster, and ``strips`` slices it into short blocks.

    Within a strip, rows with the same entry count are adjacent. ``groups`` holds them as (rows, columns, values).
    """

    order: np.ndarray
    strips: list[slice]
    groups: list[list[tuple[slice, np.ndarray, np.ndarray]]]

    @classmethod
    def of(
        cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_nodes: int
    ) -> "StripMatrix":
        """Build the matrix from distinct COO entries. Every row must have at least one entry."""
        degrees, nodes = np.bincount(rows, minlength=n_nodes), np.arange(n_nodes)
        is_local = (
            np.maximum(degrees[rows], degrees[columns]) <= _HUB_FACTOR * degrees.mean()
        )
        order = np.argsort(
            union_edges(nodes, rows[is_local], columns[is_local]), kind="stable"
        )
        order = order[np.lexsort((degrees[order], nodes // _NODES_PER_STRIP))]
        inverse_order = np.argsort(order)
        entry_order = np.lexsort((columns, inverse_order[rows]))
        columns, values, degrees = (
            inverse_order[columns[entry_order]],
            values[entry_order],
            degrees[order],
        )
        indptr = np.append(0, degrees.cumsum())

        def iter_row_groups(
            strip: slice,
        ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
            for degree, first_row, n_rows in zip(
                *np.unique(degrees[strip], return_index=True, return_counts=True)
            ):
                batch_size = max(1, _ENTRIES_PER_GATHER // degree)
                for start in range(first_row, first_row + n_rows, batch_size):
                    stop = int(min(start + batch_size, first_row + n_rows))
                    entries = slice(
                        indptr[strip.start + start], indptr[strip.start + stop]
                    )
                    yield slice(start, stop), columns[entries].reshape(
                        -1, degree
                    ), values[entries].reshape(-1, degree)

        strips = [
            slice(start, start + _NODES_PER_STRIP)
            for start in range(0, n_nodes, _NODES_PER_STRIP)
        ]
        return cls(order, strips, [list(iter_row_groups(strip)) for strip in strips])

    def products(self, vectors: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each strip with its rows of the matrix product. ``vectors`` must have one row per node in ``order``."""
        for strip, groups in zip(self.strips, self.groups):
            product = np.empty_like(vectors[strip])
            for rows, columns, values in groups:
                weights = values.astype(vectors.dtype, copy=False)
                np.einsum(
                    "nk,nkc->nc",
                    weights,
                    vectors.take(columns, axis=0),
                    out=product[rows],
                )
            yield strip, product
