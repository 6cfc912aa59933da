"""Spanning forests over the links in a tile, so each task emits one row per node instead of one per link."""

import numpy as np

from loadweave.operators.components import union_edges


def union_link_matrix(
    roots: np.ndarray, rows: np.ndarray, columns: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Merge the components connected by a boolean adjacency matrix and return the updated union-find roots.

    Each node follows one link per iteration, so the full edge list is never materialized.
    """
    while (adjacency := adjacency & (roots[rows, None] != roots[columns])).any():
        row_has_link = adjacency.any(axis=1)
        column_has_link = adjacency.any(axis=0)
        roots = union_edges(
            roots, rows[row_has_link], columns[adjacency.argmax(axis=1)[row_has_link]]
        )
        roots = union_edges(
            roots,
            rows[adjacency.argmax(axis=0)[column_has_link]],
            columns[column_has_link],
        )
    return roots
