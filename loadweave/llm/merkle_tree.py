"""Binary SHA-256 Merkle trees stored in DataFrames, with Octopus multiproofs (Aumasson and Endignoux, 2018).

A node is identified by its coordinates: ``tree``, ``level`` (0 for leaves) and ``index``. Its ``digest`` is the hash
of its children's hex digests; the last node of a level may have only one child. A single leaf is its own root.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadweave.llm.batches import to_list_array, to_struct_array
from loadweave.operators.parallel import repartition_by_keys
from loadweave.operators.staging import staged

NODES_SCHEMA = "tree bigint, level int, index bigint, n_leaves bigint, digest string"
PROOF_TYPE = "array<struct<before: string, after: string>>"

# Height of the subtree that a task processes at a time: 4,096 leaves, whose proofs take about 10 MB.
LEVELS_PER_PASS = 12


def tree_height(n_leaves: int) -> int:
    """Return the level of the root in a tree with ``n_leaves`` leaves."""
    return (n_leaves - 1).bit_length()


def is_root() -> Column:
    """Return a predicate that is true for the root node of each tree."""
    return F.expr("shiftright(n_leaves - 1, level) = 0")


def _hash_parents(digests: list[str]) -> list[str]:
    return [
        hashlib.sha256("".join(children).encode()).hexdigest()
        for children in batched(digests, 2)
    ]


def build_inner_nodes(
    leaves_df: DataFrame, part_levels: int = LEVELS_PER_PASS
) -> DataFrame:
    """Build all inner nodes bottom-up. Each pass hashes ``part_levels`` levels of every aligned subtree."""

    def hash_subtree(subtree: pa.Table) -> pa.Table:
        subtree = subtree.sort_by("index")
        first_row = subtree[:1].to_pylist()[0]
        digests = subtree["digest"].to_pylist()
        nodes = []
        for level_offset in range(
            1,
            min(part_levels, tree_height(first_row["n_leaves"]) - first_row["level"])
            + 1,
        ):
            digests = _hash_parents(digests)
            indexed_digests = enumerate(digests, first_row["index"] >> level_offset)
            nodes += (
                first_row
                | {
                    "level": first_row["level"] + level_offset,
                    "index": index,
                    "digest": digest,
                }
                for index, digest in indexed_digests
            )
        return pa.Table.from_pylist(nodes, subtree.drop_columns("part").schema)

    inner_df = leaves_df.limit(0)
    frontier_df = leaves_df
    for level in range(
        0, tree_height(leaves_df.agg(F.max("n_leaves")).first()[0] or 1), part_levels
    ):
        subtrees_df = frontier_df.filter(~is_root()).withColumn(
            "part", F.shiftright("index", part_levels)
        )
        nodes_df = staged(
            repartition_by_keys(subtrees_df, "tree", "part")
            .groupBy("tree", "part")
            .applyInArrow(hash_subtree, NODES_SCHEMA)
        )
        inner_df = inner_df.union(nodes_df)
        frontier_df = nodes_df.filter(F.col("level") == level + part_levels)
    return inner_df


def multiproof_indices(
    indices: np.ndarray, n_leaves: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each level with the sibling indices that are needed to prove these leaves but cannot be derived from them."""
    known_indices = np.unique(indices)
    for level in range(tree_height(n_leaves)):
        siblings = np.setdiff1d(known_indices ^ 1, known_indices)
        yield level, siblings[siblings <= (n_leaves - 1) >> level]
        known_indices = np.unique(known_indices >> 1)


def expand_proofs(
    indices: np.ndarray,
    digests: list[str],
    n_leaves: int,
    sibling_digests: dict[tuple[int, int], str],
) -> tuple[list[pa.StructArray], str]:
    """Return each leaf's proof step per level, and the root. ``sibling_digests`` holds the ``multiproof_indices`` nodes.

    Nodes shared by several proof paths are computed only once.
    """
    known_digests, steps = dict(zip(indices.tolist(), digests)), []
    for level, missing_indices in multiproof_indices(indices, n_leaves):
        known_digests |= {
            index: sibling_digests[level, index] for index in missing_indices.tolist()
        }
        level_indices, path_indices = sorted(known_digests), indices >> level
        level_digests = [known_digests[index] for index in level_indices]
        # An unpaired last node has no sibling, so its lookup resolves to the empty-string sentinel at the end.
        padded_digests, sibling_positions = pa.array(
            [*level_digests, ""]
        ), np.searchsorted(level_indices, path_indices ^ 1)
        before, after = (
            padded_digests.take(
                np.where(
                    path_indices & 1 == side, sibling_positions, len(level_digests)
                )
            )
            for side in (1, 0)
        )
        steps.append(to_struct_array(before=before, after=after))
        known_digests = dict(
            zip(
                (index >> 1 for index in level_indices[::2]),
                _hash_parents(level_digests),
            )
        )
    return steps, known_digests[0]


def steps_to_proofs(steps: list[pa.StructArray], n_proofs: int) -> pa.ListArray:
    """Transpose per-level proof steps into one list of steps per leaf."""
    empty_steps = to_struct_array(
        before=pa.array([], pa.string()), after=pa.array([], pa.string())
    )
    leaf_major_order = (
        np.arange(len(steps) * n_proofs).reshape(len(steps), n_proofs).T.ravel()
    )
    return to_list_array(
        pa.concat_arrays([empty_steps, *steps]).take(leaf_major_order),
        np.arange(n_proofs + 1) * len(steps),
    )


def fold(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. No other input is needed, so anyone with the root can verify it."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step.before, acc, step.after), 256),
    )


def concat_sibling_digests(proof: Column) -> Column:
    """Concatenate a proof's sibling digests into one string, in leaf-to-root order."""
    return F.array_join(
        F.transform(proof, lambda step: F.concat(step.before, step.after)), ""
    )
