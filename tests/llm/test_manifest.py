"""Test the Merkle manifest against a pure-Python reference implementation."""

import hashlib
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loadweave.llm import merkle_tree, queries
from loadweave.llm.manifest import ManifestLayout, Manifest
from loadweave.sources.store import Store
from tests.llm.corpora import make_edge_case_rows, table


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row):
    doc_id, text, lang, source, n_chars = row[:5]
    values = (doc_id, source, lang, n_chars, text)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_merkle_tree(nodes):
    """Return the root hash and the sibling hashes on each leaf's path to the root."""
    indices, paths = range(len(nodes)), [[] for _ in nodes]
    while len(nodes) > 1:
        for index, path in zip(indices, paths):
            path += nodes[index ^ 1 :][:1]
        nodes, indices = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)], [
            i // 2 for i in indices
        ]
    return nodes[0], paths


def reference_manifest(rows):
    """Return the root hash and each row's leaf hash, shard root and concatenated sibling hashes."""
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            row[2] is not None,
            row[2],
            row[0] is not None,
            row[0],
            compute_leaf_hash(row),
        ),
    )
    shards = [
        [compute_leaf_hash(row) for row in shard]
        for _, shard in groupby(sorted_rows, lambda row: row[2])
    ]
    trees = [reference_merkle_tree(leaves) for leaves in shards]
    root, top_paths = reference_merkle_tree([subroot for subroot, _ in trees])
    return root, sorted(
        (leaf, subroot, "".join(path + top_path))
        for leaves, (subroot, paths), top_path in zip(shards, trees, top_paths)
        for leaf, path in zip(leaves, paths)
    )


def collect_proofs(proofs_df):
    return sorted(
        map(
            tuple,
            proofs_df.select(
                "leaf", "subroot", merkle_tree.concat_sibling_digests(proofs_df.proof)
            ).collect(),
        )
    )


# The last two shard keys sort differently in UTF-8 and UTF-16.
SHARD_SIZES = {
    None: 3,
    "": 1,
    "aa": 150,
    "b": 16,
    "c": 17,
    "\N{FULLWIDTH TILDE}": 2,
    "\U0001f50c": 4,
}
ROWS = [
    (i * 37 % 211 - 20, f"text {i} \N{SNOWMAN}", lang, "web", i)
    for i, lang in enumerate(
        lang for lang, size in SHARD_SIZES.items() for _ in range(size)
    )
]


@pytest.fixture(scope="module")
def manifest(spark):
    """Build a manifest from four-leaf subtrees to exercise multi-pass tree construction."""
    return Manifest.build(table(spark, ROWS), part_levels=2)


def test_root_and_all_proofs_match_reference(manifest):
    assert (
        manifest.root,
        collect_proofs(manifest.prove(manifest.leaves, part_levels=3)),
    ) == reference_manifest(ROWS)


def test_proofs_for_sparse_leaf_subset_match_reference(manifest):
    proofs_df = manifest.prove(manifest.leaves.filter("id % 5 = 0"), part_levels=5)
    selected_hashes = {compute_leaf_hash(row) for row in ROWS if row[0] % 5 == 0}
    assert collect_proofs(proofs_df) == [
        entry for entry in reference_manifest(ROWS)[1] if entry[0] in selected_hashes
    ]


def test_complete_subtree_requests_only_siblings_on_path_to_root(manifest):
    requests_df = manifest.requests(
        manifest.leaves.filter("shard = 'aa' AND index < 32"), part_levels=5
    )
    coordinates = sorted(row[2:] for row in requests_df.collect())
    assert coordinates == [
        (-1, 0, 3),
        (-1, 1, 0),
        (-1, 2, 1),
        (2, 5, 1),
        (2, 6, 1),
        (2, 7, 1),
    ]


@given(st.data(), st.integers(1, 70))
def test_multiproof_is_union_of_sibling_paths_minus_derivable_nodes(data, n_leaves):
    selected = data.draw(st.sets(st.integers(0, n_leaves - 1), min_size=1))
    levels = range(merkle_tree.tree_height(n_leaves))
    all_nodes, derivable_nodes = (
        {(level, i >> level) for i in leaves for level in levels}
        for leaves in (range(n_leaves), selected)
    )
    actual = [
        (level, i)
        for level, indices in merkle_tree.multiproof_indices(
            np.array([*selected]), n_leaves
        )
        for i in indices
    ]
    assert actual == sorted(
        {(level, i ^ 1) for level, i in derivable_nodes} & all_nodes - derivable_nodes
    )


def test_audit_of_saved_manifest_detects_modified_deleted_and_inserted_rows(
    spark, manifest, tmp_path
):
    manifest.save(Store(spark, tmp_path))
    loaded = Manifest.load(Store(spark, tmp_path))
    modified_row = (*ROWS[0][:4], 999)
    inserted_row = (5000, "new", "aa", "web", 3)
    tampered_df = table(spark, [modified_row, *ROWS[2:], inserted_row])
    audit_rows = loaded.audit(tampered_df).collect()
    failed = {row.id: row.folded_root for row in audit_rows if not row.verified}
    assert failed == {
        modified_row[0]: reference_manifest([modified_row, *ROWS[1:]])[0],
        ROWS[1][0]: None,
    }
    assert len(audit_rows) == len(ROWS)
    assert sorted(row.id for row in loaded.unrecorded(tampered_df).collect()) == [
        modified_row[0],
        5000,
    ]


def test_handles_edge_case_rows_and_empty_table(
    spark, odd_corpus, empty_corpus, tmp_path
):
    manifest_df = queries.record_manifest(spark, odd_corpus, tmp_path)
    assert (
        manifest_df.first().root,
        collect_proofs(manifest_df),
    ) == reference_manifest(make_edge_case_rows())
    audit_df = queries.audit_documents(spark, odd_corpus, manifest_dir=tmp_path)
    assert [row.verified for row in audit_df.collect()] == [True] * len(
        make_edge_case_rows()
    )
    empty_df = queries.record_manifest(spark, empty_corpus)
    assert (empty_df.collect(), empty_df.dtypes) == ([], manifest_df.dtypes)


def test_root_equals_leaf_hash_for_single_row_with_custom_layout(cramped):
    df = table(cramped, [("k", None, 7)], "key string, value string, day int")
    manifest = Manifest.build(df, ManifestLayout(("key", "value"), "key", "day"))
    (audit_row,) = manifest.audit(df).collect()
    assert (manifest.root, audit_row.proof, audit_row.verified) == (
        digest("1:k-"),
        [],
        True,
    )
