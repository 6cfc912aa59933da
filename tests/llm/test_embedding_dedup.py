"""Test embedding near-deduplication against a brute-force pairwise comparison in NumPy."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadweave.llm import cosine_links, queries, queries_sql
from loadweave.llm.embedding_dedup import EmbeddingDedupConfig, group_embeddings
from loadweave.llm.sorted_projections import Passes
from tests.awkward_tables import write_table
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import embeddings


def make_vector_cluster(rng, size, noise, dim=24):
    return rng.normal(size=dim) + noise * rng.normal(size=(size, dim))


def make_embedding_rows(rng, clusters, n_labels=2):
    vectors = np.concatenate(clusters).astype(np.float32)
    ids = rng.permutation(len(vectors)).tolist()
    labels = rng.integers(n_labels, size=len(vectors)).tolist()
    return list(zip(ids, vectors.tolist(), labels))


def brute_force_groups(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.98) & (labels[:, None] == labels)
    component = ids
    while (
        component
        != (component := np.where(adjacency, component, ids.max()).min(axis=1))
    ).any():
        pass
    return sorted(zip(ids, adjacency.sum(axis=1) - 1, component, ids == component))


def collect_embedding_groups(df, config=EmbeddingDedupConfig()):
    return sorted(
        map(tuple, group_embeddings(df, config).collect()),
        key=lambda row: (row[0] is not None, row),
    )


def test_groups_pairs_chains_and_dense_cluster_near_threshold(spark, tmp_path):
    rng = np.random.default_rng(0)
    basis = np.linalg.qr(rng.normal(size=(24, 2)))[0].T
    angles = np.arange(60) * 0.06
    chain = np.column_stack([np.cos(angles), np.sin(angles)]) @ basis
    small_clusters = [
        make_vector_cluster(rng, size, 0.13) for size in [1, 2, 2, 3, 9] * 30
    ]
    rows = make_embedding_rows(
        rng,
        [
            make_vector_cluster(rng, 400, 0.15),
            make_vector_cluster(rng, 120, 0.0),
            chain,
            *small_clusters,
        ],
    )
    data_dir = write_table(
        tmp_path, "embeddings", rows, "vec_id bigint, embedding array<float>, label int"
    )
    result_df = queries.group_similar_embeddings(spark, data_dir)
    assert sorted(map(tuple, result_df.collect())) == brute_force_groups(rows)
    assert_same_rows(result_df, run_sql(queries_sql.GROUP_SIMILAR_EMBEDDINGS, data_dir))


def test_multi_block_clusters_get_exact_link_counts_from_few_tiles(spark, monkeypatch):
    session = spark.newSession()
    rng = np.random.default_rng(1)
    captured_args = []
    session.conf.set("spark.loadweave.taskBytes", 8 * 24 * 50)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 170)
    dense_rows = [
        (i + 1000, vector, 0)
        for i, vector in enumerate(make_vector_cluster(rng, 900, 0.02).tolist())
    ]
    rows = dense_rows + make_embedding_rows(
        rng, [make_vector_cluster(rng, 100, 0.14), make_vector_cluster(rng, 100, 0.02)]
    )
    tally_tiles = cosine_links._tally_tiles
    monkeypatch.setattr(
        cosine_links,
        "_tally_tiles",
        lambda *args: captured_args.append(args[0]) or tally_tiles(*args),
    )
    assert collect_embedding_groups(
        embeddings(session, rows, "double"), EmbeddingDedupConfig(window=8)
    ) == brute_force_groups(rows)
    assert captured_args[0].tiles.count() < 18**2 / 2


def test_window_scan_alone_finds_pairs_at_threshold(spark):
    rng = np.random.default_rng(2)
    passes = Passes.plan(4000, 0.98, 32, 1e-5, seed=0)
    base, orthogonal = np.linalg.qr(rng.normal(size=(2000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    vectors = np.concatenate([base, 0.98 * base + math.sqrt(1 - 0.98**2) * orthogonal])
    vectors_df = spark.createDataFrame(
        pa.table({"node": range(4000), "vector": vectors.tolist()})
    )
    hashed_df = vectors_df.select(
        "node", F.lit(0).alias("scope"), passes.hashes(F.col("vector")).alias("hashes")
    )
    candidates = set(
        map(
            tuple,
            passes.candidates(hashed_df.select("node", "scope", "hashes.*")).collect(),
        )
    )
    assert {(node, node + 2000) for node in range(2000)} <= candidates
    assert len(candidates) < 2300


@pytest.mark.parametrize("batch_rows", [3, 50, 1000])
def test_close_pairs_in_a_bucket_become_candidates_or_fall_back_to_exact_search(
    batch_rows,
):
    rng = np.random.default_rng(3)
    passes = Passes(n_passes=1, prefix_bits=32, window=2, max_flips=0, seed=0)
    keys = np.repeat(np.arange(8, dtype=np.int32), [5, 1, 2, 30, 64, 65, 200, 7])
    sketches = rng.integers(40, size=len(keys))
    arrow_table = pa.table(
        {
            "lane": keys * 0,
            "key": keys,
            "node": range(len(keys)),
            "sketch": sketches[:, None].tolist(),
        }
    )
    candidates = {
        (row["src"], row["dst"])
        for batch in passes._scan(arrow_table.to_batches(batch_rows))
        for row in batch.to_pylist()
    }
    for a, b in np.argwhere(
        np.triu((keys[:, None] == keys) & (sketches[:, None] == sketches), 1)
    ).tolist():
        assert (a, b) in candidates or {(a, a), (b, b)} <= candidates
    assert (
        sum((node, node) in candidates for node in np.flatnonzero(keys == 4).tolist())
        < 8
    )


@pytest.mark.parametrize("n_vectors", [0, 1000, 10**6, 10**11])
def test_miss_rate_is_bounded_for_any_input_size(n_vectors):
    passes = Passes.plan(n_vectors, 0.98, 32, 1e-5, seed=0)
    assert (
        1 - (1 - math.acos(0.98) / math.pi) ** passes.prefix_bits
    ) ** passes.n_passes <= 0.5e-5
    assert passes.n_passes < 100


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(100 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (None, [1.0, 2.0], 0),
        (1, [1.0, 2.0], None),
        (2, [1.0, 2.0], None),
        (3, [1.0, 2.0, 0.0], 0),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [(5, [1.0, 2.0], 0), (5, [1.0, 2.0], 0), (5, [-2.0, 1.0], 0)]
    rows += [(6, [1e300, 2e300], 0), (4, [1e-300, 2e-300], 0)]
    # Vectors 7 and 8 have a cosine similarity of exactly 49 / 50, the threshold.
    rows += [
        (7, [3.0, 4.0, 5.0], 1),
        (8, [4.0, 3.0, 5.0], 1),
        (9, [2.0, 1.0] * 4000, 1),
        (10, [4.0, 2.0] * 4000, 1),
    ]
    linked = [
        (4, 2, 4, True),
        *[(5, 2, 4, False)] * 2,
        (5, 0, 5, True),
        (6, 2, 4, False),
    ]
    linked += [(7, 1, 7, True), (8, 1, 7, False), (9, 1, 9, True), (10, 1, 9, False)]
    assert sorted(
        collect_embedding_groups(embeddings(spark, rows, "double")), key=str
    ) == sorted(singletons + linked, key=str)


def test_handles_empty_table_and_rejects_invalid_config(spark):
    result_df = group_embeddings(embeddings(spark, []))
    assert (result_df.collect(), result_df.columns) == (
        [],
        ["vec_id", "n_links", "component_id", "kept"],
    )
    with pytest.raises(ValueError, match="min_cosine"):
        EmbeddingDedupConfig(min_cosine=1.5)
