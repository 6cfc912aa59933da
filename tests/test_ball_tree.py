"""Test pruned correlation searches against NumPy, and check their tile and scan counts."""

import math
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadweave.functions.matrices import rebatch, to_lists
from loadweave.operators.ball_tree import BallTree
from loadweave.operators.calendar import Calendar
from loadweave.operators.correlation import Correlations
from loadweave.operators.pair_tiles import scan_blocks
from loadweave.operators.series import MeterSeries
from loadweave.plans import similarity
from loadweave.sources.store import Store

N_HOURS, N_CALIBRATION = 100, 70


def build_correlations(spark, loads, block_meters):
    session = spark.newSession()
    session.conf.set(
        "spark.loadweave.taskBytes", 8 * (N_CALIBRATION + 1) * block_meters
    )
    arrow_table = pa.table(
        {
            "meter_id": [f"{i:06d}" for i in range(len(loads))],
            "load_kw": to_lists(loads),
        }
    )
    series_df = (
        session.createDataFrame(arrow_table).withColumn("period", F.lit(0)).checkpoint()
    )
    return Correlations(MeterSeries(series_df, Calendar(0, N_HOURS), len(loads)))


def make_clustered_loads(n_clusters, cluster_size, noise=0.1):
    rng = np.random.default_rng(n_clusters)
    base_profiles = rng.normal(size=(n_clusters, N_HOURS))[
        rng.permutation(n_clusters * cluster_size) % n_clusters
    ]
    return base_profiles + noise * rng.normal(size=base_profiles.shape)


def brute_force_edges(loads, threshold):
    centred = loads[:, :N_CALIBRATION] - loads[:, :N_CALIBRATION].mean(
        axis=1, keepdims=True
    )
    unit_vectors = centred / np.linalg.norm(centred, axis=1, keepdims=True)
    corr_chunks = (
        (start, unit_vectors[start : start + 1000] @ unit_vectors[start:].T)
        for start in range(0, len(unit_vectors), 1000)
    )
    return sorted(
        (a, b)
        for start, r in corr_chunks
        for a, b in (np.argwhere(r >= threshold) + start).tolist()
        if a < b
    )


def test_tile_count_grows_subquadratically_with_cluster_count(spark):
    n_baseline_tiles = build_correlations(
        spark, make_clustered_loads(1250, 6), 200
    ).blocks_for(0.85)[1]
    loads = make_clustered_loads(5000, 6)
    correlations = build_correlations(spark, loads, 200)
    with mock.patch(
        "loadweave.operators.correlation.scan_blocks", wraps=scan_blocks
    ) as scan_spy:
        edges = correlations.edges().collect()
    assert sorted((int(row.src), int(row.dst)) for row in edges) == brute_force_edges(
        loads, 0.85
    )
    assert scan_spy.call_args.args[1] < min(
        6 * n_baseline_tiles, math.comb(150 + 1, 2) / 15
    )


def test_points_on_circle_build_multilevel_tree_without_missing_pairs(spark):
    thetas = np.random.default_rng(0).uniform(0, 2 * math.pi, 3000)
    points = pa.table(
        {
            "turn": thetas,
            "centre": to_lists(np.column_stack([np.cos(thetas), np.sin(thetas)])),
        }
    )
    tree = BallTree.build(spark.createDataFrame(points), block_rows=20, angle=0.02)
    assert tree.above.above is not None

    tiling = tree.tiling(within=0.01, beyond=3.13)
    members = tiling.members.toArrow()
    member_thetas = members["turn"].to_numpy()
    block_ids = members["block"].to_numpy()
    pairwise_angles = np.arccos(np.cos(member_thetas[:, None] - member_thetas))
    left_indices, right_indices = np.nonzero(
        (pairwise_angles <= 0.01) | (pairwise_angles >= 3.13)
    )
    tiles = set(map(tuple, tiling.tiles.collect()))
    assert sorted(member_thetas) == sorted(thetas)
    assert set(zip(block_ids[left_indices], block_ids[right_indices])) <= tiles
    assert len(tiles) < tree.n_blocks**2 / 4


def test_edges_match_brute_force_for_unclustered_meters(spark):
    loads = make_clustered_loads(400, 1)
    edges = build_correlations(spark, loads, 50).edges(0.3).collect()
    assert sorted((int(row.src), int(row.dst)) for row in edges) == brute_force_edges(
        loads, 0.3
    )


@pytest.fixture(scope="module")
def opposed(spark):
    """Return correlations for 20 clusters with a few anticorrelated meters, and the expected matrix (zero diagonal)."""
    loads = make_clustered_loads(20, 60)
    loads[::40] *= -1
    return build_correlations(spark, loads, 60), np.corrcoef(
        loads[:, :N_CALIBRATION]
    ) - np.eye(len(loads))


@pytest.mark.parametrize("block_meters", [50, 1000])
def test_nearest_neighbours_are_exact_with_large_cluster_and_ties(spark, block_meters):
    loads = np.vstack(
        [
            make_clustered_loads(1, 200),
            make_clustered_loads(60, 5, noise=0.4),
            np.tile(make_clustered_loads(2, 1), (40, 1)),
        ]
    )
    corr_matrix = np.corrcoef(loads[:, :N_CALIBRATION]).astype(np.float32) - 2 * np.eye(
        len(loads)
    )
    top_k = np.argsort(-corr_matrix, axis=1, kind="stable")[:, :3]
    expected_ranks = {
        (meter, int(neighbour)): i + 1
        for (meter, i), neighbour in np.ndenumerate(top_k)
        if corr_matrix[meter, neighbour] >= 0.85
    }
    correlations = build_correlations(spark, loads, block_meters)
    results = correlations.nearest(3).collect()
    assert sorted(
        (int(row.meter_id), int(row.neighbour_id), row.rank, row.mutual)
        for row in results
    ) == sorted(
        (*pair, rank, pair[::-1] in expected_ranks)
        for pair, rank in expected_ranks.items()
    )
    assert all(
        row.r == pytest.approx(corr_matrix[int(row.meter_id), int(row.neighbour_id)])
        for row in results
    )


def test_bounded_degree_graph_connects_mutual_nearest_neighbours(
    spark, small_dir, tmp_path
):
    nodes_df = similarity.build_similarity_graph(
        spark, small_dir, tmp_path, max_degree=2
    )
    nearest = similarity.nearest_meters(spark, small_dir, neighbours=2).collect()
    mutual_pairs = {
        tuple(sorted([row.meter_id, row.neighbour_id])) for row in nearest if row.mutual
    }
    assert sorted(
        Store(spark, tmp_path).read("edges", "src string, dst string").collect()
    ) == sorted(mutual_pairs)
    assert nodes_df.agg(F.max("degree")).first()[0] == 2


def test_summary_is_exact_and_prunes_most_tiles(opposed):
    correlations, corr_matrix = opposed
    with mock.patch(
        "loadweave.operators.correlation.scan_blocks", wraps=scan_blocks
    ) as scan_spy:
        summary = correlations.summary().first()
    assert summary[2:] == pytest.approx(
        (corr_matrix.min(), corr_matrix.max(), corr_matrix.mean()), abs=1e-12
    )
    assert scan_spy.call_args.args[1] < math.comb(20 + 1, 2) / 2


def test_threshold_sweep_prunes_tiles_below_lowest_threshold(opposed):
    correlations, corr_matrix = opposed
    with mock.patch(
        "loadweave.operators.correlation.scan_blocks", wraps=scan_blocks
    ) as scan_spy:
        sweep = correlations.threshold_sweep([70, 99]).collect()
    expected = [
        (
            (corr_matrix >= threshold).sum() // 2,
            (corr_matrix.max(axis=1) < threshold).sum(),
        )
        for threshold in (0.7, 0.99)
    ]
    assert [(row.n_edges, row.n_isolated) for row in sweep] == expected
    assert scan_spy.call_args.args[1] < math.comb(20 + 1, 2) / 2


@pytest.mark.parametrize(("bracket_errors", "n_scans"), [(6.0, 1), (0.0, 2)])
def test_quantiles_rescan_only_when_outside_bracket(opposed, bracket_errors, n_scans):
    correlations, corr_matrix = opposed
    probabilities = [0.0, 0.25, 0.5, 0.9, 0.97, 1.0]
    with mock.patch.object(correlations, "_scan", wraps=correlations._scan) as scan_spy:
        actual = correlations.quantiles(probabilities, bracket_errors)
    assert actual == pytest.approx(
        np.quantile(corr_matrix[np.triu_indices(len(corr_matrix), 1)], probabilities),
        abs=1e-12,
    )
    assert scan_spy.call_count == n_scans


def test_rebatch_preserves_row_order():
    batches = [
        pa.record_batch({"x": pa.array(values, pa.int8())})
        for values in ([0], [], [1, 2, 3, 4, 5, 6], [7])
    ]
    assert [table["x"].to_pylist() for table in rebatch(batches, 3)] == [
        [0, 1, 2],
        [3, 4, 5],
        [6, 7],
    ]
