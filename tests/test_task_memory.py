"""Tests for the peak memory a task allocates in addition to its input rows."""

import tracemalloc
from dataclasses import replace
from unittest import mock

import numpy as np
import pyarrow as pa

from loadweave.functions.matrices import to_lists
from loadweave.operators import ball_tree, correlation, pair_tiles
from loadweave.operators.correlation import Correlations


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_tile_scan_does_not_copy_tile(spark):
    loads = np.tile(np.random.default_rng(0).normal(size=(7001, 700)), (2, 1))
    ids = [f"{i:05d}" for i in reversed(range(len(loads)))]
    table = pa.table(
        {
            "meter_id": ids,
            "profile": to_lists(loads),
            "block": np.arange(len(loads)) % 2,
        }
    )
    reducer = pair_tiles.StripReducer(
        pair_tiles.PairStrip.named, "src string, dst string, r double", 0.85
    )
    with mock.patch.object(pair_tiles, "map_tiles") as mock_map_tiles:
        pair_tiles.scan_blocks(mock.Mock(sparkSession=spark), 1, reducer)
    tile = pa.Table.from_batches(table.to_batches(5000))
    reduce_tile = mock_map_tiles.call_args.args[2]
    strips, peak = measure_peak_memory(lambda: list(reduce_tile(tile, 0, 1)))
    result = sorted(
        (int(row["src"]), int(row["dst"]))
        for strip in strips
        for row in pa.table(strip).to_pylist()
    )
    assert result == [(i, i + 7001) for i in range(7001)]
    assert peak < loads.nbytes


def test_building_bounding_balls_does_not_copy_block():
    unit_vectors = ball_tree.normalised(
        np.random.default_rng(0).normal(size=(6000, 300))
    )
    indices = np.arange(len(unit_vectors))
    block = pa.table(
        {
            "block": 0 * indices,
            "cluster": indices % 7,
            "centre": to_lists(unit_vectors),
            "radius": 0.0 * indices,
        }
    )
    balls, peak = measure_peak_memory(lambda: ball_tree._build_block_balls(block))
    angles = ball_tree.safe_arccos(
        unit_vectors @ np.array(balls["centre"].to_pylist()).T
    )
    assert (angles <= balls["radius"].to_numpy() + 1e-9).any(axis=1).all()
    assert peak < unit_vectors.nbytes / 2


def test_mean_correlation_aggregation_does_not_copy_batch(spark):
    correlations = mock.Mock(unit_rows=pair_tiles.unit_rows, n_meters=0, n_pairs=0)
    Correlations.summary(correlations)
    sum_by_hour = correlations.profiles.select().mapInArrow.call_args.args[0]
    profiles = to_lists(np.random.default_rng(0).normal(size=(10_000, 200)))
    batches, peak = measure_peak_memory(
        lambda: list(sum_by_hour([pa.record_batch({"profile": profiles})]))
    )
    np.testing.assert_allclose(
        sum(batch["total"].to_numpy() for batch in batches),
        pair_tiles.unit_rows(profiles).sum(0),
    )
    assert peak < profiles.nbytes / 2


def make_dense_strip():
    """Return a strip with every pair selected, as in a large cluster of correlated meters."""
    products = np.random.default_rng(0).uniform(0.5, 1, (512, 2048))
    ids = pa.array([f"{i:05d}" for i in range(2560)])
    return pair_tiles.PairStrip(
        ids, np.arange(512), np.arange(512, 2560), products > 0, products
    )


def test_threshold_sweep_counts_pairs_without_materialising_them(spark):
    correlations = mock.Mock(n_meters=0, n_pairs=0)
    strip = make_dense_strip()
    correlations._scan_strong.side_effect = lambda reducer: spark.createDataFrame(
        [], reducer.schema
    )
    Correlations.threshold_sweep(correlations, [50, 75])
    result, peak = measure_peak_memory(
        lambda: correlations._scan_strong.call_args.args[0].reduce(strip)
    )
    n_strong = pair_tiles.meets_threshold(strip.r, 0.75).sum()
    assert np.bincount(result["level"], result["n"]).tolist() == [
        strip.r.size - n_strong,
        n_strong,
    ]
    assert peak < 1.5 * strip.r.nbytes


def test_edge_endpoints_use_less_than_twice_the_memory_of_correlations():
    strip = make_dense_strip()
    (src, dst), peak = measure_peak_memory(strip.ends)
    assert (src == strip.rows.repeat(2048)).all() and (
        dst == np.tile(strip.columns, 512)
    ).all()
    assert peak < 2 * strip.r.nbytes


def test_merging_small_clusters_does_not_copy_block():
    totals = np.random.default_rng(0).normal(size=(12_000, 200))
    cluster_ids = np.arange(12_000)
    block = pa.table({"cluster": cluster_ids, "total": to_lists(totals)})
    leaders = cluster_ids % 11_000
    merged = pa.Table.from_batches(ball_tree._merged(block, leaders))
    assert merged["parts"].to_pylist() == [
        [*range(leader, 12_000, 11_000)] for leader in range(11_000)
    ]
    assert merged["total"][999].as_py() == (totals[999] + totals[11_999]).tolist()
    _, peak = measure_peak_memory(
        lambda: sum(map(len, ball_tree._merged(block, leaders)))
    )
    assert peak < totals.nbytes / 3


def test_histogram_reducer_does_not_copy_strip():
    strip = make_dense_strip()
    bin_mask = np.arange(correlation._HISTOGRAM_BINS + 1) == 14_000
    result, peak = measure_peak_memory(
        lambda: correlation._histogram_reducer(bin_mask).reduce(strip)
    )
    bin_indices = correlation._bin_index(strip.r)
    assert (np.bincount(result["bin"], result["n"]) == np.bincount(bin_indices)).all()
    assert result["value"][result["bin"] == 14_000].tolist() == sorted(
        strip.r[bin_indices == 14_000]
    )
    assert peak < strip.r.nbytes / 2


def test_top_k_pair_selection_does_not_rebuild_strip():
    strip = make_dense_strip()
    result, peak = measure_peak_memory(lambda: strip.strongest(2))
    np.testing.assert_allclose(
        result["r"].reshape(2, -1).T, -np.sort(-strip.products)[:, :2], atol=1e-7
    )
    assert peak < 1.5 * strip.r.nbytes
