"""Tests for the block bootstrap against a NumPy reference, and for threshold tuning on hand-built cases."""

import numpy as np
import pytest

from loadweave.plans import decisions
from loadweave.sources.store import Store
from tests.awkward_tables import write_table


def write_predictions(folder, samples):
    """Write (run ID, index, label, tree prediction, GCN prediction) tuples to the test split of both model tables."""
    tree_rows = [
        (run_id, "test", idx, y_true, tree_pred, 0.5)
        for run_id, idx, y_true, tree_pred, _ in samples
    ]
    write_table(folder, "tree_predictions", tree_rows)
    return write_table(
        folder,
        "gcn_logits",
        [
            (run_id, "test", idx, y_true, 0.5, gcn_pred)
            for run_id, idx, y_true, _, gcn_pred in samples
        ],
    )


def reference_metric_gains(y_true, tree_pred, gcn_pred):
    def compute_metrics(y_pred):
        tp = (y_true & y_pred).sum()
        f1 = 2 * tp / (y_true + y_pred).sum()
        return np.array(
            [(y_true == y_pred).mean(), tp / y_pred.sum(), tp / y_true.sum(), f1]
        )

    return dict(
        zip(
            ["accuracy", "precision", "recall", "f1"],
            compute_metrics(gcn_pred) - compute_metrics(tree_pred),
        )
    )


@pytest.mark.parametrize("patterns_per_shard", [1000, 7])
def test_confidence_intervals_match_numpy_block_bootstrap(
    spark, tmp_path, patterns_per_shard
):
    rng = np.random.default_rng(0)
    index = np.arange(-100, 1100)
    block_ids = index // 24 - index[0] // 24
    y_true = (rng.random(len(index)) < 0.3).astype(int)
    # Errors are correlated within blocks, so resampling individual samples would give far too narrow intervals.
    tree_pred, gcn_pred = (
        y_true ^ (rng.random(len(index)) < (rng.random(51) ** power)[block_ids])
        for power in (2, 12)
    )
    session = spark.newSession()
    session.conf.set("spark.loadweave.taskBytes", patterns_per_shard * 2000 * 32)
    samples = [
        (-3, *row)
        for row in np.column_stack([index, y_true, tree_pred, gcn_pred]).tolist()
    ]
    actual = decisions.graph_gain_bootstrap(
        session, write_predictions(tmp_path, samples)
    ).collect()

    block_indices = [np.flatnonzero(block_ids == block_id) for block_id in range(51)]
    resamples = (
        np.concatenate(
            [block_indices[block_id] for block_id in rng.integers(51, size=51)]
        )
        for _ in range(4000)
    )
    replicates = [
        reference_metric_gains(y_true[indices], tree_pred[indices], gcn_pred[indices])
        for indices in resamples
    ]
    assert len(actual) == 4
    for row in actual:
        gains = np.array([replicate[row.metric] for replicate in replicates])
        assert (row.n_pairs, row.n_blocks, row.verdict) == (1200, 51, "gcn")
        assert row.gain == pytest.approx(
            reference_metric_gains(y_true, tree_pred, gcn_pred)[row.metric], abs=1e-12
        )
        assert (
            (gains < row.gain_low).mean(),
            (gains > row.gain_high).mean(),
        ) == pytest.approx((0.025,) * 2, abs=0.015)
    reordered_dir = write_predictions(
        tmp_path, [*samples[::-1], *samples[:50], (8, 0, 1, 1, 1)]
    )
    assert sorted(
        decisions.graph_gain_bootstrap(session, reordered_dir)
        .filter("run_id = -3")
        .collect()
    ) == sorted(actual)


def test_bootstrap_reports_verdicts_and_unmatched_samples(spark, tmp_path):
    samples = [
        (1, 0, 1, 0, 1),
        (1, 23, 1, 0, 1),
        (2, -1, 1, 1, 0),
        (2, 0, 1, 1, 0),
        (3, 0, 1, 1, 1),
        (3, 24, 0, 1, 1),
    ]
    write_predictions(
        tmp_path,
        [*samples, (3, 50, 1, None, 1), (3, 51, 1, 1, None), (4, 0, 1, 1, None)],
    )
    table_paths = {
        "tree_table": tmp_path / "tree_predictions.parquet",
        "gcn_table": tmp_path / "gcn_logits.parquet",
    }
    actual_df = decisions.graph_gain_bootstrap(
        spark, "no folder", tmp_path / "out", **table_paths
    ).filter("metric = 'f1'")
    expected = [
        (1, 1, 1.0, None, None, "unclear"),
        (2, 2, -1.0, -1.0, -1.0, "tree"),
        (3, 2, 0.0, 0.0, 0.0, "unclear"),
    ]
    assert sorted(actual_df.drop("metric", "n_pairs").collect()) == expected
    unmatched_df = Store(spark, tmp_path / "out").read(
        "reports/left_out", "run_id long, n_tree_only long, n_gcn_only long"
    )
    assert sorted(unmatched_df.collect()) == [
        (1, 0, 0),
        (2, 0, 0),
        (3, 1, 1),
        (4, 1, 0),
    ]


def test_highest_tied_threshold_is_applied_to_test_split(spark, tmp_path):
    val = [(1, 0.4), (0, 0.3), (0, 0.2), (1, 0.1)]
    test = [(1, 0.4), (1, 0.39), (0, 0.9)]
    runs = [
        (1, "val", val),
        (1, "test", test),
        (2, "val", val),
        (3, "val", val[1:3]),
        (3, "test", test),
    ]
    rows = [
        (run_id, split, idx, y_true, None, score)
        for run_id, split, samples in runs
        for idx, (y_true, score) in enumerate(samples)
    ]
    write_table(tmp_path, "gcn_logits", [])
    actual_df = decisions.tune_decision_threshold(
        spark, write_table(tmp_path, "tree_predictions", rows * 2), tmp_path
    )
    expected = [
        (1, "tree", 0.4, 2 / 3, 0, 1, 1, 1, 0.5, 0.0),
        (2, "tree", 0.4, 2 / 3, 0, 0, 0, 0, 0.0, 0.0),
    ]
    assert sorted(actual_df.collect()) == expected
    store = Store(spark, tmp_path)
    assert sorted(
        store.read("decisions", "sample_index bigint, y_pred int").collect()
    ) == [(0, 1), (1, 0), (2, 1)]
    assert store.read(
        "reports/without_threshold", "run_id bigint, model string"
    ).collect() == [(3, "tree")]
