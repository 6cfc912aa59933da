"""Test isotonic calibration against the max-min formula, with ranges small enough that every group spans many tasks."""

import numpy as np
import pytest

from loadweave.plans import decisions
from loadweave.sources.store import Store
from tests.awkward_tables import write_table


def reference_isotonic(scores, labels, query_score):
    """Return the isotonic fit at a score: the max over lower bounds of the min over upper bounds of the mean label."""
    unique_scores = np.unique(scores)
    floor_score = max(
        unique_scores[unique_scores <= query_score], default=unique_scores[0]
    )
    return max(
        min(
            labels[(low <= scores) & (scores <= high)].mean()
            for high in unique_scores[unique_scores >= floor_score]
        )
        for low in unique_scores[unique_scores <= floor_score]
    )


def test_calibrated_probabilities_match_reference_fit_on_validation_set(
    cramped, tmp_path
):
    rng = np.random.default_rng(0)
    test_scores = (np.arange(41) / 40).tolist()
    scores = rng.integers(2, 19, (2, 150)) / 20
    labels = (rng.random(scores.shape) < scores**2).astype(int)
    val_rows = [
        (run_id, "val", i, int(labels[run_id, i]), 0, float(scores[run_id, i]))
        for run_id, i in np.ndindex(scores.shape)
    ]
    test_rows = [
        (run_id, "test", i, i % 2, 0, score)
        for run_id in (0, 1, 2)
        for i, score in enumerate(test_scores)
    ]
    invalid_rows = [
        (0, "val", 900, None, 0, 0.5),
        (0, "val", 901, 1, 0, float("nan")),
        (0, "test", 902, 1, 0, None),
    ]
    write_table(
        tmp_path,
        "tree_predictions",
        val_rows + val_rows[:30] + test_rows + invalid_rows,
    )
    logits = [
        (0, "val", 0, 0, 0.0, 1.0),
        (0, "val", 1, 1, 0.0, 3.0),
        (0, "test", 0, 0, 0.0, 2.0),
    ]
    result_df = decisions.calibrate_probabilities(
        cramped, write_table(tmp_path, "gcn_logits", logits), tmp_path / "out"
    )
    metrics = {(row.run_id, row.model): row for row in result_df.collect()}

    schema = "run_id bigint, model string, sample_index bigint, calibrated double"
    stored_rows = sorted(
        Store(cramped, tmp_path / "out").read("probabilities", schema).collect()
    )
    for run_id in (0, 1):
        expected = np.array(
            [
                reference_isotonic(scores[run_id], labels[run_id], score)
                for score in test_scores
            ]
        )
        np.testing.assert_allclose(
            [row.calibrated for row in stored_rows if row[:2] == (run_id, "tree")],
            expected,
        )
        assert metrics[run_id, "tree"].calibrated_brier == pytest.approx(
            np.mean((expected - np.arange(41) % 2) ** 2)
        )
    assert (metrics[2, "tree"].n_test, metrics[2, "tree"].calibrated_brier) == (
        41,
        None,
    )
    assert metrics[0, "gcn"][2:] == pytest.approx((1, (1 + np.exp(-2)) ** -2, 0))


def test_reports_brier_score_for_every_model_in_provided_runs(spark, small_dir):
    metrics_pdf = decisions.calibrate_probabilities(spark, small_dir).toPandas()
    assert (
        set(metrics_pdf.model) == {"tree", "gcn"}
        and metrics_pdf.raw_brier.between(0, 1).all()
    )
    assert (
        metrics_pdf.calibrated_brier.notna().any()
        and metrics_pdf.calibrated_brier.dropna().between(0, 1).all()
    )
