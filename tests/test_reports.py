"""Tests for reports, using inputs small enough to verify by hand."""

import json

import pytest

from loadweave.plans import evaluation, network
from tests.awkward_tables import reading, write_table


def test_congestion_contributors_attributes_excess_load_to_meters(spark, tmp_path):
    loads = {
        "FACTORY": [1.0] * 9 + [7.0],
        "SOLAR": [0.0] * 9 + [-2.0],
        "STEADY": [3.0] * 10,
    }
    rows = [
        reading(meter_id, hour, kw)
        for meter_id, kws in loads.items()
        for hour, kw in enumerate(kws)
    ]
    result = network.congestion_contributors(
        spark, write_table(tmp_path, "meter_readings", rows)
    )
    assert sorted(result.collect()) == [
        ("FACTORY", 1, 7, 6, 1.5),
        ("SOLAR", 0, -2, -2, -0.5),
        ("STEADY", 3, 3, 0, 0),
    ]


def test_persistence_baseline_detects_only_congestion_repeated_at_lag(spark, tmp_path):
    rows = [
        reading("M", hour, 2.0 if hour in (171, 172, 173, 195) else 1.0)
        for hour in range(200)
    ]
    result = network.persistence_baseline(
        spark, write_table(tmp_path, "meter_readings", rows)
    ).filter("split = 'test'")
    assert sorted(result.select("lag_hours", "tn", "fp", "fn", "tp").collect()) == [
        (1, 24, 2, 2, 2),
        (24, 24, 2, 3, 1),
    ]


@pytest.fixture
def histories(tmp_path):
    def make_history_json(*epochs):
        entries = [
            {"train": {"loss": train_loss}, "val": {"loss": val_loss, "f1": f1}}
            for train_loss, val_loss, f1 in epochs
        ]
        return json.dumps({"epochs": entries})

    runs = [
        make_history_json((0.9, 0.8, 0.3), (0.6, 0.5, 0.7), (0.4, 0.6, 0.7)),
        make_history_json((0.5, 0.4, 0.0), (0.7, 0.9, 0.0)),
    ]
    return write_table(tmp_path, "gcn_histories", list(enumerate(runs)))


def test_model_disagreement_assigns_each_sample_to_one_category(spark, tmp_path):
    # Each case holds (y_true, y_pred) for the tree model, then for the GCN.
    cases = [((1, 1), None), (None, (1, 1)), ((0, 0), (1, 1))]
    cases += [((1, tree), (1, gcn)) for gcn in (1, 0) for tree in (1, 0)]
    samples = list(
        enumerate(
            case for count, case in enumerate(cases, start=1) for _ in range(count)
        )
    )
    write_table(
        tmp_path,
        "tree_predictions",
        [(1, "test", n, *tree, 0.5) for n, (tree, _) in samples * 2 if tree],
    )
    write_table(
        tmp_path,
        "gcn_logits",
        [(1, "test", n, gcn[0], 0.5, gcn[1]) for n, (_, gcn) in samples if gcn],
    )
    assert evaluation.model_disagreement(spark, tmp_path).collect() == [
        (1, "test", 1, 2, 3, 4, 6, 5, 7)
    ]
