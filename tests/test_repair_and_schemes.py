"""Tests for the repair job and for preparation by label scheme, using hand-built cases."""

from datetime import timedelta

import pytest

from loadweave.errors import DataError
from loadweave.plans import loads, repair
from loadweave.plans.label_schemes import SCHEMES, prepare_by_label_scheme
from loadweave.sources.store import Store
from tests.awkward_tables import START, reading, write_table
from tests.test_preparation import write_landing_files


def test_repair_interpolates_gaps_within_service_period_and_feeds_downstream_jobs(
    spark, tmp_path
):
    rows = [
        ("A", -5, 0.0),
        ("A", 0, 2.0),
        ("A", 1, None),
        ("A", 3, 7.0),
        ("A", 3, 9.0),
        ("A", 4, 0.0),
    ]
    rows += [("IDLE", 1, 0.0)]
    rows += [
        ("FAR", 3, -1.0),
        ("FAR", 3.5, 1.0),
        ("FAR", 9003, 9000.0),
        (None, 0, 1.0),
        ("A", None, 1.0),
    ]
    data_dir = write_table(
        tmp_path, "archive_readings", [reading(*row) for row in rows]
    )
    store = Store(spark, tmp_path / "out")
    actual = (
        repair.repair_load_history(spark, data_dir, store.root)
        .orderBy("meter_id", "hour_ts")
        .collect()
    )
    assert [row[2:] for row in actual[:5]] == [
        (2.0, 1, 0),
        (4.0, 0, 2),
        (6.0, 0, 2),
        (8.0, 2, 0),
        (0.0, 2, 0),
    ]
    assert [row.load_kw for row in actual[4:]] == pytest.approx(range(9001))
    service_df = store.read(
        "reports/service",
        "meter_id string, n_hours long, n_filled long, longest_gap_hours long",
    )
    assert sorted(service_df.collect()) == [("A", 4, 2, 2), ("FAR", 9001, 8999, 8999)]
    reasons = sorted(
        row.reason for row in store.read("quarantine", "reason string").collect()
    )
    assert reasons == ["no_finite_kw", "no_meter", "no_time"]
    labelled_df = loads.congestion_labels(spark, store.root).orderBy("hour_ts")
    assert [row.load_total_kw for row in labelled_df.take(4)] == [2.0, 4.0, 6.0, 8.0]


def test_each_scheme_fits_thresholds_on_train_hours_only(spark, tmp_path):
    lines = [
        ";UP;DOWN;IDLE",
        *(
            f"{START + timedelta(hours=hour)};{10 * hour};{50 - hour};0"
            for hour in range(50)
        ),
    ]
    write_landing_files(tmp_path / "load_export_lines", only=lines)
    split_bounds = {
        "train_end": str(START + timedelta(hours=40)),
        "val_end": "2030-01-01",
    }
    samples_df = prepare_by_label_scheme(
        spark,
        tmp_path,
        tmp_path / "out",
        schemes=list(SCHEMES),
        quantile=0.75,
        **split_bounds,
    )
    actual = (
        samples_df.groupBy("scheme", "meter_id", "threshold_kw")
        .sum("label")
        .orderBy("scheme", "meter_id")
        .collect()
    )
    expected_peak = [(225, 0), (225, 0), (225, 26)]
    expected_total = [(320, 19)] * 3
    expected_per_meter = [(40, 0), (0, 0), (300, 19)]
    assert [
        row[2:] for row in actual
    ] == expected_peak + expected_total + expected_per_meter
    report = Store(spark, tmp_path / "out" / "network_total").read_json(
        "reports/samples"
    )
    assert (report["empty"], report["lacking_a_class"]) == (["test"], ["val", "test"])
    with pytest.raises(DataError, match="no train hours"):
        prepare_by_label_scheme(spark, tmp_path, train_end="2020-01-01")


@pytest.mark.parametrize(
    "options", [{"schemes": ["other"]}, {"quantile": 1.5}, {"train_end": "2030-01-01"}]
)
def test_rejects_invalid_options_before_reading_input(spark, options):
    with pytest.raises(ValueError, match="must|cannot"):
        prepare_by_label_scheme(spark, "no folder", **options)
