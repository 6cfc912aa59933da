"""Tests for resampling, labelling, scaling and windowing on inputs small enough to verify by hand."""

from datetime import datetime
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadweave.operators.calendar import Calendar
from loadweave.plans import loads, loads_sql, network, similarity, similarity_sql
from tests.awkward_tables import reading, write_table
from tests.comparison import assert_same_rows, run_sql


def write_single_meter_readings(folder, hourly_loads):
    return write_table(
        folder,
        "meter_readings",
        [reading("M", hour, kw) for hour, kw in enumerate(hourly_loads)],
    )


def test_missing_values_and_empty_hours_count_as_zero(spark, tmp_path):
    rows = [reading("M", n / 4, kw) for n, kw in enumerate([4.0, None, 4.0, 4.0])] + [
        reading("M", 2, 1.0)
    ]
    actual_df = loads.resample_hourly(
        spark, write_table(tmp_path, "meter_readings", rows)
    ).orderBy("hour_ts")
    assert actual_df.select("load_kw", "n_readings").collect() == [
        (3.0, 4),
        (0.0, 0),
        (1.0, 1),
    ]


def test_split_sizes_use_double_precision_arithmetic():
    calendar = Calendar(0, 720)
    assert (calendar.n_calibration, calendar.n_before_test) == (503, 503 + 108)


def test_load_equal_to_threshold_is_not_congested(spark, tmp_path):
    actual_df = loads.congestion_labels(
        spark, write_single_meter_readings(tmp_path, [0.1] * 9 + [0.2])
    ).orderBy("hour_ts")
    assert actual_df.select("threshold_kw", "label").collect() == [(0.1, 0)] * 9 + [
        (0.1, 1)
    ]


def test_constant_meter_is_shifted_but_not_scaled_or_clipped(spark, tmp_path):
    actual_df = loads.minmax_scale(
        spark, write_single_meter_readings(tmp_path, [5.0, 5.0, 7.0])
    ).orderBy("hour_ts")
    assert [row.scaled for row in actual_df.collect()] == [0.0, 0.0, 2.0]


def test_window_ends_immediately_before_target(spark, tmp_path):
    actual = (
        loads.sliding_windows(
            spark, write_single_meter_readings(tmp_path, np.arange(30.0))
        )
        .orderBy("target_ts")
        .collect()
    )
    assert len(actual) == 6
    assert [*actual[0].x, actual[0].y] == pytest.approx(np.arange(25) / 20)


@pytest.mark.parametrize("n_hours", [0, 1])
@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (loads.congestion_threshold, loads_sql.CONGESTION_THRESHOLD),
        (loads.meter_quantile_labels, loads_sql.METER_QUANTILE_LABELS),
        (loads.peak_quantile_labels, loads_sql.PEAK_QUANTILE_LABELS),
        (loads.sliding_windows, loads_sql.SLIDING_WINDOWS),
        (similarity.correlation_summary, similarity_sql.CORRELATION_SUMMARY),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_jobs_match_sql_without_calibration_hours(
    spark, tmp_path, job, statement, n_hours
):
    data_dir = write_single_meter_readings(tmp_path, [2.0] * n_hours)
    assert_same_rows(job(spark, data_dir), run_sql(statement, data_dir))


def test_outlier_timestamp_extends_calendar_but_row_size_stays_bounded(spark, tmp_path):
    rows = [
        reading(meter_id, hour, 1.0 + hour % 5)
        for meter_id in "AB"
        for hour in range(30)
    ]
    outliers = [
        (meter_id, datetime(1900, 1, 1), kw, datetime(2023, 3, 19))
        for meter_id, kw in (("A", 7.0), ("B", 1.0))
    ]
    data_dir = write_table(tmp_path, "meter_readings", rows + outliers)
    series = loads.load_series(spark, data_dir)
    assert series.calendar.n_hours > 1_000_000
    assert (
        series.frame.agg(F.max(F.size("load_kw"))).first()[0]
        == series.calendar.period_hours + 24
    )
    assert_same_rows(
        loads.resample_hourly(spark, data_dir),
        run_sql(loads_sql.RESAMPLE_HOURLY, data_dir),
    )
    assert_same_rows(
        loads.congestion_threshold(spark, data_dir),
        run_sql(loads_sql.CONGESTION_THRESHOLD, data_dir),
    )
    assert similarity.similarity_edges(spark, data_dir).collect() == [
        ("A", "B", pytest.approx(1.0))
    ]


def test_variance_screen_is_exact_for_constant_loads_and_stable_for_large_loads(
    spark, tmp_path
):
    rows = [
        reading(meter_id, hour, kw)
        for hour in range(5)
        for meter_id, kw in (("FAR", 1e9 + hour), ("FLAT", 0.1))
    ]
    actual_df = similarity.meter_variance_screen(
        spark, write_table(tmp_path, "meter_readings", rows)
    )
    assert sorted(actual_df.drop("mean_kw").collect()) == [
        ("FAR", 1.0, True),
        ("FLAT", 0.0, False),
    ]


def test_approx_thresholds_have_rank_error_within_one_percent(spark, tmp_path):
    rng = Random(0)
    high_volume_loads = [rng.lognormvariate(0, 2) for _ in range(60_000)]
    loads_by_meter = {
        "BUSY": high_volume_loads,
        "TIED": [1.0] * 90 + [2.0] * 3,
        "ONE": [7.0],
    }
    rows = [
        reading(meter_id, None, kw)
        for meter_id, kws in loads_by_meter.items()
        for kw in [*kws, None, np.inf]
    ]
    actual = loads.approx_meter_thresholds(
        spark, write_table(tmp_path, "meter_readings", rows)
    ).collect()
    assert len(actual) == 3
    for row in actual:
        meter_loads = np.array(loads_by_meter[row.meter_id])
        assert (row.n_values, row.max_kw) == (len(meter_loads), meter_loads.max())
        assert (meter_loads < row.threshold_kw).mean() <= 0.96 and (
            meter_loads <= row.threshold_kw
        ).mean() >= 0.94


def test_pre_epoch_timestamps_are_floored_to_the_hour(spark, tmp_path):
    timestamps = [datetime(1969, 12, 31, 23, 59, 59, 999_999), datetime(1970, 1, 1)]
    data_dir = write_table(
        tmp_path, "meter_readings", [("M", ts, 1.0, ts) for ts in timestamps]
    )
    actual = (
        loads.resample_hourly(spark, data_dir).select("hour_ts", "n_readings").collect()
    )
    assert sorted(actual) == [
        (datetime(1969, 12, 31, 23), 1),
        (datetime(1970, 1, 1), 1),
    ]


def test_coverage_audit_distinguishes_skipped_and_doubled_hours(spark, tmp_path):
    rows = [
        reading(meter_id, hour, 1.0) for meter_id in "AB" for hour in (0, 2, 3, 3, 4)
    ]
    high_volume_rows = [reading("BUSY", n / 100, 1.0) for n in range(500)]
    actual_df = network.hour_coverage_audit(
        spark, write_table(tmp_path, "meter_readings", rows + high_volume_rows)
    ).orderBy("hour_ts")
    assert [row.status for row in actual_df.collect()] == [
        "normal",
        "skipped",
        "normal",
        "doubled",
        "normal",
    ]
