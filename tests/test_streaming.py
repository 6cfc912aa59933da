"""Tests for streaming jobs with late data, irregular batching and mid-batch failures."""

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from loadweave.sources.merge_table import UpsertTable
from loadweave.sources.store import Store
from loadweave.sources.tables import SCHEMAS, read_table
from loadweave.streaming import exports, forecasts, loads, predictions
from tests.awkward_tables import reading


def readings(spark, *rows):
    return spark.createDataFrame(
        [reading(*row) for row in rows], SCHEMAS["meter_readings"]
    )


def make_congestion_alerts_job(spark, output_dir, threshold_kw=10.0):
    store = Store(spark, output_dir)
    store.write_rows(
        "threshold", [{"threshold_kw": threshold_kw}], "threshold_kw double"
    )
    return loads.CongestionAlertsJob(store)


def make_meter_alerts_job(spark, output_dir, meter_ids):
    store = Store(spark, output_dir)
    rows = [{"meter_id": meter_id, "threshold_kw": 10.0} for meter_id in meter_ids]
    store.write_rows("thresholds", rows, "meter_id string, threshold_kw double")
    return loads.MeterAlertsJob(store)


def test_late_reading_retracts_alert(spark, tmp_path):
    job = make_congestion_alerts_job(spark, tmp_path)
    assert job.take([readings(spark, ("A", 0, 12.0), ("A", 100, 11.0))]).count() == 2
    active_alerts = job.take([readings(spark, ("A", 0.5, 8.0, 500), ("B", 100, 1.0))])
    assert [row[1:] for row in active_alerts.collect()] == [(12.0, 10.0, 2)]


def test_meter_alerts_are_raised_updated_and_retracted(spark, tmp_path):
    first_batch = readings(
        spark,
        ("UP", 0, 10.0),
        ("ON", 0, 11.0),
        ("OFF", 0, 19.0),
        ("STAYS", 1, 11.0),
        ("NEW", 0, 99.0),
    )
    late_batch = readings(
        spark, ("UP", 0, 12.0, 99), ("ON", 0, 13.0, 99), ("OFF", 0, None, 99)
    )
    active_alerts = make_meter_alerts_job(
        spark, tmp_path, ["UP", "ON", "OFF", "STAYS"]
    ).take([first_batch, late_batch])
    expected = [("ON", 12.0, 2), ("STAYS", 11.0, 1), ("UP", 11.0, 2)]
    assert (
        sorted(active_alerts.select("meter_id", "load_kw", "n_readings").collect())
        == expected
    )


@pytest.mark.parametrize("per_meter", [False, True])
def test_late_reading_writes_one_sum_and_one_alert_regardless_of_meter_count(
    spark, tmp_path, per_meter
):
    def count_written_rows():
        return sum(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("*/data/**/*.parquet")
        )

    meter_ids = [f"M{i}" for i in range(500)]
    job = (
        make_meter_alerts_job(spark, tmp_path, meter_ids)
        if per_meter
        else make_congestion_alerts_job(spark, tmp_path, -1.0)
    )
    job.take(
        [
            readings(
                spark,
                *(
                    (meter_id, hour, 20.0)
                    for meter_id in meter_ids
                    for hour in range(0, 30, 5)
                ),
            )
        ]
    )
    n_rows_before = count_written_rows()
    job.take([readings(spark, ("M7", 5, 30.0, 500))])
    assert count_written_rows() - n_rows_before == 2


def test_hour_without_readings_exceeds_negative_threshold(spark, tmp_path):
    batches = [readings(spark, ("A", 22, -9.0)), readings(spark, ("A", 25, -9.0))]
    assert [
        row[1:]
        for row in make_congestion_alerts_job(spark, tmp_path, -5.0)
        .take(batches)
        .collect()
    ] == [(0.0, -5.0, 0)] * 2


def test_failure_between_table_writes_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    def fail_upsert(*_):
        raise RuntimeError("stopped on purpose")

    df = readings(spark, ("A", 0, 12.0))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(UpsertTable, "upsert", fail_upsert)
        make_congestion_alerts_job(spark, tmp_path).replay(df, lambda new_df: [new_df])
    restarted_job = make_congestion_alerts_job(spark, tmp_path)
    assert restarted_job.replay(df, lambda new_df: [new_df]).count() == 1
    assert restarted_job.sums.read().first().n_readings == 1


def test_late_and_incomplete_readings_are_quarantined(spark, tmp_path):
    job = loads.HourlyLoadsJob(Store(spark, tmp_path))
    future_batch = readings(spark, ("A", 900, 1.0, -900))
    mixed_batch = readings(
        spark,
        ("A", 0, 2.0, 24),
        ("A", 0, 9.0, 24.001),
        (None, 0, 1.0),
        ("A", None, 1.0),
    )
    assert sorted(
        row.load_kw
        for row in job.take([future_batch, readings(spark), mixed_batch]).collect()
    ) == [1.0, 2.0]
    assert sorted(row.reason for row in job.set_aside.read().collect()) == [
        "incomplete",
        "incomplete",
        "late",
    ]


def test_predictions_are_deduplicated_across_batches(spark, tmp_path):
    rows = [(1, "test", 0, 1, 1, 0.9), (1, "test", 1, 0, 1, 0.8)]
    batches = [
        spark.createDataFrame(batch_rows, SCHEMAS["tree_predictions"])
        for batch_rows in (rows[:1], rows)
    ]
    result = predictions.PredictionMetricsJob(Store(spark, tmp_path)).take(batches)
    assert result.select("fp", "tp", "precision").collect() == [(1, 1, 0.5)]


def test_each_landed_file_is_ingested_once_using_its_own_header(spark, tmp_path):
    landing_dir = tmp_path / "feed"
    output_dir = tmp_path / "output"
    landing_dir.mkdir()
    assert exports.ingest_landed_exports(spark, landing_dir, output_dir).isEmpty()
    (landing_dir / "a.txt").write_text(
        '"";"M1";"M2"\n"2023-01-01 00:15:00";1,5;\nnot a line\n'
    )
    exports.ingest_landed_exports(spark, landing_dir, output_dir)
    (landing_dir / "b.txt").write_text('"";"M2"\n"2023-01-01 00:30:00";4\n')
    for _ in range(2):
        ingested = exports.ingest_landed_exports(spark, landing_dir, output_dir)
        result = ingested.select("meter_id", "n_readings", "n_missing", "sum_kw")
        assert sorted(result.collect()) == [
            ("M1", 1, 0, 1.5),
            ("M2", 1, 0, 4.0),
            ("M2", 1, 1, 0.0),
        ]
    quarantined = exports.ExportIngestJob(Store(spark, output_dir)).quarantine.read()
    assert quarantined.select("line_no", "reason").collect() == [(2, "bad_time")]


def test_running_query_processes_new_files(spark, tmp_path):
    job = make_congestion_alerts_job(spark, tmp_path)
    landing_dir = tmp_path / "feed"
    landing_dir.mkdir()
    query = job.start(landing_dir, interval="100 milliseconds")
    try:
        for hour in (0, 1):
            readings(spark, ("A", hour, 12.0)).coalesce(1).write.mode("append").parquet(
                str(landing_dir)
            )
            query.processAllAvailable()
            assert job.result().count() == hour + 1
    finally:
        query.stop()
