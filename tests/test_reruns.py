"""Tests that replays and merges into an existing output directory process each row exactly once or raise an error."""

import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from loadweave.errors import DataError
from loadweave.plans import deliveries, deliveries_sql, loads_sql
from loadweave.streaming import forecasts, loads, predictions, predictions_sql
from loadweave.streaming import loads_sql as live_sql
from tests.awkward_tables import reading, write_table
from tests.comparison import assert_same_rows, run_sql
from tests.test_mirror import corrupt_file_preserving_stat

# Each JOBS entry holds the job, its input table, its reference SQL, and two sets of batching options.
ONE_THEN_TWO_BATCHES = {"batches": 1}, {"batches": 2}
ONE_THEN_TWO_CUTS = {"cuts": ["2023-03-21"]}, {"cuts": ["2023-03-20", "2023-03-26"]}
JOBS = [
    (
        loads.stream_hourly_loads,
        "meter_readings",
        live_sql.STREAM_HOURLY_LOADS,
        ONE_THEN_TWO_BATCHES,
    ),
    (
        loads.stream_congestion_alerts,
        "meter_readings",
        live_sql.STREAM_CONGESTION_ALERTS,
        ONE_THEN_TWO_BATCHES,
    ),
    (
        loads.stream_meter_alerts,
        "meter_readings",
        live_sql.STREAM_METER_ALERTS,
        ONE_THEN_TWO_BATCHES,
    ),
    (forecasts.stream_gcn_scoring, "meter_readings", None, ONE_THEN_TWO_BATCHES),
    (
        predictions.stream_prediction_metrics,
        "tree_predictions",
        predictions_sql.STREAM_PREDICTION_METRICS,
        ONE_THEN_TWO_BATCHES,
    ),
    (
        deliveries.hourly_late_merge,
        "meter_readings",
        loads_sql.RESAMPLE_HOURLY,
        ONE_THEN_TWO_CUTS,
    ),
    (
        deliveries.latest_reading_upsert,
        "meter_readings",
        deliveries_sql.LATEST_READING_UPSERT,
        ONE_THEN_TWO_CUTS,
    ),
]
INITIAL_LOAD_FILTERS = {
    "meter_readings": pc.field("received_at") < datetime(2023, 3, 24),
    "tree_predictions": pc.field("sample_index") > 400,
}


@pytest.mark.parametrize(
    ("job", "name", "statement", "cuts"), JOBS, ids=[job.__name__ for job, *_ in JOBS]
)
def test_rerun_processes_only_new_rows_regardless_of_batching(
    spark, awkward_dir, tmp_path, job, name, statement, cuts
):
    initial_dir = Path(shutil.copytree(awkward_dir, tmp_path / "earlier"))
    output_dir = tmp_path / "output"
    table_path = initial_dir / f"{name}.parquet"
    pq.write_table(
        pq.read_table(table_path).filter(INITIAL_LOAD_FILTERS[name]), table_path
    )
    expected = (
        run_sql(statement, awkward_dir)
        if statement
        else job(spark, awkward_dir, **cuts[0]).toArrow()
    )

    job(spark, initial_dir, output_dir, **cuts[0])
    for options in cuts:
        assert_same_rows(
            job(spark, awkward_dir, output_dir, **options).drop("last_delivery"),
            expected,
        )
    with pytest.raises(DataError, match="no longer has|differ from those merged"):
        job(spark, initial_dir, output_dir, **cuts[0])


@pytest.mark.parametrize(
    ("job", "name", "statement", "cuts"), [JOBS[0], JOBS[5]], ids=["replay", "merge"]
)
def test_rerun_reads_only_new_files(
    spark, awkward_dir, tmp_path, job, name, statement, cuts
):
    rows = pq.read_table(Path(awkward_dir, f"{name}.parquet"))
    table_dir = tmp_path / "in put" / f"{name}.parquet"
    expected = run_sql(statement, awkward_dir)
    output_dir = tmp_path / "output"
    table_dir.mkdir(parents=True)
    for part, predicate in (
        ("first", INITIAL_LOAD_FILTERS[name]),
        ("second [%20]", ~INITIAL_LOAD_FILTERS[name]),
    ):
        pq.write_table(rows.filter(predicate), table_dir / f"{part}.parquet")
        if part == "first":
            # Spark infers the table schema from the file that sorts first.
            pq.write_table(rows[:0], table_dir / "columns.parquet")
        result = job(spark, table_dir.parent, output_dir, **cuts[0])
        corrupt_file_preserving_stat(table_dir / f"{part}.parquet")
    assert_same_rows(result.drop("last_delivery"), expected)
    # The same rows in different files force a content comparison, which finds no new rows.
    assert_same_rows(
        job(spark, awkward_dir, output_dir, **cuts[0]).drop("last_delivery"), expected
    )


def test_rejects_reading_added_to_already_merged_range(spark, tmp_path):
    rows = [reading("M", hour, 1.0) for hour in range(5)] + [
        (*reading("M", 0, 1.0)[:3], None)
    ]
    data_dir = write_table(tmp_path, "meter_readings", rows)
    merged = deliveries.hourly_late_merge(spark, data_dir, tmp_path / "out", cuts=[])
    assert sum(row.n_readings for row in merged.collect()) == len(rows)
    with pytest.raises(DataError, match="differ from those merged"):
        deliveries.hourly_late_merge(
            spark,
            write_table(tmp_path, "meter_readings", rows + rows[:1]),
            tmp_path / "out",
        )
