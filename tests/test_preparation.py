"""Tests for incrementally updating a prepared dataset and exchanging its data as plain text."""

from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadweave.errors import DataError
from loadweave.plans import extension, extension_sql, preparation
from loadweave.plans.extension import IncrementalPreparation
from loadweave.sources.store import Store
from tests.awkward_tables import START, write_table
from tests.comparison import assert_same_rows, run_sql


def export_lines(meters: str, hours: range) -> list[str]:
    """Return the lines of a wide-format export file with synthetic loads."""
    loads = (
        [str((hour * ord(meter) + len(hours)) % 97) for meter in meters]
        for hour in hours
    )
    rows = (
        [str(START + timedelta(hours=hour)), *values]
        for hour, values in zip(hours, loads)
    )
    return [";".join(fields) for fields in [["", *meters], *rows]]


def write_landing_files(folder: Path, **contents: list[str]) -> Path:
    folder.mkdir(exist_ok=True)
    for name, lines in contents.items():
        (folder / f"{name}.csv").write_text("\n".join(lines) + "\n", newline="")
    return folder


def test_deliveries_can_update_hours_add_meters_and_extend_both_ends_of_time_range(
    cramped, tmp_path
):
    contents = map(
        export_lines,
        ["AB", "B", "C"],
        [range(-90, 20), range(-150, 40, 7), range(250, 260)],
    )
    lines = [
        (file_id, *entry)
        for file_id, content in enumerate(contents)
        for entry in enumerate(content)
    ]
    data_dir = write_table(tmp_path, "load_export_lines", lines)
    actual_df = extension.extend_preparation(cramped, data_dir, tmp_path / "out")
    assert_same_rows(actual_df, run_sql(extension_sql.EXTEND_PREPARATION, data_dir))
    unscaled_df = Store(cramped, tmp_path / "out").read(
        "current/reports/unscaled_meters", "meter_id string"
    )
    assert unscaled_df.collect() == [("C",)]


def test_preparation_ingests_each_file_once_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    raw_dir = write_landing_files(
        tmp_path / "load_export_lines", old=export_lines("AB", range(200))
    )
    prepared_dir = tmp_path / "prepared"
    preparation.preprocess_load_exports(
        spark, tmp_path, prepared_dir, in_time_order=True
    )
    stored_df = preparation.read_samples(Store(spark, prepared_dir))
    initial_table = stored_df.selectExpr(
        "meter_id", "target_ts", "CAST(x AS array<float>)", "float(y)", "label"
    ).toArrow()
    assert_same_rows(
        extension.add_delivery(spark, prepared_dir, raw_dir).select(
            initial_table.column_names
        ),
        initial_table,
    )

    write_landing_files(
        raw_dir, new=[*export_lines("A", range(200, 230)), "not a line"]
    )
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(IncrementalPreparation, "_update_samples")
        extension.add_delivery(spark, prepared_dir, raw_dir)
    assert (
        IncrementalPreparation(Store(spark, prepared_dir)).read().count()
        == initial_table.num_rows
    )
    updated_df = extension.add_delivery(
        spark, prepared_dir, write_landing_files(tmp_path / "nothing")
    ).select(initial_table.column_names)
    assert updated_df.count() == initial_table.num_rows + 2 * 30
    assert_same_rows(
        updated_df.filter(updated_df.target_ts < str(START + timedelta(hours=200))),
        initial_table,
    )
    incremental = IncrementalPreparation(Store(spark, prepared_dir))
    assert incremental.samples.read_last_change().count() == 2 * 30
    assert incremental.store.read(
        "deliveries/1/quarantine", "reason string"
    ).collect() == [("bad_time",)]


def test_resume_rejects_completed_split_with_missing_class(spark, tmp_path):
    write_landing_files(
        tmp_path / "load_export_lines", only=export_lines("AB", range(200))
    )
    store = Store(spark, tmp_path / "prepared")
    preparation.preprocess_load_exports(spark, tmp_path, store.root)
    store.write(
        "samples/val",
        store.read("samples/val", preparation.SAMPLES_SCHEMA).filter("label = 0"),
    )
    with pytest.raises(DataError, match="stored samples have the classes"):
        preparation.resume_samples(spark, store.root)


def test_first_delivery_requires_calibration_hours(spark, tmp_path):
    with pytest.raises(DataError, match="no calibration hours"):
        extension.add_delivery(
            spark,
            tmp_path / "prepared",
            write_landing_files(tmp_path / "raw", only=export_lines("A", range(1))),
        )


def test_scaled_table_is_globally_sorted_with_bounded_partition_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.loadweave.taskRows", 40)
    write_landing_files(
        tmp_path / "load_export_lines", only=export_lines("AB", range(200))
    )
    store = Store(session, tmp_path / "prepared")
    preparation.preprocess_load_exports(
        session, tmp_path, store.root, in_time_order=True
    )
    partitions = [
        pq.read_table(path)
        for path in sorted(Path(store.path("scaled")).glob("part-*"))
    ]
    assert [len(partition) for partition in partitions] == [40] * 10
    combined_table = pa.concat_tables(partitions)
    assert combined_table == combined_table.sort_by(
        [("hour_ts", "ascending"), ("meter_id", "ascending")]
    )
