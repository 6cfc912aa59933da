"""Tests for stored outputs, merge tables, raw input formats and the CLI."""

import gzip
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from loadweave.errors import DataError, MissingOutputError
from loadweave.plans import deliveries, evaluation, exports, loads
from loadweave.sources import wide_hourly
from loadweave.sources.merge_table import MAX_LAYERS, MergeTable
from loadweave.sources.node_list import write_node_list
from loadweave.sources.store import Store
from loadweave.sources.tables import read_table
from loadweave.sources.text_files import read_lines
from tests.awkward_tables import write_table
from tests.comparison import assert_same_rows


def make_failing_df(spark):
    return spark.range(4).filter(F.assert_true(F.col("id") < 2).isNull())


def test_rerun_overwrites_table_and_failed_write_preserves_it(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(MissingOutputError, match="numbers"):
        store.read("numbers", "id bigint")
    store.write("numbers", spark.range(3))
    Store(spark, tmp_path).write("numbers", spark.range(5))
    with pytest.raises(Exception, match="is not true"):
        store.write("numbers", make_failing_df(spark))
    assert store.read("numbers", "id bigint").count() == 5


def test_interrupted_bundle_is_not_committed(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(KeyboardInterrupt), store.bundle("model") as bundle:
        bundle.write_json("params", {"depth": 3})
        raise KeyboardInterrupt
    assert not store.has("model")


def make_id_table(spark, output_dir):
    return MergeTable(
        Store(spark, output_dir),
        "ids",
        "id bigint",
        F.pmod("id", 3),
        lambda df: df.distinct(),
    )


def test_merge_is_incremental_idempotent_and_atomic(spark, tmp_path):
    make_id_table(spark, tmp_path).merge(1, spark.range(6))
    for df in (spark.range(3, 7, 3), spark.range(100)):
        assert make_id_table(spark, tmp_path).merge(2, df) == {0}
    with pytest.raises(Exception, match="is not true"):
        make_id_table(spark, tmp_path).merge(3, make_failing_df(spark))
    assert_same_rows(
        make_id_table(spark, tmp_path).read_last_change(), spark.range(3, 7, 3)
    )
    assert_same_rows(make_id_table(spark, tmp_path).read(), spark.range(7))


def test_compaction_merges_small_layers_and_skips_large_layer(spark, tmp_path):
    table = make_id_table(spark, tmp_path)
    table.merge(0, spark.range(30_000).select(F.xxhash64("id").alias("id")))
    large_layer_files = set(table.read([0]).inputFiles())
    for change_id in range(1, MAX_LAYERS + 1):
        table.merge(change_id, spark.range(0, 3 * change_id, 3))
    assert len(set(table.read([0]).inputFiles()) ^ large_layer_files) == 1
    assert table.read().count() == 30_000 + MAX_LAYERS
    superseded = [folder.split("/data/")[1] for folder in table.superseded_folders()]
    assert superseded == [
        f"v{version:06d}/part=0" for version in range(2, MAX_LAYERS + 1)
    ]


def test_upserts_are_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    readings = read_table(spark, awkward_dir, "meter_readings")
    table = deliveries.LatestReadingsTable(Store(spark, tmp_path))
    is_early = F.day("received_at") < 23
    for delivery_id, df in [
        (2, readings.filter(~is_early)),
        (1, readings.filter(is_early)),
        (2, readings),
        (3, readings),
    ]:
        table.upsert(delivery_id, df)
    assert_same_rows(table.read(), deliveries.latest_reading_upsert(spark, awkward_dir))
    assert table.store.read("quarantine/delivery-3", "kw double").count() == 3


def test_hourly_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first_result = deliveries.hourly_late_merge(spark, awkward_dir, tmp_path).toArrow()
    assert_same_rows(
        deliveries.hourly_late_merge(spark, awkward_dir, tmp_path), first_result
    )


def test_wide_csv_files_are_sorted_and_round_trip_exactly(spark, awkward_dir, tmp_path):
    series = loads.load_series(spark, awkward_dir)
    path = wide_hourly.write_wide(
        Store(spark, tmp_path), "wide", series, meters_per_file=5, hours_per_file=100
    )
    assert_same_rows(
        wide_hourly.read_wide(spark, path),
        series.rows("load_kw").drop("hour_index"),
        tolerance=0,
    )
    files = list(Path(path).rglob("*.gz"))
    assert len(files) == 3 * 3
    for file in files:
        header, *lines = gzip.decompress(file.read_bytes()).decode().splitlines()
        assert header.startswith("datetime,") and header.endswith(",load_total_kw")
        assert lines == sorted(lines) and {line.count(",") for line in lines} == {
            header.count(",")
        }


def test_flat_files_are_sorted_by_timestamp(cramped, awkward_dir, tmp_path):
    lines = loads.flat_window_export(cramped, awkward_dir, tmp_path, meters_per_line=5)
    expected = [
        row.line
        for row in lines.filter("split = 'train'")
        .orderBy("target_ts", "block_no")
        .collect()
    ]
    parts = sorted(
        Path(Store(cramped, tmp_path).path("flat_windows"), "split=train").glob(
            "part-*"
        )
    )
    assert "".join(part.read_text() for part in parts).splitlines() == expected


def test_read_lines_preserves_line_numbers_across_file_splits(spark, tmp_path):
    (tmp_path / "numbers.txt").write_text(
        "".join(f"{number}\r\n" for number in range(3000)), newline=""
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    lines = read_lines(session, tmp_path).collect()
    assert sorted((row.line_no, row.line) for row in lines) == [
        (number, f"{number}\r") for number in range(3000)
    ]


def test_node_list_preserves_order_across_part_files(cramped, tmp_path):
    ids = cramped.range(100, 150).select(F.col("id").cast("string").alias("meter_id"))
    shutil.copytree(
        write_node_list(Store(cramped, tmp_path), "list", ids),
        tmp_path / "node_list_lines",
    )
    assert len(list((tmp_path / "node_list_lines").glob("part-*"))) > 1
    assert sorted(read_table(cramped, tmp_path, "node_list_lines").collect()) == [
        (n, str(100 + n)) for n in range(50)
    ]


def test_missing_columns_raise_data_error(spark, tmp_path):
    write_table(
        tmp_path,
        "tree_predictions",
        [],
        "run_id bigint, split string, sample_index bigint, y_true int",
    )
    with pytest.raises(DataError, match="y_pred.*y_proba"):
        evaluation.tree_evaluation_report(spark, tmp_path)


def test_report_computes_metrics_when_none_are_stored(spark, awkward_dir, tmp_path):
    shutil.copy(Path(awkward_dir, "tree_predictions.parquet"), tmp_path)
    report = evaluation.tree_evaluation_report(
        spark, tmp_path, tmp_path / "report"
    ).collect()
    assert {row.source for row in report} == {"computed"}
    assert Store(spark, tmp_path / "report").read(
        "histogram_29", "n bigint"
    ).count() == 2 * 29 * len(report)


def test_very_long_adjacency_line_is_fully_validated(spark, tmp_path):
    write_table(tmp_path, "adjacency_lines", [(1, 0, "0," * 200_000 + "1")])
    assert exports.adjacency_to_edges(spark, tmp_path, tmp_path / "out").isEmpty()
    assert Store(spark, tmp_path / "out").read(
        "quarantine", "reason string"
    ).collect() == [("not_square",)]
