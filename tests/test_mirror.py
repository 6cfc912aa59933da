"""Tests for syncing stored loads with new, appended, rewritten and deleted files without rereading unchanged ones."""

import os
from datetime import timedelta
from pathlib import Path

import pytest

from loadweave.errors import DataError
from loadweave.plans import extension, mirror, mirror_sql, preparation
from loadweave.plans.mirror import MirroredLoads
from loadweave.sources.export_intake import FILE_SUMS_SCHEMA
from loadweave.sources.store import Store
from tests.awkward_tables import START, write_table
from tests.comparison import assert_same_rows, run_sql
from tests.test_preparation import export_lines, write_landing_files


def compute_expected_loads(folder: Path):
    contents = (path.read_text().splitlines() for path in folder.iterdir())
    lines = [
        (file_id, *entry)
        for file_id, content in enumerate(contents)
        for entry in enumerate(content)
    ]
    return run_sql(
        mirror_sql.LOADS_WITH_TOTALS,
        write_table(folder.parent, "load_export_lines", lines),
    )


def corrupt_file_preserving_stat(path: Path) -> None:
    """Overwrite a file with filler bytes but preserve its size and mtime, so that any reread is detectable."""
    original_stat = path.stat()
    path.write_bytes(b"x" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def collect_by_file_name(df) -> list[tuple]:
    return sorted(
        (Path(row.path).stem, *row[1:]) for row in df.drop("file_id").collect()
    )


def test_sync_applies_file_changes_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    special_char_name = "a [b] 1%"
    growing_lines = [
        *export_lines("AB", range(30)),
        "no time;1",
        *export_lines("AB", range(29, 60))[1:],
    ]
    outlier_lines = [
        *export_lines("AZ", range(-40, 5)),
        f"{START};{'9' * 30};1",
        "wrong;1",
    ]
    initial_files = {
        "growing": growing_lines[:33],
        "cut": [";C", f"{START};1"],
        special_char_name: outlier_lines,
        "still": export_lines("B", range(9)),
    }
    folder = write_landing_files(tmp_path / "files", **initial_files)
    store = Store(spark, tmp_path / "out")
    expected_before = compute_expected_loads(folder)
    assert_same_rows(mirror.sync_exports(spark, folder, store.root), expected_before)

    write_landing_files(
        folder,
        growing=growing_lines,
        cut=[";C", f"{START};12,5"],
        fresh=export_lines("D", range(70, 75)),
    )
    (folder / f"{special_char_name}.csv").write_text("")
    expected_after = compute_expected_loads(folder)
    corrupt_file_preserving_stat(folder / "still.csv")
    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(mirror, "total_load")
        mirror.sync_exports(spark, folder, store.root)
    assert_same_rows(MirroredLoads(store).read(), expected_before)

    for path in folder.iterdir():
        corrupt_file_preserving_stat(path)
    assert_same_rows(mirror.sync_exports(spark, folder, store.root), expected_after)
    expected_changes = [
        (special_char_name, "gone"),
        ("cut", "rewritten"),
        ("fresh", "new"),
        ("growing", "grown"),
    ]
    assert collect_by_file_name(MirroredLoads(store).changes()) == expected_changes
    assert collect_by_file_name(MirroredLoads(store).quarantine()) == [
        ("growing", 31, "no time;1", "bad_time")
    ]
    n_parsed = (
        store.read("deliveries/1/sums", FILE_SUMS_SCHEMA)
        .groupBy()
        .sum("n_readings")
        .first()[0]
    )
    assert n_parsed == 2 * len(growing_lines[33:]) + 1 + 5

    existing_paths = set(Path(store.root).rglob("*"))
    MirroredLoads(store).add_folder(folder, mirror=True)
    assert set(Path(store.root).rglob("*")) == existing_paths


def test_empty_folder_returns_empty_table(spark, tmp_path):
    assert mirror.sync_exports(
        spark, write_landing_files(tmp_path / "files"), tmp_path / "out"
    ).isEmpty()


def test_preparation_counts_appended_and_rewritten_files_once(spark, tmp_path):
    def ingest_and_get_total(hour):
        samples_df = extension.add_delivery(spark, tmp_path / "prepared", raw_dir)
        return (
            samples_df.filter(
                samples_df.target_ts == str(START + timedelta(hours=hour))
            )
            .first()
            .load_total_kw
        )

    def format_line(hours, kw):
        return f"{START + timedelta(hours=hours)};{kw}"

    initial_lines = [*export_lines("A", range(200)), format_line(200, 2)]
    raw_dir = write_landing_files(tmp_path / "load_export_lines", old=initial_lines)
    preparation.preprocess_load_exports(
        spark, tmp_path, tmp_path / "prepared", in_time_order=True
    )
    write_landing_files(
        raw_dir,
        old=[*initial_lines, format_line(200.5, 13)],
        new=[";A", format_line(201, 4)],
    )
    assert ingest_and_get_total(200) == 7.5
    write_landing_files(raw_dir, new=[";A", format_line(201, 42)])
    assert ingest_and_get_total(201) == 42
    write_landing_files(raw_dir, old=initial_lines[:-5])
    with pytest.raises(DataError, match="old.csv, which has been rewritten"):
        ingest_and_get_total(200)
