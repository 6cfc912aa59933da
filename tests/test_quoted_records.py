"""Tests for reading multiline quoted CSV records in small input splits, with csv.writer as the reference."""

import csv
from random import Random

import pytest

from loadweave.errors import DataError
from loadweave.sources import quoted_records, split_files, text_files

HEADER = ["number", "two\nlines", "text"]


@pytest.fixture(scope="module")
def small_blocks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1500)
    return session


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_row_numbers_are_preserved_across_partitions_and_files(
    small_blocks, tmp_path, ending
):
    rng, tokens = Random(0), ["a", " b ", ",", '"', "\n", "\n\n", "\r\n", "#"]
    rows = [
        [str(n), *("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(2))]
        for n in range(600)
    ]
    rows[300][2] = "a field that spans several blocks\n" * 150
    for name, file_rows in (("a", rows[:450]), ("b", []), ("c", rows[450:])):
        with (tmp_path / f"{name}.csv").open("w", newline="") as file:
            csv.writer(file, lineterminator=ending).writerows(
                [HEADER, *file_rows[:7], [], *file_rows[7:]]
            )
    lines_df = text_files.scan_lines(small_blocks, tmp_path / "a.csv")
    assert (
        lines_df.rdd.getNumPartitions() > 5
        and quoted_records.assemble_records(lines_df) is not None
    )
    actual = (
        split_files.read_numbered_rows(small_blocks, str(tmp_path), [*HEADER, "absent"])
        .orderBy("row_no")
        .collect()
    )
    assert actual == [
        (*(field or None for field in row), None, row_no)
        for row_no, row in enumerate(rows)
    ]


def test_quote_in_unquoted_field_does_not_start_multiline_record(
    small_blocks, tmp_path
):
    (tmp_path / "a.csv").write_text('size,text\n5" pipe,a\n6,"b\nc"\n7" pipe,d\n')
    actual = (
        split_files.read_numbered_rows(small_blocks, str(tmp_path), ["size", "text"])
        .orderBy("row_no")
        .collect()
    )
    assert actual == [('5" pipe', "a", 0), ("6", "b\nc", 1), ('7" pipe', "d", 2)]


def test_rejects_files_with_mismatched_headers(small_blocks, tmp_path):
    (tmp_path / "a.csv").write_text('x,y\n1,"a\nb"\n')
    (tmp_path / "b.csv").write_text("y,x\n1,2\n")
    with pytest.raises(DataError, match="different headers"):
        split_files.read_numbered_rows(small_blocks, str(tmp_path), ["x"])
