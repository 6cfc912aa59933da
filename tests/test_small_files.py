"""Tests that directories of many small files are partitioned by total size rather than file count."""

from loadweave.limits import parallelism
from loadweave.sources import files, text_files


def test_small_files_share_partitions_and_preserve_line_numbers(spark, tmp_path):
    for i in range(60):
        (tmp_path / f"{i}.txt").write_text("0\n1\n2\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2**20)
    files_df = files.list_files(session, [str(tmp_path)])
    lines_df = text_files.read_lines(session, tmp_path)
    assert max(df.rdd.getNumPartitions() for df in (files_df, lines_df)) <= parallelism(
        spark
    )
    assert files_df.count() == 60
    assert sorted(lines_df.groupBy("line_no", "line").count().collect()) == [
        (0, "0", 60),
        (1, "1", 60),
        (2, "2", 60),
    ]
