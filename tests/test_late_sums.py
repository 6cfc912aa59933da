"""Tests for reading hourly sums updated by late-arriving rows."""

from pyspark.sql import functions as F

from loadweave.operators.hourly import merge_sums
from loadweave.sources.hour_tables import open_sums_table
from loadweave.sources.store import Store
from tests.comparison import assert_same_rows


def sums(spark, ids, day=0):
    meter_id = F.when(F.col("id") > 0, F.md5(F.col("id").cast("string"))).alias(
        "meter_id"
    )
    hour = (F.col("id") % 24 + 24 * day).cast("int").alias("hour")
    kw = F.col("id").cast("double")
    kw_cols = [kw.alias(name) for name in ("kw_sum", "kw_min", "kw_max")]
    n_readings = F.lit(1).cast("long").alias("n_readings")
    return spark.range(ids.start, ids.stop, ids.step).select(
        meter_id, hour, *kw_cols, n_readings
    )


def test_small_late_update_does_not_shuffle_entire_day(spark, cramped, tmp_path):
    on_time_df = sums(spark, range(5000)).union(sums(spark, range(50), day=1))
    first_late_df = sums(spark, range(0, 6000, 1000)).union(
        sums(spark, range(25, 75), day=1)
    )
    second_late_df = sums(spark, range(4000, 7000, 1000))
    table = open_sums_table(Store(spark, tmp_path), "sums")
    shuffled_counts = []
    for change_id, batch_df in enumerate([on_time_df, first_late_df, second_late_df]):
        table.merge(change_id, batch_df)

    def count_and_merge(df):
        shuffled_counts.append(df.count())
        return merge_sums(df)

    table.combine = count_and_merge
    expected = merge_sums(
        on_time_df.union(first_late_df).union(second_late_df)
    ).toArrow()
    assert_same_rows(table.read(), expected)
    # Day 0 shuffles nine late rows and the five rows they update; day 1 shuffles both of its equal-sized layers.
    assert shuffled_counts == [9 + 5 + 100]
    assert_same_rows(open_sums_table(Store(cramped, tmp_path), "sums").read(), expected)
