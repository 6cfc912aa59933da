"""Tests for the operators that spread skewed keys and large sorts across multiple tasks."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loadweave.operators.calendar import Calendar
from loadweave.operators.joins import Lookup
from loadweave.operators.ordering import SortedGroups, exact_quantiles, number_rows
from loadweave.operators.staging import checkpoint_df, staged
from loadweave.plans import evaluation, loads, similarity, topology
from tests.comparison import assert_same_rows


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_skewed_df(session):
    """Return a DataFrame whose key is 0 in a third of the rows and null in another third."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return session.range(900).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_is_salted_and_matches_plain_join(cramped, how):
    lookup_df = cramped.range(500).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )
    joined_df = Lookup(lookup_df, "key").attach(make_skewed_df(cramped), how=how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, make_skewed_df(cramped).join(lookup_df, "key", how))
    hot_key_partitions_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .filter("key = 0")
        .select("task")
        .distinct()
    )
    assert hot_key_partitions_df.count() == 4


def test_small_lookup_is_broadcast(spark):
    assert "BroadcastHashJoin" in get_physical_plan(
        Lookup(spark.range(5).toDF("key"), "key").attach(make_skewed_df(spark))
    )


def test_calendar_is_broadcast_only_when_small(spark):
    for n_hours, strategy in (
        (1000, "BroadcastHashJoin"),
        (10_000_000, "SortMergeJoin"),
    ):
        calendar = Calendar(0, n_hours)
        assert strategy in get_physical_plan(
            calendar.join(calendar.hours(spark), calendar.hours(spark))
        )


def test_row_numbers_are_consecutive_across_partitions(cramped):
    numbered_df, n_rows = number_rows(cramped.range(1000), [F.desc("id")], "position")
    assert (n_rows, numbered_df.rdd.getNumPartitions()) == (1000, 4)
    assert numbered_df.filter("position != 999 - id").isEmpty()
    assert number_rows(cramped.range(0), ["id"], "position").n_rows == 0


def test_sorted_groups_match_window_functions(cramped):
    df = cramped.range(600).withColumn(
        "key", F.when(F.col("id") % 5 > 0, -1).otherwise(F.col("id") % 7)
    )
    actual_df = SortedGroups.of(df, ["key"], F.desc("id")).running(
        {"sum": F.col("id")}, following=["id"]
    )
    desc_window = Window.partitionBy("key").orderBy(F.desc("id"))
    expected_df = df.select(
        "id",
        F.sum("id").over(desc_window).alias("sum"),
        F.sum("id").over(Window.partitionBy("key")).alias("sum_total"),
        F.lead("id").over(desc_window).alias("next_id"),
    )
    assert_same_rows(actual_df.select(expected_df.columns), expected_df)


def test_exact_quantiles_respect_weights(cramped):
    values = np.random.default_rng(0).normal(size=50)
    counts = np.arange(50) % 4 + 1
    df = cramped.createDataFrame(
        zip(values.tolist(), counts.tolist()), "value double, n bigint"
    )
    probabilities = [0.0, 0.25, 0.95, 1.0]
    assert exact_quantiles(df, probabilities) == pytest.approx(
        np.quantile(values.repeat(counts), probabilities)
    )
    assert exact_quantiles(df.limit(0), probabilities) == [None] * 4


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in path for path in staged(spark.range(3)).inputFiles())
    assert checkpoint_df(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize(
    "job",
    [
        loads.lag_features,
        similarity.similarity_edges,
        evaluation.roc_curve,
        topology.normalized_adjacency,
    ],
)
def test_plans_have_no_cross_join_and_no_single_partition(cramped, awkward_dir, job):
    plan = get_physical_plan(job(cramped, awkward_dir))
    assert not any(
        operator in plan
        for operator in (
            "Cartesian",
            "NestedLoop",
            "SinglePartition",
            "BatchEvalPython",
        )
    )
