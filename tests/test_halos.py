"""Tests for graph-partitioned training with halo nodes against the plan that replicates the full graph per task."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from loadweave.models.gcn.reduction import tree_sum
from loadweave.operators.graph_samples import NodeGraph, NodeSeries
from loadweave.operators.series import MeterSeries

N_NODES, N_HOURS = 300, 70
HOURS = np.arange(24, N_HOURS)

# A long chain, triangles with one pendant node each, and twenty isolated nodes.
LINKS = [(node, node + 1) for node in range(199)]
LINKS += [
    (start + a, start + b)
    for start in range(200, 280, 4)
    for a, b in [(0, 1), (1, 2), (0, 2), (2, 3)]
]


def make_node_series(spark, links, period_hours=4096):
    """Build a NodeSeries with random loads, shuffled node indices and a memory budget of 120 nodes per task."""
    session = spark.newSession()
    rng = np.random.default_rng(0)
    session.conf.set("spark.loadweave.taskBytes", 120 * 8 * (N_HOURS + 1024))
    session.conf.set("spark.loadweave.periodHours", period_hours)
    meter_ids, hours = np.divmod(np.arange(N_NODES * N_HOURS, dtype=np.int32), N_HOURS)
    loads_df = session.createDataFrame(
        pa.table(
            {"meter_id": meter_ids, "hour": hours, "load_kw": rng.random(len(hours))}
        )
    )
    array_cols = {
        "scaled": F.col("load_kw"),
        "label": F.transform("load_kw", lambda load: (load > 0.8).cast("int")),
    }
    series = MeterSeries.from_hours(loads_df, load_kw=0.0).with_columns(**array_cols)
    nodes = pa.table(
        {"meter_id": np.unique(meter_ids), "node_index": rng.permutation(N_NODES)}
    )
    edges = pa.table(list(np.array(links, np.int32).T), names=["src", "dst"])
    return NodeSeries.of(
        series,
        NodeGraph.of(session.createDataFrame(nodes), session.createDataFrame(edges)),
    )


def assert_same_totals(plan, full_graph_plan, networks, batch):
    for actual, expected in zip(
        plan.totals(networks, batch),
        full_graph_plan.totals(networks, batch),
        strict=True,
    ):
        assert not batch.step or np.abs(expected.gradient[:24]).max() > 1e-4
        np.testing.assert_allclose(actual.tally, expected.tally, rtol=1e-9)
        np.testing.assert_allclose(actual.gradient, expected.gradient, atol=1e-9)


def count_jobs(spark, job_group, action):
    spark.sparkContext.setJobGroup(job_group, job_group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))


def test_tree_sum_reduces_in_deterministic_order_in_one_job(spark):
    partials_rdd = spark.sparkContext.parallelize(
        [[[task], task] for task in range(10)], 10
    )
    sums = []
    assert (
        count_jobs(spark, "tree", lambda: sums.extend(tree_sum(partials_rdd, fan_in=3)))
        == 1
    )
    assert sums == [list(range(10)), 45]
