"""Tests for tiled correlation, connected components and message passing, with NumPy as the reference."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadweave.functions.matrices import to_lists, to_matrix
from loadweave.operators.calendar import Calendar
from loadweave.operators.components import components
from loadweave.operators.correlation import EDGES_SCHEMA, Correlations
from loadweave.operators.graph import Graph
from loadweave.operators.hashed_edges import likely_edges
from loadweave.operators.propagation import Propagator
from loadweave.operators.series import MeterSeries
from loadweave.plans import (
    graph_inputs,
    graph_inputs_sql,
    loads,
    similarity,
    topology,
    topology_sql,
)
from loadweave.sources.store import Store
from tests.awkward_tables import write_table
from tests.comparison import assert_same_rows, run_sql

N_METERS, N_HOURS = 900, 100


def build_correlations(spark, load_matrix):
    """Return a Correlations instance limited to 100 meters per block, and the reference correlation matrix."""
    session = spark.newSession()
    session.conf.set("spark.loadweave.taskBytes", 8 * 71 * 100)
    table = pa.table(
        {
            "meter_id": [f"{i:03d}" for i in range(N_METERS)],
            "load_kw": to_lists(load_matrix),
        }
    )
    df = session.createDataFrame(table).withColumn("period", F.lit(0))
    return Correlations(MeterSeries(df, Calendar(0, N_HOURS), N_METERS)), np.corrcoef(
        load_matrix[:, :70]
    )


@pytest.fixture(scope="module")
def families(spark):
    """Return correlations and the reference matrix for clusters of ten meters, plus one with a third of all meters."""
    rng = np.random.default_rng(0)
    cluster_ids = np.maximum(np.arange(N_METERS) // 10, N_METERS // 30)
    load_matrix = rng.normal(size=(N_METERS, N_HOURS))[cluster_ids] + 0.4 * rng.normal(
        size=(N_METERS, N_HOURS)
    )
    load_matrix = load_matrix * 10.0 ** rng.integers(-3, 4, (N_METERS, 1)) + 1000
    return build_correlations(spark, load_matrix)


def validate_edge_pairs(edges_df, expected_corr):
    rows = [(int(row.src), int(row.dst), row.r) for row in edges_df.collect()]
    np.testing.assert_allclose(
        [r for *_, r in rows],
        [expected_corr[src, dst] for src, dst, _ in rows],
        atol=1e-9,
    )
    pairs = {(src, dst) for src, dst, _ in rows}
    assert len(pairs) == len(rows)
    return pairs


def get_expected_edges(expected_corr):
    return set(zip(*np.nonzero(np.triu(expected_corr, 1) >= 0.85)))


def test_tiled_correlation_finds_every_edge_once(families):
    correlations, expected_corr = families
    assert validate_edge_pairs(
        correlations.edges(), expected_corr
    ) == get_expected_edges(expected_corr)


def test_tiles_between_distant_clusters_are_pruned_without_losing_edges(spark):
    rng = np.random.default_rng(1)
    noise_scale = rng.choice(
        [0.1, 0.2, 0.5, 3.0], (N_METERS, 1), p=[0.5, 0.45, 0.02, 0.03]
    )
    load_matrix = rng.normal(size=(12, N_HOURS))[rng.integers(12, size=N_METERS)]
    correlations, expected_corr = build_correlations(
        spark, load_matrix + noise_scale * rng.normal(size=load_matrix.shape)
    )
    assert correlations.blocks_for(0.85)[1] < 0.7 * 9 * 10 / 2
    assert validate_edge_pairs(
        correlations.edges(), expected_corr
    ) == get_expected_edges(expected_corr)


def test_hashed_edges_have_high_recall_and_no_false_positives(families):
    correlations, expected_corr = families
    actual = validate_edge_pairs(
        likely_edges(correlations, 0.85, seed=1, bucket_meters=30), expected_corr
    )
    assert actual <= get_expected_edges(expected_corr)
    assert len(actual) >= 0.95 * len(get_expected_edges(expected_corr))


def test_exact_and_estimated_quantiles(families):
    correlations, expected_corr = families
    values = expected_corr[np.triu_indices(N_METERS, 1)]
    probabilities = [0.25, 0.5, 0.85, 0.9]
    assert correlations.quantiles(probabilities) == pytest.approx(
        np.quantile(values, probabilities), abs=1e-9
    )
    estimates = correlations.estimated_quantiles(
        probabilities, seed=1, group_meters=300
    )
    assert [(values <= estimate).mean() for estimate in estimates] == pytest.approx(
        probabilities, abs=0.01
    )


@pytest.mark.parametrize("task_rows", [0, 1_000_000])
def test_connected_components_of_long_chains_and_star(spark, task_rows):
    session = spark.newSession()
    session.conf.set("spark.loadweave.taskRows", task_rows)
    chains_df = session.range(1200).select(
        F.col("id").alias("src"), (F.col("id") + 2).alias("dst")
    )
    star_df = session.range(2000, 3000).select("id", F.lit(2500))
    components_df = components(
        Graph.from_links(
            chains_df.union(star_df).union(session.range(5000, 5001).select("id", "id"))
        )
    )
    sizes = components_df.groupBy("component", "component_size").count().collect()
    assert sorted(sizes) == [
        (0, 601, 601),
        (1, 601, 601),
        (2000, 1000, 1000),
        (5000, 1, 1),
    ]
    assert components_df.filter("node < 2000 AND component != node % 2").isEmpty()


def test_hub_node_aggregates_messages_across_tiles(spark):
    session = spark.newSession()
    session.conf.set("spark.loadweave.taskBytes", 8 * 3 * 16)
    n_nodes = 100
    edges_df = session.range(1, n_nodes - 1).select(
        F.lit(0).cast("long").alias("src"), F.col("id").alias("dst")
    )
    propagator = Propagator(
        Graph(session.range(n_nodes).toDF("node"), edges_df).normalised(), n_nodes, 3
    )
    assert propagator.splits_receivers

    values = np.random.default_rng(0).normal(size=(n_nodes, 3))
    adjacency = np.eye(n_nodes)
    adjacency[0, :-1] = adjacency[:-1, 0] = 1
    inv_sqrt_degree = adjacency.sum(axis=1) ** -0.5
    vectors_df = session.createDataFrame(
        pa.table({"node": np.arange(n_nodes), "vector": to_lists(values)})
    )
    actual = to_matrix(
        propagator.apply(vectors_df.withColumn("part", F.lit(0)))
        .toArrow()
        .sort_by("node")["vector"]
    )
    np.testing.assert_allclose(
        actual,
        (adjacency * np.outer(inv_sqrt_degree, inv_sqrt_degree)) @ values,
        atol=1e-12,
    )


@pytest.mark.parametrize(
    "links",
    [[], [("a", "a")], [("b", "a")]],
    ids=["no node", "no edge", "equal degrees"],
)
@pytest.mark.parametrize(
    "name", ["graph_info", "degree_histogram", "largest_component_subgraph"]
)
def test_degenerate_graphs(spark, tmp_path, name, links):
    data_dir = write_table(tmp_path, "meter_links", links)
    assert_same_rows(
        getattr(topology, name)(spark, data_dir),
        run_sql(getattr(topology_sql, name.upper()), data_dir),
    )


def test_graph_refresh_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_df = similarity.graph_refresh_merge(spark, awkward_dir, tmp_path)
    assert {row.action for row in first_run_df.collect()} == {
        "inserted",
        "confirmed",
        "deleted",
        "untouched",
    }
    edges_df = Store(spark, tmp_path).read("edges", EDGES_SCHEMA)
    assert_same_rows(
        edges_df, first_run_df.filter("action != 'deleted'").drop("action")
    )
    second_run_df = similarity.graph_refresh_merge(spark, awkward_dir, tmp_path)
    assert {row.action for row in second_run_df.collect()} == {"confirmed", "untouched"}
    assert_same_rows(Store(spark, tmp_path).read("edges", EDGES_SCHEMA), edges_df)


def test_graph_samples_can_be_built_from_stored_windows(spark, awkward_dir, tmp_path):
    loads.sliding_windows(spark, awkward_dir, tmp_path)
    samples_df = graph_inputs.prepare_graph_samples(
        spark, awkward_dir, tmp_path, windows_dir=tmp_path
    )
    assert_same_rows(
        samples_df, run_sql(graph_inputs_sql.PREPARE_GRAPH_SAMPLES, awkward_dir)
    )
    assert Store(spark, tmp_path).read_json("reports/unmeasured_meters") == {
        "count": 1,
        "first": ["MT_GONE"],
    }


def test_graph_job_writes_node_list_and_statistics(spark, awkward_dir, tmp_path):
    nodes_df = similarity.build_similarity_graph(
        spark, awkward_dir, tmp_path, approximate=True
    ).orderBy("node_index")
    meter_ids = [row.meter_id for row in nodes_df.collect()]
    store = Store(spark, tmp_path)
    assert [
        row.value for row in spark.read.text(store.path("node_list")).collect()
    ] == meter_ids
    stats = dict(store.read("graph_info", "key string, value double").collect())
    n_edges = store.read("edges", EDGES_SCHEMA).count()
    assert (stats["n_nodes"], stats["n_edges"], stats["density"]) == (
        9,
        n_edges,
        round(n_edges / 36, 4),
    )
    constant_meters = store.read("reports/constant_meters", "meter_id string").collect()
    assert sorted(row.meter_id for row in constant_meters) == [
        "MT_IDLE",
        "MT_JOINS",
        "MT_STUCK",
    ]
