"""Score many independent directed graphs with a single GCN.

A node aggregates over its in-neighbours, and its degree is its in-degree plus one. Each task processes
a whole graph for one time range. Graphs too large for a single task get their own execution plan.
"""

from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from loadweave.functions.matrices import SparseMatrix, to_matrix
from loadweave.limits import limit
from loadweave.models.gcn.network import Network
from loadweave.models.gcn.sample_parallel import pooled_logits
from loadweave.models.gcn.samples import execution_plan
from loadweave.operators.calendar import WINDOW_HOURS
from loadweave.operators.graph import join_node_attributes
from loadweave.operators.graph_samples import NodeGraph, NodeSeries
from loadweave.operators.joins import Lookup
from loadweave.operators.parallel import repartition_by_keys
from loadweave.operators.series import MeterSeries
from loadweave.operators.windows import build_window_chunks

_LOGITS_SCHEMA = (
    "matrix_id bigint, hour_index int, logit_normal double, logit_congestion double"
)


class DirectedGraph(NodeGraph):
    """A graph that passes messages from ``src`` to ``dst`` only. Supports scoring but not training."""

    @cached_property
    def mixing(self) -> DataFrame:
        """The normalized adjacency: all edges plus self-loops, weighted by ``1 / sqrt(src_degree * dst_degree)``."""
        edges_with_loops = self.edges.union(self.nodes.select("node", "node"))
        degrees = Lookup(
            edges_with_loops.groupBy("dst").count().toDF("node", "degree"), "node"
        )
        weight = 1 / F.sqrt(F.col("src_degree") * F.col("dst_degree"))
        return join_node_attributes(edges_with_loops, degrees).select(
            "src", "dst", weight.alias("weight")
        )


def _score_time_range(network: Network, first_hour: int, nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("node").combine_chunks()
    node_indices = np.arange(len(nodes))
    src = np.concatenate([pc.list_flatten(nodes["senders"]).to_numpy(), node_indices])
    dst = np.concatenate(
        [pc.list_parent_indices(nodes["senders"]).to_numpy(), node_indices]
    )
    degree = np.bincount(dst)
    adjacency = SparseMatrix.of(
        dst, src, (degree[src] * degree[dst]) ** -0.5, (len(node_indices),) * 2
    )
    windows = sliding_window_view(
        to_matrix(nodes["piece"])[:, :-1], WINDOW_HOURS, axis=1
    )
    hours = (
        np.arange(windows.shape[1], dtype=np.int32) + nodes["first_target"][0].as_py()
    )
    logits = pooled_logits(network, adjacency, windows[:, hours >= first_hour])
    columns = [
        pa.repeat(nodes["matrix_id"][0], len(logits)),
        hours[hours >= first_hour],
        *logits.T,
    ]
    return pa.table(
        columns, ["matrix_id", "hour_index", "logit_normal", "logit_congestion"]
    )


def score_graphs(
    sizes: DataFrame,
    nodes: DataFrame,
    edges: DataFrame,
    scaled: MeterSeries,
    network: Network,
    first_hour: int,
) -> DataFrame:
    """Compute the logits of each ``matrix_id`` for every target hour from index ``first_hour`` onward.

    ``sizes`` holds each graph's ``n_nodes`` and ``n_edges``, and ``nodes`` maps each ``node`` to its ``meter_id``.
    """
    spark = sizes.sparkSession
    hours = np.arange(max(first_hour, WINDOW_HOURS), scaled.calendar.n_hours)
    max_nodes = min(limit(spark, "replicatedNodes"), limit(spark, "taskNodes"))
    fits_in_task = (F.col("n_nodes") <= max_nodes) & (
        F.col("n_edges") <= limit(spark, "taskRows")
    )

    def score_large_graph(graph: Row) -> DataFrame:
        graph_nodes, graph_edges = (
            df.filter(F.col("matrix_id") == graph.matrix_id) for df in (nodes, edges)
        )
        node_lookup = Lookup(
            graph_nodes.select("meter_id", "node"), "meter_id", stored=True
        )
        directed_graph = DirectedGraph(
            graph_nodes.select("node"),
            graph_edges.select("src", "dst"),
            node_lookup,
            graph.n_edges,
        )
        logits = execution_plan(NodeSeries.of(scaled, directed_graph), hours).logits(
            [network], hours
        )
        return logits.select(
            F.lit(graph.matrix_id), "hour_index", "logit_normal", "logit_congestion"
        )

    small_graphs = Lookup(
        sizes.filter(fits_in_task).select("matrix_id"), "matrix_id", stored=True
    )
    edges_by_dst = small_graphs.attach(edges).groupBy(
        "matrix_id", F.col("dst").alias("node")
    )
    in_neighbours = edges_by_dst.agg(F.collect_list("src").alias("senders"))
    chunks = build_window_chunks(
        scaled, F.col("scaled").cast("array<float>"), ["meter_id"]
    )
    chunks_in_range = chunks.filter(
        F.col("first_target") + F.size("piece") - WINDOW_HOURS > first_hour
    )
    node_chunks = (
        small_graphs.attach(nodes)
        .join(in_neighbours, ["matrix_id", "node"], "left")
        .join(chunks_in_range.hint("merge"), "meter_id")
    )
    grouped = repartition_by_keys(node_chunks, "matrix_id", "first_target").groupBy(
        "matrix_id", "first_target"
    )
    small_graph_logits = grouped.applyInArrow(
        lambda table: _score_time_range(network, first_hour, table), _LOGITS_SCHEMA
    )
    return reduce(
        DataFrame.union,
        map(score_large_graph, sizes.filter(~fits_in_task).collect()),
        small_graph_logits,
    )
