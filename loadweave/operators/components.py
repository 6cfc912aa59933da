"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020).

In each pass, every node picks the node with the lowest hash among itself and its neighbours as its
leader, and edge endpoints are replaced by their leaders. The graph shrinks by a constant factor per
pass regardless of topology, so even long chains need only a logarithmic number of passes. Once the
edge count is small enough, the remaining graph is solved in a single task.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadweave.limits import limit
from loadweave.operators.graph import Graph, join_node_attributes, distinct_edges
from loadweave.operators.joins import Lookup
from loadweave.operators.staging import checkpoint_df


def _choose_leaders(edges: DataFrame, pass_no: int) -> DataFrame:
    """Return the ``leader`` of each non-isolated ``node`` for this pass."""

    def build_candidate(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(pass_no), endpoint).alias("priority"),
            F.col(endpoint).alias("id"),
        )

    min_candidate = F.least(build_candidate("src"), build_candidate("dst")).alias(
        "offer"
    )
    candidates = edges.select(
        F.explode(F.array("src", "dst")).alias("node"), min_candidate
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("leader"))


def _contract(edges: DataFrame, pass_no: int) -> tuple[Lookup, DataFrame]:
    """Run one contraction pass and return the node-to-leader lookup and the edges between leaders."""
    leaders = Lookup(_choose_leaders(edges, pass_no), "node")
    leader_edges = (
        join_node_attributes(edges, leaders)
        .select("src_leader", "dst_leader")
        .toDF("src", "dst")
    )
    return leaders, checkpoint_df(distinct_edges(leader_edges))


def compute_leader_paths(graph: Graph, n_passes: int) -> DataFrame:
    """Return each node in ``graph.nodes`` with its ``lineage``, the path from its last-pass leader down to itself.

    Sorting by ``lineage`` co-locates neighbours, both in long chains and in small components.
    """
    edges = graph.edges
    paths = graph.nodes.select("node", F.array("node").alias("lineage"))
    for pass_no in range(n_passes):
        if edges.isEmpty():
            break
        leaders, edges = _contract(edges, pass_no)
        with_leader = leaders.attach(
            paths.withColumn("head", F.col("lineage")[0]), {"head": ""}, how="left"
        )
        extended_path = F.array_prepend("lineage", F.coalesce("leader", "head"))
        paths = checkpoint_df(
            with_leader.select("node", extended_path.alias("lineage"))
        )
    return paths


def union_edges(leader: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return each node's leader after adding the edges, using hooking and pointer jumping. Node indices are 0-based."""
    leader = leader.copy()
    while (leader[src] != leader[dst]).any():
        np.minimum.at(
            leader,
            np.maximum(leader[src], leader[dst]),
            np.minimum(leader[src], leader[dst]),
        )
        while (leader[leader] != leader).any():
            leader = leader[leader]
    return leader


def _finish_contraction(edges: pa.Table) -> pa.Table:
    """Map each ``node`` of a small graph to its component's ``leader``, in memory."""
    endpoints = (
        pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    leader = union_edges(
        np.arange(len(endpoints.dictionary)),
        *endpoints.indices.to_numpy().reshape(2, -1)
    )
    return pa.table(
        {"node": endpoints.dictionary, "leader": endpoints.dictionary.take(leader)}
    )


def _final_leaders(edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` to the ``leader`` of its connected component."""
    leaders_by_pass = []
    for pass_no in count():
        leaders, edges = _contract(edges, pass_no)
        leaders_by_pass.append(leaders)
        if edges.count() <= limit(edges.sparkSession, "taskRows"):
            break
    leaders = edges.groupBy().applyInArrow(
        _finish_contraction, leaders_by_pass[0].table.schema.toNullable()
    )
    for pass_leaders in reversed(leaders_by_pass):
        joined = Lookup(leaders, "node").attach(
            pass_leaders.table, {"leader": "next_"}, how="left"
        )
        leaders = joined.select(
            "node", F.coalesce("next_leader", "leader").alias("leader")
        )
    return leaders


def components(graph: Graph) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest reachable node id) and ``component_size``."""
    all_nodes = _final_leaders(graph.edges).unionByName(
        graph.nodes, allowMissingColumns=True
    )
    members = checkpoint_df(
        all_nodes.groupBy("node").agg(
            F.coalesce(F.max("leader"), "node").alias("leader")
        )
    )
    stats = members.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return Lookup(stats, "leader").attach(members).drop("leader")


def component_report(members: DataFrame) -> dict:
    """Return the number of components and the size of the largest one."""
    n_components = F.count_if(F.col("node") == F.col("component")).alias("n_components")
    return (
        members.agg(n_components, F.max("component_size").alias("largest_size"))
        .first()
        .asDict()
    )


def largest_component(members: DataFrame) -> DataFrame:
    """Return the members of the largest component, breaking ties by smallest component id."""
    roots = members.filter(F.col("node") == F.col("component"))
    largest = roots.orderBy(F.desc("component_size"), "component").first()
    return members.filter(F.col("component") == F.lit(largest and largest.component))
