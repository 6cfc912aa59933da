"""Training inputs for the graph models: per-node time series and a static graph over the nodes."""

from dataclasses import dataclass
from functools import cached_property

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadweave.errors import DataError
from loadweave.functions.matrices import SparseMatrix
from loadweave.functions.numbers import reproducible_sum
from loadweave.operators.calendar import WINDOW_HOURS
from loadweave.operators.graph import (
    Graph,
    join_node_attributes,
    distinct_edges,
    ordered_endpoints,
)
from loadweave.operators.joins import Lookup
from loadweave.operators.propagation import Propagator
from loadweave.operators.series import MeterSeries
from loadweave.operators.staging import checkpoint_df
from loadweave.operators.strip_matrix import StripMatrix
from loadweave.operators.windows import build_hour_windows


def build_node_index_lookup(nodes: DataFrame) -> Lookup:
    """Build a lookup from meter id to ``node`` index from the stored ``nodes`` (``meter_id``, ``node_index``)."""
    return Lookup(
        nodes.select("meter_id", F.col("node_index").alias("node")),
        "meter_id",
        stored=True,
    )


def indexed_edges(links: DataFrame, node_lookup: Lookup) -> DataFrame:
    """Return the distinct edges between nodes in the lookup, with both meter ids and node indices."""
    if not node_lookup.is_small:
        return join_node_attributes(distinct_edges(links), node_lookup)
    # Join first so that links to other meters are dropped during the scan, before any shuffle.
    return join_node_attributes(
        links.filter(F.col("src") != F.col("dst")).select(*ordered_endpoints()),
        node_lookup,
    ).distinct()


@dataclass(frozen=True)
class NodeGraph(Graph):
    """A graph of known size with 0-based node indices. ``positions`` maps meter ids to those indices."""

    positions: Lookup
    n_edges: int

    @classmethod
    def of(cls, nodes: DataFrame, links: DataFrame) -> "NodeGraph":
        """Build the subgraph induced by the stored ``nodes`` (``meter_id``, ``node_index``)."""
        node_lookup = build_node_index_lookup(nodes)
        edges = checkpoint_df(
            indexed_edges(links, node_lookup)
            .select("src_node", "dst_node")
            .toDF("src", "dst")
        )
        return cls(node_lookup.table.select("node"), edges, node_lookup, edges.count())

    @property
    def n_nodes(self) -> int:
        """The number of nodes."""
        return self.positions.n_rows

    @cached_property
    def mixing(self) -> DataFrame:
        """The ``normalised`` adjacency matrix, built once per instance."""
        return self.normalised()

    @cached_property
    def copied_mixing(self) -> Broadcast:
        """The ``SparseMatrix`` fields of ``mixing``, broadcast once. Use only for graphs known to be small."""
        entries = self.mixing.toArrow()
        matrix = SparseMatrix.of(
            *(entries[name].to_numpy() for name in ("dst", "src", "weight")),
            (self.n_nodes,) * 2,
        )
        # Broadcast a plain tuple, because this package's classes are unavailable when the value is unpickled.
        return self.edges.sparkSession.sparkContext.broadcast(tuple(matrix))

    @cached_property
    def copied_strips(self) -> Broadcast:
        """Like ``copied_mixing``, but broadcasts the fields of a ``StripMatrix``."""
        entries = self.mixing.toArrow()
        matrix = StripMatrix.of(
            *(entries[name].to_numpy() for name in ("dst", "src", "weight")),
            self.n_nodes,
        )
        return self.edges.sparkSession.sparkContext.broadcast(tuple(matrix))

    def require_edges(self) -> None:
        """Raise ``DataError`` if the graph has no nodes or no edges."""
        if not self.n_nodes:
            raise DataError(
                "the graph has no nodes: no listed meter has readings, or there are no train hours"
            )
        if not self.n_edges:
            raise DataError(f"no stored link joins two of the {self.n_nodes} nodes")

    def described_nodes(self) -> Lookup:
        """Return a lookup of ``node_index`` and ``degree`` by ``meter_id``."""
        node_attributes = self.positions.table.join(
            self.degrees(), "node"
        ).withColumnRenamed("node", "node_index")
        return Lookup(node_attributes, "meter_id")


@dataclass(frozen=True)
class NodeSeries:
    """The meter ``series`` for exactly the nodes of ``graph``, each with its ``node`` index."""

    series: MeterSeries
    graph: NodeGraph

    @classmethod
    def of(cls, series: MeterSeries, graph: NodeGraph) -> "NodeSeries":
        """Filter the series to the graph's nodes. Every node must have a series."""
        return cls(
            MeterSeries(
                graph.positions.attach(series.frame), series.calendar, graph.n_nodes
            ),
            graph,
        )

    @property
    def n_nodes(self) -> int:
        """The number of nodes."""
        return self.graph.n_nodes

    def propagated(self, n_hops: int) -> MeterSeries:
        """Return the scaled loads after each propagation step, as array columns ``hop_1``, ``hop_2`` and so on."""
        calendar = self.series.calendar
        propagator = Propagator.for_series(self.graph.mixing, self.n_nodes, calendar)
        vectors = self.series.frame.select("period", "node", "scaled").toDF(
            "part", "node", "vector"
        )
        hops = self.series.frame.select("period", "node", "meter_id")
        for hop in range(1, n_hops + 1):
            vectors = checkpoint_df(propagator.apply(vectors, calendar.periods))
            hops = hops.join(
                vectors.toDF("period", "node", f"hop_{hop}").hint("merge"),
                ["period", "node"],
            )
        return self.series.with_frame(hops)

    def pooled_windows(self, n_hops: int) -> DataFrame:
        """Return the ``pooled`` window of mean node loads after ``n_hops`` propagation steps, per target ``hour_index``.

        The adjacency matrix is symmetric, so this equals a weighted mean of the original loads, with weights
        obtained by propagating one scalar per node. This avoids shuffling full series along the edges.
        """
        propagator = Propagator(self.graph.mixing, self.n_nodes, 1)
        weight_vectors = self.graph.nodes.select(
            F.lit(0).alias("part"), "node", F.array(F.lit(1.0)).alias("vector")
        )
        for _ in range(n_hops):
            weight_vectors = propagator.apply(weight_vectors)
        weights = checkpoint_df(
            weight_vectors.select("node", F.col("vector")[0].alias("weight"))
        )
        loads = self.series.joined_with(weights, "node").rows("scaled", keep=["weight"])
        hour = F.col("hour_index")
        means = loads.groupBy(hour).agg(
            (reproducible_sum(loads.scaled * loads.weight) / self.n_nodes).alias("mean")
        )
        return build_hour_windows(means, "mean", "pooled").filter(
            hour < self.series.calendar.n_hours
        )


def find_incomplete_samples(samples: DataFrame, n_nodes: int) -> DataFrame:
    """Return the target hours with a wrong node count, an incomplete window, or missing or inconsistent labels."""
    has_full_window = F.size("x") == WINDOW_HOURS
    is_complete = (
        (F.count("*") == n_nodes)
        & (F.count_if(has_full_window) == n_nodes)
        & (F.count("label") == n_nodes)
    )
    checks = samples.groupBy("target_ts").agg(
        (is_complete & (F.min("label") == F.max("label"))).alias("sound")
    )
    return checks.filter(~F.col("sound")).drop("sound")
