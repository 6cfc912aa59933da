"""Undirected graphs over meters: link deduplication, degrees and summary statistics."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadweave.functions.numbers import safe_divide
from loadweave.operators.joins import Lookup
from loadweave.operators.staging import checkpoint_df


def ordered_endpoints() -> list[Column]:
    """Return a link's endpoints ordered as ``src`` <= ``dst``. If one is null, both take the non-null value."""
    return [F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")]


def distinct_edges(links: DataFrame) -> DataFrame:
    """Deduplicate links into edges with ``src`` < ``dst``, dropping self-loops and links with a null endpoint."""
    return (
        links.filter(F.col("src") != F.col("dst"))
        .select(*ordered_endpoints())
        .distinct()
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving its other columns."""
    reversed_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(
        F.inline(F.array(F.struct("src", "dst"), reversed_edge)),
        *edges.drop("src", "dst").columns,
    )


def join_node_attributes(
    edges: DataFrame, node_attributes: Lookup, how: str = "inner"
) -> DataFrame:
    """Join node attributes onto both endpoints, as ``src_<name>`` and ``dst_<name>``."""
    return node_attributes.attach(edges, {"src": "src_", "dst": "dst_"}, how=how)


@dataclass(frozen=True)
class Graph:
    """An undirected graph of distinct ``edges`` (``src``, ``dst``). ``nodes`` lists at least every isolated ``node``."""

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def from_links(cls, links: DataFrame) -> "Graph":
        """Build a graph with a node for every linked id. Duplicates, self-loops and null endpoints add no edges."""
        pairs = checkpoint_df(links.select(*ordered_endpoints()).dropna().distinct())
        is_edge = F.col("src") != F.col("dst")
        return cls(
            pairs.filter(~is_edge).select(F.col("src").alias("node")),
            pairs.filter(is_edge),
        )

    def _totals_per_node(self, edge_value: Column, name: str) -> DataFrame:
        endpoints = self.edges.select(
            F.explode(F.array("src", "dst")).alias("node"), edge_value.alias(name)
        )
        return (
            endpoints.unionByName(self.nodes.withColumn(name, F.lit(0)))
            .groupBy("node")
            .agg(F.sum(name).alias(name))
        )

    def degrees(self) -> DataFrame:
        """Return the ``degree`` of each ``node``. Map-side aggregation counts a hub's edges before the shuffle."""
        return self._totals_per_node(F.lit(1), "degree")

    def strengths(self, weight: Column) -> DataFrame:
        """Return the ``strength`` of each ``node``: the sum of its edge weights plus 1 for a self-loop."""
        return self._totals_per_node(weight, "strength").withColumn(
            "strength", F.col("strength") + 1.0
        )

    def normalised(self, weight: Column | None = None) -> DataFrame:
        """Return the normalised adjacency matrix for graph convolution as ``src``, ``dst`` and ``weight`` rows.

        The matrix has both directions of each edge and a self-loop per node. Each weight (1 by default)
        is divided by the square root of the product of its endpoints' strengths (Kipf and Welling, 2017).
        """
        weight = F.lit(1.0) if weight is None else weight
        strengths = Lookup(self.strengths(weight), "node")
        normalised_weight = weight / F.sqrt(
            F.col("src_strength") * F.col("dst_strength")
        )
        weighted_edges = join_node_attributes(self.edges, strengths).select(
            "src", "dst", normalised_weight.alias("weight")
        )
        self_loops = strengths.table.select("node", "node", 1 / F.col("strength"))
        return symmetrize_edges(weighted_edges).union(self_loops)


def degree_summary(degrees: DataFrame) -> DataFrame:
    """Return one row with the graph's node and edge counts, density, isolated node count and degree statistics."""
    n_nodes = F.count("*")
    degree_sum = F.coalesce(F.sum("degree"), F.lit(0))
    return degrees.agg(
        n_nodes.alias("n_nodes"),
        F.shiftright(degree_sum, 1).alias("n_edges"),
        safe_divide(degree_sum, n_nodes * (n_nodes - 1.0)).alias("density"),
        F.count_if(F.col("degree") == 0).alias("n_isolated"),
        F.min("degree").alias("min_degree"),
        F.avg("degree").alias("mean_degree"),
        F.max("degree").alias("max_degree"),
    )


def degree_bins(degrees: DataFrame, n_bins: int) -> DataFrame:
    """Return an equal-width histogram from the minimum to the maximum degree, including empty bins."""
    counts = checkpoint_df(degrees.groupBy("degree").agg(F.count("*").alias("n_nodes")))
    min_degree, max_degree = counts.agg(F.min("degree"), F.max("degree")).first()
    # If all degrees are equal, the range is padded by 0.5. Doubling the degrees keeps this in integer arithmetic.
    margin = int(min_degree == max_degree)
    start = 2 * (min_degree or 0) - margin
    end = 2 * (max_degree or 0) + margin
    degree_bin = F.least(
        F.expr(f"{n_bins} * (2 * degree - ({start})) div {end - start}"),
        F.lit(n_bins - 1),
    )
    binned_counts = counts.select(degree_bin.alias("bin"), "n_nodes")
    zero_counts = degrees.sparkSession.range(
        0, 0 if min_degree is None else n_bins, 1, 1
    ).select("id", F.lit(0))
    bins = (
        binned_counts.union(zero_counts)
        .groupBy("bin")
        .agg(F.sum("n_nodes").alias("n_nodes"))
    )

    def bin_boundary(bin_index: Column) -> Column:
        return start / 2 + bin_index * ((end - start) / 2) / n_bins

    return bins.select(
        bins.bin.cast("int"),
        bin_boundary(bins.bin).alias("bin_start"),
        bin_boundary(bins.bin + 1).alias("bin_end"),
        "n_nodes",
    )
