"""Topology jobs on the stored service-area graph: degrees, connected components and edge weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadweave.operators import components, graph
from loadweave.operators.graph import Graph
from loadweave.operators.joins import Lookup
from loadweave.operators.staging import checkpoint_df
from loadweave.sources.store import Store
from loadweave.sources.tables import read_table


def _read_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph.from_links(read_table(spark, data_dir, "meter_links"))


def graph_info(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and persist graph statistics: size, density, isolated node count and degree summary."""
    summary_df = checkpoint_df(
        graph.degree_summary(_read_graph(spark, data_dir).degrees())
    )
    Store(spark, output_dir).write_figures("graph_info", summary_df.first().asDict())
    return summary_df


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each meter's distinct neighbours and flag isolated meters."""
    degrees_df = (
        _read_graph(spark, data_dir).degrees().withColumnRenamed("node", "meter_id")
    )
    return degrees_df.withColumn("isolated", F.col("degree") == 0)


def degree_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 30
) -> DataFrame:
    """Return a histogram of node degrees with equal-width bins."""
    return graph.degree_bins(_read_graph(spark, data_dir).degrees(), bins)


def connected_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group the meters into connected components, each identified by its smallest meter id."""
    members_df = components.components(_read_graph(spark, data_dir))
    Store(spark, output_dir).report(
        "components", components.component_report(members_df)
    )
    return members_df.withColumnRenamed("node", "meter_id")


def largest_component_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the edges of the largest connected component, with the degrees of their endpoints."""
    meter_graph = _read_graph(spark, data_dir)
    members_df = components.largest_component(components.components(meter_graph)).drop(
        "component"
    )
    edges_df = graph.join_node_attributes(
        meter_graph.edges,
        Lookup(members_df.join(meter_graph.degrees(), "node"), "node"),
    )
    return edges_df.select(
        "src",
        "dst",
        "src_degree",
        "dst_degree",
        F.col("src_component_size").alias("component_size"),
    )


def normalized_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symmetrically normalised edge weights, including self-loops, used for graph convolution."""
    return _read_graph(spark, data_dir).normalised()
