"""Jobs that build graph model inputs from the readings, the node list and the stored graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadweave.errors import DataError
from loadweave.operators.graph import symmetrize_edges
from loadweave.operators.graph_samples import (
    NodeGraph,
    NodeSeries,
    indexed_edges,
    build_node_index_lookup,
    find_incomplete_samples,
)
from loadweave.operators.hourly import has_meter_and_time
from loadweave.operators.joins import Lookup
from loadweave.operators.labels import NetworkHours
from loadweave.operators.parallel import run_concurrently
from loadweave.operators.scaling import with_scaled_loads
from loadweave.operators.series import MeterSeries
from loadweave.operators.staging import checkpoint_df
from loadweave.operators.windows import build_scaled_windows
from loadweave.plans.loads import WINDOWS_SCHEMA, load_series
from loadweave.sources import node_list
from loadweave.sources.store import Store
from loadweave.sources.tables import read_readings, read_table

N_HOPS = 3


def _read_listed_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    return node_list.parse_node_list(read_table(spark, data_dir, "node_list_lines"))


def _read_measured_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_readings(spark, data_dir)
        .filter(has_meter_and_time())
        .select("meter_id")
        .distinct()
    )


def read_node_graph(meters: DataFrame, data_dir: str) -> NodeGraph:
    """Read the subgraph induced by the ``meters`` on the node list, with nodes indexed in list order."""
    spark = meters.sparkSession
    nodes = node_list.assign_node_indices(
        _read_listed_meters(spark, data_dir), meters.select("meter_id")
    )
    return NodeGraph.of(nodes, read_table(spark, data_dir, "meter_links"))


def build_node_series(series: MeterSeries, data_dir: str) -> NodeSeries:
    """Return the scaled series of the listed meters that have readings, mapped onto the stored graph."""
    scaled = with_scaled_loads(series)
    return NodeSeries.of(scaled, read_node_graph(scaled.meters(), data_dir))


def build_nodes_and_labels(
    series: MeterSeries, data_dir: str
) -> tuple[NodeSeries, NetworkHours]:
    """Return the result of ``build_node_series`` and the hourly labels, which use all meters, listed or not."""
    tasks = [
        lambda: build_node_series(series, data_dir),
        lambda: NetworkHours.from_series(series),
    ]
    return tuple(run_concurrently(series.frame.sparkSession, tasks))


def node_list_positions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each listed meter to its index in the node list, in the data and in the graph."""
    positions = node_list.positions(
        _read_listed_meters(spark, data_dir), _read_measured_meters(spark, data_dir)
    )
    unmeasured_df = positions.filter(F.col("column_index").isNull())
    Store(spark, output_dir).report(
        "unmeasured_meters",
        node_list.build_unmeasured_report(unmeasured_df, "list_index"),
    )
    return positions


def directed_edge_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the stored graph to the model's edge index: pairs of node indices, in both directions."""
    nodes = node_list.assign_node_indices(
        _read_listed_meters(spark, data_dir), _read_measured_meters(spark, data_dir)
    )
    edges = indexed_edges(
        read_table(spark, data_dir, "meter_links"), build_node_index_lookup(nodes)
    )
    endpoints = [
        F.struct(F.col(side).alias("id"), F.col(f"{side}_node").alias("node")).alias(
            side
        )
        for side in ("src", "dst")
    ]
    directed_edges = symmetrize_edges(edges.select(*endpoints))
    return directed_edges.select("src.node", "dst.node", "src.id", "dst.id").toDF(
        "src_index", "dst_index", "src", "dst"
    )


def _validate_and_write_graph(meters: DataFrame, data_dir: str, store: Store) -> Lookup:
    """Report listed meters missing from ``meters``, write the edges and return a lookup of node attributes."""
    unmeasured_df = _read_listed_meters(store.spark, data_dir).join(
        meters, "meter_id", "anti"
    )
    store.report(
        "unmeasured_meters", node_list.build_unmeasured_report(unmeasured_df, "line_no")
    )
    graph = read_node_graph(meters, data_dir)
    graph.require_edges()
    store.write("edges", symmetrize_edges(graph.edges).toDF("src_index", "dst_index"))
    return graph.described_nodes()


def prepare_graph_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    windows_dir: str | None = None,
) -> DataFrame:
    """Write and validate graph samples: one window per node and target hour, plus a shared edge table.

    If ``windows_dir`` is given, the windows that ``sliding_windows`` wrote there are reused.
    Otherwise they are computed from the readings.
    """
    store = Store(spark, output_dir)
    if windows_dir:
        windows = Store(spark, windows_dir).read("windows", WINDOWS_SCHEMA)
        node_lookup = _validate_and_write_graph(
            checkpoint_df(windows.select("meter_id").distinct()), data_dir, store
        )
        node_windows = node_lookup.attach(windows)
    else:
        series = load_series(spark, data_dir)
        tasks = [
            lambda: _validate_and_write_graph(series.meters(), data_dir, store),
            lambda: NetworkHours.from_series(series),
        ]
        node_lookup, network_hours = run_concurrently(spark, tasks)
        node_series = with_scaled_loads(
            series.with_frame(node_lookup.attach(series.frame))
        )
        node_windows = network_hours.attach(
            build_scaled_windows(node_series, node_lookup.table.columns),
            "label",
            "split",
        )
    output_df = node_windows.select(
        "target_ts", "node_index", "meter_id", "x", "degree", "label", "split"
    )
    samples = store.write("samples", output_df, partition_by=["split"])
    if incomplete_sample := find_incomplete_samples(
        samples, node_lookup.n_rows
    ).first():
        raise DataError(
            f"the sample for {incomplete_sample.target_ts} lacks a node, a value or its label"
        )
    return samples


def propagate_loads(
    spark: SparkSession, data_dir: str, *, hops: int = N_HOPS
) -> DataFrame:
    """Smooth each hour's scaled loads over the graph and return the values after each hop."""
    propagated = build_node_series(load_series(spark, data_dir), data_dir).propagated(
        hops
    )
    return propagated.rows(*(f"hop_{hop}" for hop in range(1, hops + 1))).drop(
        "hour_index"
    )


def graph_readout(
    spark: SparkSession, data_dir: str, *, hops: int = N_HOPS
) -> DataFrame:
    """Pool each propagated sample into one 24-value feature vector for the whole network."""
    series = load_series(spark, data_dir)
    node_series, network_hours = build_nodes_and_labels(series, data_dir)
    samples = network_hours.attach(
        node_series.pooled_windows(hops), "hour_ts", "label", "split"
    )
    n_nodes = F.lit(node_series.n_nodes).cast("long").alias("n_nodes")
    return samples.select(
        F.col("hour_ts").alias("target_ts"), "pooled", n_nodes, "label", "split"
    )
