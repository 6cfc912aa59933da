"""Jobs that correlate load profiles and build the similarity graph from them."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadweave.operators import components, graph, profiles
from loadweave.operators.correlation import (
    CORRELATION_THRESHOLD,
    EDGES_SCHEMA,
    Correlations,
)
from loadweave.operators.graph import Graph
from loadweave.operators.hashed_edges import likely_edges
from loadweave.operators.joins import Lookup
from loadweave.operators.ordering import number_rows
from loadweave.operators.parallel import run_concurrently
from loadweave.operators.propagation import Propagator
from loadweave.operators.scaling import with_scaled_loads
from loadweave.operators.series import MeterSeries
from loadweave.operators.splits import SEED
from loadweave.operators.staging import checkpoint_df, create_small_df
from loadweave.plans.loads import load_series
from loadweave.sources.node_list import write_node_list
from loadweave.sources.store import Store
from loadweave.sources.tables import read_table

QUANTILE_PERCENTS = (25, 50, 75, 85, 90)
SWEEP_PERCENTS = (50, 55, 60, 65, 70, 75, 80, 85, 90)
NEIGHBOURS = 5

NODES_SCHEMA = "meter_id string, node_index bigint, degree bigint, component string, component_size bigint"


def meter_variance_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag meters with zero variance in the calibration period, and write the IDs of the remaining meters."""
    screened = profiles.compute_variance_screen(load_series(spark, data_dir))
    write_node_list(Store(spark, output_dir), "kept_meters", screened.filter("kept"))
    return screened


def pair_correlation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the correlation matrix as a table with one row per pair of non-constant meters.

    The table size is quadratic in the number of meters. No other job depends on it.
    """
    pairs = Correlations(load_series(spark, data_dir)).edges(threshold=-1.0)
    return Store(spark, output_dir).write(
        "pairs", pairs.toDF("meter_a", "meter_b", "r")
    )


def correlation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and mean of the correlation matrix, with its diagonal set to 0."""
    return Correlations(load_series(spark, data_dir)).summary()


def _build_quantile_df(
    correlations: Correlations, percents: Sequence[int], values: Sequence[float | None]
) -> DataFrame:
    rows = [
        {"percent": percent, "n_pairs": correlations.n_pairs, "r": r}
        for percent, r in zip(percents, values)
    ]
    return create_small_df(
        correlations.spark, rows, "percent int, n_pairs bigint, r double"
    )


def correlation_quantiles(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = QUANTILE_PERCENTS
) -> DataFrame:
    """Compute exact quantiles of all pairwise correlations to help choose the edge threshold."""
    correlations = Correlations(load_series(spark, data_dir))
    return _build_quantile_df(
        correlations,
        percents,
        correlations.quantiles([percent / 100 for percent in percents]),
    )


def approx_correlation_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = QUANTILE_PERCENTS,
    seed: int = SEED,
) -> DataFrame:
    """Estimate quantiles of the pairwise correlations in time linear in the number of meters."""
    correlations = Correlations(load_series(spark, data_dir))
    estimates = correlations.estimated_quantiles(
        [percent / 100 for percent in percents], seed
    )
    return _build_quantile_df(correlations, percents, estimates)


def similarity_edges(
    spark: SparkSession, data_dir: str, *, threshold: float = CORRELATION_THRESHOLD
) -> DataFrame:
    """Find every pair of meters whose calibration loads are strongly and positively correlated."""
    return Correlations(load_series(spark, data_dir)).edges(threshold)


def nearest_meters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    neighbours: int = NEIGHBOURS,
    threshold: float = CORRELATION_THRESHOLD,
) -> DataFrame:
    """Write each meter's exact top-k ``neighbours`` by correlation, among those that meet the threshold.

    A cluster of similar meters has a quadratic number of edges, whereas this table is linear in the number of meters.
    """
    nearest = Correlations(load_series(spark, data_dir)).nearest(neighbours, threshold)
    return Store(spark, output_dir).write("nearest_meters", nearest)


def approx_similarity_edges(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = CORRELATION_THRESHOLD,
    seed: int = SEED,
) -> DataFrame:
    """Find nearly all strongly correlated pairs without an all-pairs comparison."""
    return likely_edges(Correlations(load_series(spark, data_dir)), threshold, seed)


def correlation_threshold_sweep(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = SWEEP_PERCENTS
) -> DataFrame:
    """Count the edges and isolated meters for each candidate threshold."""
    return Correlations(load_series(spark, data_dir)).threshold_sweep(percents)


def write_similarity_graph(
    series: MeterSeries,
    store: Store,
    threshold: float = CORRELATION_THRESHOLD,
    edge_fn: Callable[..., DataFrame] = Correlations.edges,
) -> DataFrame:
    """Write the similarity graph of ``series`` and its statistics, and return the ``nodes`` table."""
    screened = profiles.compute_variance_screen(series)

    def write_node_index() -> DataFrame:
        store.write(
            "reports/constant_meters",
            screened.filter(~F.col("kept")).select("meter_id", "mean_kw"),
        )
        indexed_meters = number_rows(
            screened.filter("kept").select("meter_id"), ["meter_id"], "node_index"
        ).rows
        write_node_list(store, "node_list", indexed_meters)
        return indexed_meters.withColumnRenamed("meter_id", "node")

    def write_edges() -> DataFrame:
        return store.write("edges", edge_fn(Correlations(series), threshold=threshold))

    node_index, edges = run_concurrently(store.spark, [write_node_index, write_edges])
    meter_graph = Graph(node_index.select("node"), edges)
    node_attrs = node_index.join(meter_graph.degrees(), "node").join(
        components.components(meter_graph), "node"
    )
    nodes = store.write("nodes", node_attrs.withColumnRenamed("node", "meter_id"))

    stats = graph.degree_summary(nodes).first().asDict()
    store.report(
        "graph",
        stats
        | components.component_report(nodes.withColumnRenamed("meter_id", "node")),
    )
    info = {"threshold": threshold} | {
        key: stats[key] for key in ("n_nodes", "n_edges", "density", "n_isolated")
    }
    store.write_figures("graph_info", info | {"density": round(stats["density"], 4)})
    return nodes


def build_similarity_graph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = CORRELATION_THRESHOLD,
    approximate: bool = False,
    max_degree: int | None = None,
) -> DataFrame:
    """Build and write the similarity graph, and return each node's index, degree and connected component.

    ``approximate`` uses ``approx_similarity_edges`` to scale to many millions of meters. ``max_degree`` keeps only
    mutual nearest neighbours (see ``nearest_meters``); a neural network trains fastest on such a graph without hubs.
    """
    if approximate and max_degree is not None:
        raise ValueError("a graph is either approximate or of bounded degree")
    edge_fn = partial(likely_edges, seed=SEED) if approximate else Correlations.edges
    if max_degree is not None:
        edge_fn = partial(Correlations.mutual_edges, max_degree=max_degree)
    store = Store(spark, output_dir)
    series = load_series(spark, data_dir)
    timestamped = series.with_columns(
        first_ts=series.calendar.time_of(series.first_index)
    )
    loads = store.write("hourly_loads", timestamped.frame)
    return write_similarity_graph(series.with_frame(loads), store, threshold, edge_fn)


def weighted_graph_propagation(
    spark: SparkSession, data_dir: str, *, threshold: float = CORRELATION_THRESHOLD
) -> DataFrame:
    """Smooth the scaled loads with one propagation step over the similarity graph, weighting edges by correlation."""
    series = load_series(spark, data_dir)
    node_series = with_scaled_loads(profiles.filter_varying_meters(series))
    edges = checkpoint_df(Correlations(series).edges(threshold))
    weighted_graph = Graph(
        node_series.meters().select(F.col("meter_id").alias("node")), edges
    )
    propagator = Propagator.for_series(
        weighted_graph.normalised(F.col("r")), series.n_meters, series.calendar
    )
    vectors = node_series.frame.select("period", "meter_id", "scaled").toDF(
        "part", "node", "vector"
    )
    propagated = propagator.apply(vectors, series.calendar.periods)
    with_strengths = propagated.hint("merge").join(
        weighted_graph.strengths(F.col("r")), "node"
    )
    smoothed = series.with_frame(
        with_strengths.toDF("meter_id", "period", "smoothed", "strength")
    )
    hourly_df = smoothed.rows("smoothed", keep=["strength"])
    return hourly_df.select("meter_id", "hour_ts", "strength", "smoothed")


def refresh_edges(
    store: Store, fresh: DataFrame, measured_meters: DataFrame
) -> DataFrame:
    """Merge ``fresh`` edges into the stored ``edges`` table and return the merge action for each pair.

    An existing edge is deleted only if both endpoints are in ``measured_meters`` and it is absent from ``fresh``.
    The result is written as a new table version, so an interrupted merge leaves the previous version intact.
    """
    existing = (
        store.read("edges", EDGES_SCHEMA)
        .withColumnRenamed("r", "stored_r")
        .withColumn("stored", F.lit(True))
    )
    measured_lookup = Lookup(
        measured_meters.select("meter_id", F.lit(True).alias("measured")), "meter_id"
    )
    pairs = graph.join_node_attributes(existing, measured_lookup, "left").join(
        fresh, ["src", "dst"], "full"
    )
    action = (
        F.when(pairs.stored.isNull(), "inserted")
        .when(pairs.r.isNotNull(), "confirmed")
        .when(pairs.src_measured & pairs.dst_measured, "deleted")
        .otherwise("untouched")
    )
    changes = store.write(
        "edge_changes",
        pairs.select("src", "dst", action.alias("action"), "r", "stored_r"),
    )
    remaining = changes.filter(F.col("action") != "deleted")
    store.write(
        "edges", remaining.select("src", "dst", F.coalesce("r", "stored_r").alias("r"))
    )
    return changes.drop("stored_r")


def graph_refresh_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = CORRELATION_THRESHOLD,
) -> DataFrame:
    """Refresh the stored graph from current readings. The first run initialises it from ``meter_links``."""
    store = Store(spark, output_dir)
    if not store.has("edges"):
        links = graph.distinct_edges(read_table(spark, data_dir, "meter_links"))
        store.write("edges", links.withColumn("r", F.lit(None).cast("double")))
    correlations = Correlations(load_series(spark, data_dir))
    return refresh_edges(store, correlations.edges(threshold), correlations.profiles)
