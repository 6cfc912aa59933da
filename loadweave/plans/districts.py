"""Score district graphs, each defined by a dense adjacency matrix and a node list."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadweave.functions.scores import softmax_columns
from loadweave.functions.text import UNICODE_WHITE_SPACE, strip
from loadweave.models.gcn.checkpoints import Checkpoint
from loadweave.models.gcn.many_graphs import score_graphs
from loadweave.operators.joins import Lookup
from loadweave.operators.parallel import repartition_small_scan
from loadweave.operators.scaling import with_scaled_loads
from loadweave.operators.series import MeterSeries
from loadweave.operators.staging import checkpoint_df
from loadweave.plans.gcn import checkpoint_in_use
from loadweave.plans.loads import load_series
from loadweave.sources import adjacency
from loadweave.sources.store import Store
from loadweave.sources.tables import read_table


def _parse_node_lists(node_lists: DataFrame, scaled: MeterSeries) -> DataFrame:
    """Parse each non-blank line into a ``node`` index, its ``meter_id`` and a ``measured`` flag (true or null)."""
    meter_ids = node_lists.withColumn(
        "meter_id", strip(F.col("line"), UNICODE_WHITE_SPACE)
    ).filter(F.col("meter_id") != "")
    node_index = (
        F.row_number()
        .over(Window.partitionBy("matrix_id").orderBy("line_no"))
        .cast("long")
        - 1
    )
    measured_lookup = Lookup(
        scaled.meters().select("meter_id", F.lit(True).alias("measured")), "meter_id"
    )
    return checkpoint_df(
        measured_lookup.attach(
            meter_ids.select("matrix_id", node_index.alias("node"), "meter_id"),
            how="left",
        )
    )


def _validate_district_matrices(
    matrices: DataFrame, parsed_nodes: DataFrame
) -> DataFrame:
    """Run ``validate_matrices``, and also reject matrices whose node list has the wrong length or unmeasured meters."""
    counts = parsed_nodes.groupBy("matrix_id").agg(
        F.count("*").alias("n_listed"), F.count("measured").alias("n_measured")
    )
    length_error = F.when(~counts.n_listed.eqNullSafe(F.col("n_nodes")), "list_length")
    reason = F.coalesce(
        "reason",
        length_error.when(counts.n_measured < counts.n_listed, "unmeasured_meter"),
    )
    validation_df = adjacency.validate_matrices(matrices).join(
        counts, "matrix_id", "left"
    )
    return checkpoint_df(
        validation_df.select("matrix_id", "n_nodes", reason.alias("reason"))
    )


def score_districts(
    matrices: DataFrame,
    node_lists: DataFrame,
    series: MeterSeries,
    checkpoint: Checkpoint,
    store: Store,
) -> DataFrame:
    """Write each valid district's ``nodes``, ``edges`` and test-period ``predictions``, and return the predictions."""
    matrices = repartition_small_scan(matrices)
    scaled = with_scaled_loads(series)
    calendar = series.calendar
    parsed_nodes = _parse_node_lists(node_lists, scaled)
    validation_df = _validate_district_matrices(matrices, parsed_nodes)
    store.write("quarantine", validation_df.filter(F.col("reason").isNotNull()))
    valid_df = validation_df.filter(F.col("reason").isNull()).drop("reason")
    nodes = store.write(
        "nodes",
        parsed_nodes.join(valid_df, "matrix_id", "semi").select(
            "matrix_id", "node", "meter_id"
        ),
    )
    meter_edges = (
        adjacency.extract_edges(matrices, validation_df)
        .filter("src != dst")
        .drop("n_nodes")
    )
    for endpoint in ("src", "dst"):
        meter_edges = meter_edges.join(
            nodes.toDF("matrix_id", endpoint, f"{endpoint}_meter_id"),
            ["matrix_id", endpoint],
        )
    edges = store.write("edges", meter_edges)
    edge_counts = edges.groupBy("matrix_id").agg(F.count("*").alias("n_edges"))
    graph_sizes = Lookup(
        valid_df.join(edge_counts, "matrix_id", "left").fillna(0, ["n_edges"]),
        "matrix_id",
    )
    logits = score_graphs(
        graph_sizes.table,
        nodes,
        edges,
        scaled,
        checkpoint.network,
        calendar.n_before_test,
    )
    scored_df = graph_sizes.attach(logits).withColumns(
        {"target_ts": calendar.time_of(F.col("hour_index")), **softmax_columns()}
    )
    predictions = scored_df.select(
        "matrix_id", "target_ts", "n_nodes", "n_edges", "prob_congestion", "y_pred"
    )
    return store.write("predictions", predictions)


def score_matrix_graphs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    checkpoint_id: int | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each adjacency matrix as a separate graph, using the same model checkpoint as ``predict_gcn``.

    ``matrix_node_lines`` maps each node index to a meter. A positive off-diagonal cell is a directed edge from
    its row to its column. Matrices that are malformed, empty or inconsistent with their node list are quarantined.
    """
    matrices, node_lists = (
        read_table(spark, data_dir, name)
        for name in ("adjacency_lines", "matrix_node_lines")
    )
    checkpoint = checkpoint_in_use(spark, data_dir, model_dir, checkpoint_id)
    return score_districts(
        matrices,
        node_lists,
        load_series(spark, data_dir),
        checkpoint,
        Store(spark, output_dir),
    )
