"""Next-hour congestion forecasts from the live feed, using a stored graph convolutional network (GCN)."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadweave.functions.scores import softmax_columns
from loadweave.functions.times import epoch_hour_to_timestamp
from loadweave.models.gcn.checkpoints import Checkpoint, choose_checkpoint
from loadweave.models.gcn.samples import execution_plan
from loadweave.operators import scaling
from loadweave.operators.calendar import WINDOW_HOURS, Calendar
from loadweave.operators.graph_samples import NodeGraph, NodeSeries
from loadweave.operators.joins import Lookup
from loadweave.operators.series import MeterSeries
from loadweave.plans.graph_inputs import build_node_series
from loadweave.plans.loads import load_series
from loadweave.sources.store import Store
from loadweave.sources.tables import read_table
from loadweave.streaming.feeds import REPLAY_BATCHES
from loadweave.streaming.loads import ReadingsJob, open_hour_table


def store_forecast_model(
    store: Store, node_series: NodeSeries, checkpoint: Checkpoint
) -> None:
    """Save the nodes with their scaler parameters, the edges and the model checkpoint for ``ForecastsJob``."""
    node_series.graph.require_edges()
    store.write(
        "nodes", node_series.series.meters().select("node", *scaling.SCALER_COLUMNS)
    )
    store.write("edges", node_series.graph.edges)
    checkpoint.save(store)


class ForecastsJob(ReadingsJob):
    """Streaming job that forecasts each hour with a full input window, up to the hour after the latest reading."""

    def __init__(self, store: Store):
        super().__init__(store)
        self.nodes = store.read("nodes", f"node bigint, {scaling.SCALER_SCHEMA}")
        edges_df = store.read("edges", "src bigint, dst bigint")
        node_lookup = Lookup(
            self.nodes.select("meter_id", "node"), "meter_id", stored=True
        )
        self.graph = NodeGraph(
            self.nodes.select("node"), edges_df, node_lookup, edges_df.count()
        )
        self.network = Checkpoint.load(store).network
        self.basis = " ".join(map(store.version, ("nodes", "edges", "checkpoint")))
        self.forecasts = open_hour_table(
            store, "forecasts", "prob_congestion double, y_pred int"
        )

    def _node_series(self, targets: np.ndarray) -> NodeSeries:
        """Return scaled node loads for the target hours, reading only the days their windows overlap."""
        calendar = Calendar.between(
            self.spark, int(targets[0]) - WINDOW_HOURS, int(targets[-1])
        )
        loads_df = self._loads({*(targets // 24), *((targets - WINDOW_HOURS) // 24)})
        series = MeterSeries.of_meters(
            self.nodes, self.graph.n_nodes, loads_df, calendar
        )
        return NodeSeries(
            series.with_columns(scaled=scaling.scaled_loads()), self.graph
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._add(batch_df, batch_id)
        targets = self._stale_hours(
            self.forecasts, self.basis, range(1, WINDOW_HOURS + 1)
        )
        if not len(targets) or self.forecasts.has_applied(batch_id):
            return
        node_series = self._node_series(targets)
        first_hour = node_series.series.calendar.first_hour
        logits_df = execution_plan(node_series, targets - first_hour).logits(
            [self.network], targets - first_hour
        )
        forecasts_df = logits_df.withColumns(
            {"hour": F.col("hour_index") + first_hour, **softmax_columns()}
        )
        self.forecasts.upsert(batch_id, forecasts_df, self.basis)

    def result(self) -> DataFrame:
        return self.forecasts.read().select(
            epoch_hour_to_timestamp(F.col("hour")).alias("target_ts"),
            "prob_congestion",
            "y_pred",
        )


def stream_gcn_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay and score the readings with the best GCN checkpoint, updating forecasts as late readings arrive."""
    store = Store(spark, output_dir)
    checkpoint = choose_checkpoint(read_table(spark, data_dir, "gcn_checkpoints"))
    store_forecast_model(
        store, build_node_series(load_series(spark, data_dir), data_dir), checkpoint
    )
    return ForecastsJob(store).replay_readings(data_dir, batches)
