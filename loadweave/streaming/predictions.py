"""Classification metrics that update incrementally as predictions are logged."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadweave.operators.metrics import (
    RUN_SPLIT_KEY,
    SAMPLE_KEY,
    confusion_count_aggs,
    has_valid_prediction,
    with_classification_metrics,
)
from loadweave.operators.parallel import estimate_task_count
from loadweave.sources.merge_table import UpsertTable
from loadweave.sources.store import Store
from loadweave.sources.table_files import TableFileTracker
from loadweave.streaming.feeds import REPLAY_BATCHES, StatefulFileStreamJob, by_hash

METRICS_SCHEMA = (
    "run_id bigint, split string, tn bigint, fp bigint, fn bigint, tp bigint, "
    "precision double, recall double, f1 double"
)

_TABLE_PARTITIONS = 8


class PredictionMetricsJob(StatefulFileStreamJob):
    """Maintains confusion counts, precision, recall and F1 per run and split.

    A prediction may be redelivered at any time, so the deduplication state retains every key. The state is
    partitioned by the full sample key, which avoids skew from large runs.
    """

    output_mode = "update"

    def __init__(self, store: Store, state_partitions: int | None = None):
        super().__init__(store, state_partitions)
        partition = F.pmod(F.hash("run_id"), _TABLE_PARTITIONS)
        self.metrics = UpsertTable(
            store, "metrics", METRICS_SCHEMA, partition, RUN_SPLIT_KEY
        )

    def stream(self, feed_dir: str) -> DataFrame:
        valid_predictions = self._parquet_feed(feed_dir, "tree_predictions").filter(
            has_valid_prediction()
        )
        return (
            valid_predictions.dropDuplicates(list(SAMPLE_KEY))
            .groupBy(*RUN_SPLIT_KEY)
            .agg(*confusion_count_aggs())
        )

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        if self.metrics.has_applied(batch_id):
            # The state store only commits once the batch is consumed, so evaluate it even if it was already written.
            rows.write.save(format="noop", mode="append")
        self.metrics.upsert(batch_id, with_classification_metrics(rows))

    def result(self) -> DataFrame:
        return self.metrics.read().drop("change")


def stream_prediction_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay all logged tree predictions in batches and return the aggregated metrics."""
    store = Store(spark, output_dir)
    tracker = TableFileTracker(store, data_dir, "tree_predictions")
    job = PredictionMetricsJob(store, estimate_task_count(tracker.rows))
    return job.replay_files(
        tracker, partial(by_hash, columns=SAMPLE_KEY, n_batches=batches)
    )
