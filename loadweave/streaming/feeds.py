"""Shared infrastructure for streaming jobs: file sources, checkpointing and replay."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadweave.errors import DataError
from loadweave.operators.hourly import split_by_arrival
from loadweave.operators.staging import create_small_df, staged
from loadweave.session import overriding
from loadweave.sources import files
from loadweave.sources.store import Store
from loadweave.sources.table_files import TableFileTracker
from loadweave.sources.tables import SCHEMAS

REPLAY_BATCHES = 3

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class FileStreamJob(ABC):
    """Incrementally updates tables in ``store`` from the files that land in a folder.

    Spark checkpoints the files in each micro-batch and retries an unfinished batch on restart.
    Table writes are idempotent per batch ID, so no rows are lost or duplicated.
    """

    output_mode = "append"

    def __init__(self, store: Store):
        self.store = store
        self.spark = store.spark

    @abstractmethod
    def stream(self, feed_dir: str) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply_batch``."""

    @abstractmethod
    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, feed_dir: str, interval: str | None = None) -> StreamingQuery:
        """Process the available files and stop, or keep running if given a trigger interval such as "1 minute"."""
        writer = (
            self.stream(str(feed_dir))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply_batch)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.start(checkpointLocation=files.join(self.store.root, "progress"))

    def take(self, batches: Iterable[DataFrame]) -> DataFrame:
        """Append each batch to the job's internal feed, rerunning the query after each, and return the result."""
        for rows in batches:
            feed = self._own_feed(rows)
            feed.append(feed.count_batches(), rows)
            self.start(feed.folder).awaitTermination()
        return self.result()

    def replay(
        self,
        source_df: DataFrame,
        split_batches: Callable[[DataFrame], Iterable[DataFrame]],
    ) -> DataFrame:
        """Backfill the rows of a stored table that are not yet in the job's internal feed, using ``take``.

        Progress is tracked by the feed's contents, so a rerun may use different batch boundaries and rows may
        have been added anywhere. Rows cannot be retracted, so this fails if the source has lost any ingested rows.
        """
        feed = self._own_feed(source_df)
        if feed.count_batches():
            if not feed.read().exceptAll(source_df).isEmpty():
                raise DataError(
                    f"{self.store.root} holds rows that the input no longer has; use a new output folder"
                )
            source_df = staged(source_df.exceptAll(feed.read()))
        return self.take(split_batches(source_df))

    def replay_files(
        self,
        tracker: TableFileTracker,
        split_batches: Callable[[DataFrame], Iterable[DataFrame]],
    ) -> DataFrame:
        """Like ``replay``, but read just the new files if the table has only gained files since the last run."""
        feed = self._own_feed(tracker.rows)
        new_rows = tracker.added_rows(feed.count_batches())
        result = (
            self.replay(tracker.rows, split_batches)
            if new_rows is None
            else self.take(split_batches(new_rows))
        )
        tracker.record(feed.count_batches())
        return result

    def _own_feed(self, rows: DataFrame) -> "AppendTable":
        return AppendTable(self.store, "feed", rows.schema.toNullable().toDDL())

    def _parquet_feed(self, feed_dir: str, table_name: str) -> DataFrame:
        return self.spark.readStream.schema(SCHEMAS[table_name]).parquet(
            feed_dir, recursiveFileLookup=True
        )


class StatefulFileStreamJob(FileStreamJob):
    """A stateful streaming job that uses RocksDB unless the session configures another state store provider.

    The number of state partitions is fixed when the query first starts.
    """

    def __init__(self, store: Store, state_partitions: int | None = None):
        super().__init__(store)
        self.settings = {
            _STATE_STORE_PROVIDER_KEY: self.spark.conf.get(
                _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
            )
        }
        if state_partitions:
            self.settings["spark.sql.shuffle.partitions"] = str(state_partitions)

    def start(self, feed_dir: str, interval: str | None = None) -> StreamingQuery:
        with overriding(self.spark, self.settings):
            return super().start(feed_dir, interval)


class AppendTable:
    """An append-only table that writes each micro-batch exactly once."""

    def __init__(self, store: Store, name: str, schema: str):
        self.spark = store.spark
        self.folder = files.join(store.root, name)
        self.schema = schema

    def count_batches(self) -> int:
        """Return the number of committed batches."""
        return sum(
            name.startswith("batch-")
            for name in files.list_names(self.spark, self.folder)
        )

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append the rows unless this batch is already committed."""
        path = files.join(self.folder, f"batch-{batch_id}")
        if not files.exists(self.spark, path):
            with files.publishing(self.spark, path) as temp_path:
                rows.write.parquet(temp_path, compression="zstd")

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        if not files.exists(self.spark, self.folder):
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self.folder, recursiveFileLookup=True
        )


def by_arrival(readings: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Split readings into batches that cover equal time intervals, in ``received_at`` order."""
    min_ts, max_ts = readings.agg(F.min("received_at"), F.max("received_at")).first()
    cutoffs = (
        [str(min_ts + (max_ts - min_ts) * i / n_batches) for i in range(1, n_batches)]
        if min_ts
        else []
    )
    return split_by_arrival(readings, cutoffs)


def by_hash(
    rows: DataFrame, columns: Sequence[str], n_batches: int
) -> Iterator[DataFrame]:
    """Split rows into batches by a hash of ``columns``, so the split is independent of file layout."""
    bounds = [-(2**31) + 2**32 * i // n_batches for i in range(n_batches + 1)]
    return (
        rows.filter(F.hash(*columns).between(start, end - 1))
        for start, end in pairwise(bounds)
    )
