"""Hourly loads and congestion alerts from the live feed of readings.

Running sums are stored in a table partitioned by day rather than in a watermarked aggregation. A watermark
would drop readings depending on their arrival order, and without one the state would grow unbounded in executor
memory. Here each batch writes only its own sums and the alerts they affect, however late its data is.
For final labels that are never revised, see ``closed_hours``.
"""

from collections.abc import Collection
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadweave.functions.times import epoch_hour_to_timestamp
from loadweave.operators import hourly, labels
from loadweave.operators.calendar import Calendar
from loadweave.operators.joins import Lookup
from loadweave.plans.loads import congestion_threshold, load_series
from loadweave.sources.hour_tables import (
    open_hour_table,
    open_meter_hour_table,
    open_sums_table,
)
from loadweave.sources.merge_table import UpsertTable
from loadweave.sources.store import Store
from loadweave.sources.table_files import TableFileTracker
from loadweave.sources.tables import SCHEMAS
from loadweave.streaming.feeds import (
    REPLAY_BATCHES,
    AppendTable,
    FileStreamJob,
    by_arrival,
)


class ReadingsJob(FileStreamJob):
    """Base class for jobs that consume the readings feed and maintain running sums per meter and hour."""

    def __init__(self, store: Store):
        super().__init__(store)
        self.sums = open_sums_table(store, "hourly_loads")

    def stream(self, feed_dir: str) -> DataFrame:
        return self._parquet_feed(feed_dir, "meter_readings")

    def replay_readings(self, data_dir: str, n_batches: int) -> DataFrame:
        """Replay the stored readings that the job has not yet processed, in arrival order."""
        tracker = TableFileTracker(self.store, data_dir, "meter_readings")
        return self.replay_files(tracker, partial(by_arrival, n_batches=n_batches))

    def _add(self, readings: DataFrame, batch_id: int) -> set[int]:
        """Merge readings into the running sums and return the days that changed."""
        return self.sums.merge(batch_id, hourly.hourly_sums(readings))

    def _loads(self, days: Collection[int] | None = None) -> DataFrame:
        return hourly.with_mean_load(self.sums.read(days))

    def _stale_hours(self, table: UpsertTable, basis: str, lags: range) -> np.ndarray:
        """Return the hours to recompute in a table from ``open_hour_table`` that depends on the loads at ``lags``.

        These are the hours affected by the last batch or missing from the table, or all hours if ``basis``
        (the version of the table's dependencies) has changed.
        """
        input_range = Calendar.covering(self.sums.read_outermost())
        hours = np.arange(
            input_range.first_hour + lags[-1],
            input_range.last_hour + lags[0] + 1,
            dtype=np.int32,
        )
        if table.basis != basis:
            return hours
        computed_range = Calendar.covering(table.read_outermost())
        changed_hours = (
            self.sums.read_last_change()
            .select("hour")
            .distinct()
            .toArrow()["hour"]
            .to_numpy()
        )
        return hours[
            np.isin(hours, changed_hours[:, None] + lags)
            | (hours < computed_range.first_hour)
            | (hours > computed_range.last_hour)
        ]


class HourlyLoadsJob(ReadingsJob):
    """Maintains hourly mean loads from readings that are complete and at most a day late."""

    def __init__(self, store: Store):
        super().__init__(store)
        self.set_aside = AppendTable(
            store, "set_aside", f"{SCHEMAS['meter_readings']}, reason string"
        )

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        reason = F.when(~hourly.has_meter_and_time(), "incomplete").when(
            hourly.is_late(), "late"
        )
        self.set_aside.append(
            batch_id, rows.withColumn("reason", reason).filter(reason.isNotNull())
        )
        self._add(rows.filter(reason.isNull()), batch_id)

    def result(self) -> DataFrame:
        return self._loads().select(
            "meter_id",
            epoch_hour_to_timestamp(F.col("hour")).alias("hour_ts"),
            "load_kw",
            "n_readings",
        )


class CongestionAlertsJob(ReadingsJob):
    """Maintains alerts for hours whose total load exceeds the store's ``threshold``.

    The table has a row for every hour, because even an empty hour triggers an alert if the threshold is negative.
    Recomputing the changed hours raises, updates and retracts alerts.
    """

    def __init__(self, store: Store):
        super().__init__(store)
        self.basis = store.version("threshold")
        self.threshold_kw = (
            store.read("threshold", "threshold_kw double").first().threshold_kw
        )
        self.alerts = open_hour_table(
            store,
            "alerts",
            "load_total_kw double, threshold_kw double, n_meters bigint",
        )

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        self._add(rows, batch_id)
        stale_hours = self._stale_hours(self.alerts, self.basis, range(1))
        hours_df = self.spark.createDataFrame(
            pa.table({"hour": stale_hours, "load_kw": np.zeros(len(stale_hours))})
        )
        loads = self._loads(set((stale_hours // 24).tolist())).join(
            hours_df, "hour", "semi"
        )
        threshold = F.lit(self.threshold_kw).cast("double").alias("threshold_kw")
        per_hour = loads.unionByName(hours_df, allowMissingColumns=True).groupBy("hour")
        totals = per_hour.agg(
            labels.total_load(), threshold, F.count("meter_id").alias("n_meters")
        )
        self.alerts.upsert(batch_id, totals, self.basis)

    def result(self) -> DataFrame:
        active_alerts = self.alerts.read().filter(
            F.col("load_total_kw") > F.col("threshold_kw")
        )
        return active_alerts.select(
            epoch_hour_to_timestamp(F.col("hour")).alias("hour_ts"),
            "load_total_kw",
            "threshold_kw",
            "n_meters",
        )


class MeterAlertsJob(ReadingsJob):
    """Maintains alerts for meter-hours whose load exceeds the meter's entry in the store's ``thresholds``.

    The table keeps a row for every meter-hour that has ever triggered an alert. Upserting a load at or below
    the threshold retracts the alert.
    """

    def __init__(self, store: Store):
        super().__init__(store)
        self.basis = store.version("thresholds")
        thresholds = store.read("thresholds", "meter_id string, threshold_kw double")
        self.thresholds = Lookup(thresholds, "meter_id", stored=True)
        self.alerts = open_meter_hour_table(
            store, "alerts", "load_kw double, threshold_kw double, n_readings bigint"
        )

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        changed_days = self._add(rows, batch_id)
        join_keys = ["meter_id", "hour"]
        if self.alerts.basis == self.basis:
            changed_sums = self.sums.read_last_change()
            loads = self._loads(changed_days).join(changed_sums, join_keys, "semi")
            existing_alerts = self.alerts.read(changed_days)
        else:
            loads = self._loads()
            existing_alerts = self.alerts.read()
        candidates = self.thresholds.attach(loads, how="left").join(
            existing_alerts.select(*join_keys, "change"), join_keys, "left"
        )
        needs_upsert = (
            candidates.load_kw > candidates.threshold_kw
        ) | candidates.change.isNotNull()
        self.alerts.upsert(batch_id, candidates.filter(needs_upsert), self.basis)

    def result(self) -> DataFrame:
        active_alerts = self.alerts.read().filter(
            F.col("load_kw") > F.col("threshold_kw")
        )
        hour_ts = epoch_hour_to_timestamp(F.col("hour")).alias("hour_ts")
        return active_alerts.select(
            "meter_id", hour_ts, "load_kw", "threshold_kw", "n_readings"
        )


def stream_hourly_loads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the readings into an incrementally updated hourly table, rejecting those more than a day late."""
    return HourlyLoadsJob(Store(spark, output_dir)).replay_readings(data_dir, batches)


def stream_congestion_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Store the network-wide threshold, then replay the readings and return the active alerts."""
    store = Store(spark, output_dir)
    congestion_threshold(spark, data_dir, store.root)
    return CongestionAlertsJob(store).replay_readings(data_dir, batches)


def stream_meter_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Store each meter's threshold, then replay the readings and return the active alerts."""
    store = Store(spark, output_dir)
    calibrated = labels.with_meter_thresholds(load_series(spark, data_dir))
    store.write("thresholds", calibrated.meters().select("meter_id", "threshold_kw"))
    return MeterAlertsJob(store).replay_readings(data_dir, batches)
