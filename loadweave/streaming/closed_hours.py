"""Final labels from the live feed: each hour is published once, when it closes, and never revised.

An hour closes once a reading's timestamp is at least ``wait_hours`` past the end of that hour. This is an
event-time watermark: Spark keeps state only for open hours, then emits and evicts it as the watermark advances.
A reading's validity depends on its own event and arrival times, so batch boundaries do not matter as long as
the feed is in arrival order. A reading delivered after its hour was published is also rejected.
"""

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadweave.errors import DataError
from loadweave.functions.numbers import binarize
from loadweave.functions.times import epoch_hour, epoch_hour_to_timestamp
from loadweave.operators import hourly
from loadweave.operators.calendar import Calendar
from loadweave.operators.labels import total_load
from loadweave.operators.parallel import estimate_task_count
from loadweave.plans.loads import congestion_threshold
from loadweave.sources.store import Store
from loadweave.sources.table_files import TableFileTracker
from loadweave.sources.tables import SCHEMAS
from loadweave.streaming.feeds import (
    REPLAY_BATCHES,
    AppendTable,
    StatefulFileStreamJob,
    by_arrival,
)

WAIT_HOURS = 8
HOURS_SCHEMA = "hour_ts timestamp_ntz, load_total_kw double, n_meters bigint, n_readings bigint, threshold_kw double, label int"

# Watermarks start at 1970 and require zoned timestamps, so event time is wall-clock time counted from year 1.
_HOURS_BEFORE_1970 = 719_162 * 24


def _event_time(hour: Column) -> Column:
    return F.timestamp_seconds((hour.cast("long") + _HOURS_BEFORE_1970) * 3600)


def _hour_index(event_time: Column) -> Column:
    return (F.unix_seconds(event_time) / 3600 - _HOURS_BEFORE_1970).cast("int")


class ClosedHoursJob(StatefulFileStreamJob):
    """Appends each closed hour's total load to ``closed_hours``, labelled using the store's ``threshold``.

    Rejected readings go to ``set_aside`` with a ``reason``: ``incomplete``, ``future`` (event time is after
    arrival time), ``late`` (arrived ``wait_hours`` or more after its hour ended) or ``closed`` (already published).
    """

    def __init__(
        self,
        store: Store,
        wait_hours: int = WAIT_HOURS,
        state_partitions: int | None = None,
    ):
        if wait_hours < 0:
            raise ValueError(f"the waiting time cannot be {wait_hours} hours")
        super().__init__(store, state_partitions)
        if not store.has("settings"):
            store.write_json("settings", {"wait_hours": wait_hours})
        if (
            stored_wait_hours := store.read_json("settings")["wait_hours"]
        ) != wait_hours:
            raise DataError(
                f"the hours in {store.root} close after {stored_wait_hours} hours; use a new output folder"
            )
        self.wait_hours = wait_hours
        self.threshold_kw = (
            store.read("threshold", "threshold_kw double").first().threshold_kw
        )
        self.hours = AppendTable(store, "closed_hours", HOURS_SCHEMA)
        self.set_aside = AppendTable(
            store, "set_aside", f"{SCHEMAS['meter_readings']}, reason string"
        )

    @cached_property
    def last_published(self) -> int | None:
        """The latest published epoch hour, or None if the table is empty."""
        return self.hours.read().agg(F.max(epoch_hour(F.col("hour_ts")))).first()[0]

    def stream(self, feed_dir: str) -> DataFrame:
        """Return the aggregates of newly closed hours, unioned with each ``reading`` and any rejection ``reason``."""
        feed = self._parquet_feed(feed_dir, "meter_readings")
        hour = epoch_hour(F.col("ts"))
        reason = (
            F.when(~hourly.has_meter_and_time(), "incomplete")
            .when(F.col("ts") > F.col("received_at"), "future")
            .when(epoch_hour(F.col("received_at")) > hour + self.wait_hours, "late")
        )
        # Each reading also emits a null-meter marker in the last hour it closes, so that empty hours close too.
        reading_event = F.struct("meter_id", _event_time(hour).alias("time"))
        marker_event = F.struct(
            F.lit(None).alias("meter_id"),
            _event_time(hour - self.wait_hours - 1).alias("time"),
        )
        events = feed.filter(reason.isNull()).select(
            F.inline(F.array(reading_event, marker_event)),
            hourly.kw_or_zero().alias("kw"),
        )
        watermarked = events.withWatermark("time", f"{self.wait_hours} hours")
        windows = watermarked.groupBy("meter_id", F.window("time", "1 hour"))
        closed_sums = (
            windows.agg(*hourly.kw_aggregates())
            .withColumn("hour", _hour_index(F.col("window.start")))
            .drop("window")
        )
        readings = feed.select(
            F.struct(*feed.columns).alias("reading"),
            reason.alias("reason"),
            hour.alias("hour"),
        )
        return closed_sums.unionByName(readings, allowMissingColumns=True)

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        is_reading = F.col("reading").isNotNull()
        reason = F.coalesce(
            "reason", F.when(F.col("hour") <= F.lit(self.last_published), "closed")
        )
        # The state store only commits once the batch is consumed, so evaluate it even if it was already written.
        output_df = (
            rows.withColumn("reason", reason)
            .filter(~is_reading | F.col("reason").isNotNull())
            .persist()
        )
        try:
            closed_sums = output_df.filter(~is_reading)
            hour = F.when(~is_reading, F.col("hour"))
            first_measured_hour = F.min(F.when(F.col("meter_id").isNotNull(), hour))
            n_rejected, first_hour, last_hour = output_df.agg(
                F.count("reading"), first_measured_hour, F.max(hour)
            ).first()
            if n_rejected:
                self.set_aside.append(
                    batch_id, output_df.filter(is_reading).select("reading.*", "reason")
                )
            first_hour = (
                first_hour if self.last_published is None else self.last_published + 1
            )
            if (
                first_hour is not None
                and last_hour is not None
                and first_hour <= last_hour
            ):
                self.hours.append(
                    batch_id,
                    self._labelled(
                        closed_sums, Calendar.between(self.spark, first_hour, last_hour)
                    ),
                )
                self.last_published = last_hour
        finally:
            output_df.unpersist()

    def _labelled(self, sums: DataFrame, calendar: Calendar) -> DataFrame:
        loads = hourly.with_mean_load(
            sums.filter(sums.meter_id.isNotNull() & (sums.hour >= calendar.first_hour))
        )
        hours = calendar.hours(sums.sparkSession).select(
            (F.col("hour_index") + calendar.first_hour).alias("hour")
        )
        zero_loads = hours.withColumns({"load_kw": F.lit(0.0), "n_readings": F.lit(0)})
        counts = F.count("meter_id").alias("n_meters"), F.sum("n_readings").alias(
            "n_readings"
        )
        totals = (
            loads.unionByName(zero_loads, allowMissingColumns=True)
            .groupBy("hour")
            .agg(total_load(), *counts)
        )
        threshold = F.lit(self.threshold_kw).cast("double")
        labelled = totals.withColumns(
            {
                "threshold_kw": threshold,
                "label": binarize(totals.load_total_kw, threshold),
            }
        )
        return labelled.withColumn(
            "hour", epoch_hour_to_timestamp(F.col("hour"))
        ).withColumnRenamed("hour", "hour_ts")

    def result(self) -> DataFrame:
        return self.hours.read()


def stream_closed_hours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    wait_hours: int = WAIT_HOURS,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the readings and publish each hour's total and label once, when the hour closes.

    Uses the ``threshold`` in the output folder, calibrating one on the readings first if it is missing.
    """
    store = Store(spark, output_dir)
    if not store.has("threshold"):
        congestion_threshold(spark, data_dir, store.root)
    tracker = TableFileTracker(store, data_dir, "meter_readings")
    job = ClosedHoursJob(store, wait_hours, estimate_task_count(tracker.rows))
    return job.replay_files(tracker, partial(by_arrival, n_batches=batches))
