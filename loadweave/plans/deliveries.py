"""Jobs that incrementally merge delivery batches of readings into stored tables, writing only each batch's changes."""

from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadweave.errors import DataError
from loadweave.functions.numbers import merge_checksums, checksum, finite_or_null
from loadweave.functions.times import (
    epoch_day,
    epoch_hour_to_day,
    timestamp_ntz_literal,
)
from loadweave.operators import hourly
from loadweave.operators.series import MeterSeries
from loadweave.sources.merge_table import MergeTable
from loadweave.sources.store import Store
from loadweave.sources.table_files import TableFileTracker
from loadweave.sources.tables import SCHEMAS

DELIVERY_CUTS = ("2023-03-20 00:00", "2023-03-27 00:00")


def _arrived_by(intake: dict | None) -> Column:
    received_at = F.col("received_at")
    return (
        received_at.isNull() | (received_at <= timestamp_ntz_literal(intake["until"]))
        if intake
        else F.lit(False)
    )


def _arrived_between(before: dict | None, intake: dict) -> Column:
    return _arrived_by(intake) & ~_arrived_by(before)


def iter_delivery_batches(
    data_dir: str, store: Store, cuts: Sequence[str]
) -> Iterator[tuple[int, DataFrame]]:
    """Split readings into batches by arrival time, with batch IDs that are stable across runs on this store.

    Before any merge, an intake record is saved with the high-water mark of ``received_at``, a checksum of all
    rows up to it, and the cutoff times. Later arrivals create a new intake with new batch IDs; ``cuts`` applies
    only to that intake. Raises ``DataError`` if previously ingested rows have changed, since the table cannot
    be reconciled. If files were only added to the input, this check does not reread the earlier files.
    """
    if any(
        earlier > later
        for earlier, later in pairwise(map(datetime.fromisoformat, cuts))
    ):
        raise ValueError(f"the cuts must be in time order: {cuts}")
    intakes = store.read_json("intakes") if store.has("intakes") else []
    last_intake = intakes[-1] if intakes else None
    tracker = TableFileTracker(store, data_dir, "meter_readings")
    added_df = tracker.added_rows(len(intakes))
    source_dfs = [tracker.rows] * len(intakes)
    unverified_df, skipped_checksum = (
        (tracker.rows, "0") if added_df is None else (added_df, last_intake["checksum"])
    )
    checksum_aggs = checksum(unverified_df.columns, _arrived_by(last_intake)), checksum(
        unverified_df.columns
    )
    *partial_checksums, max_received_at = unverified_df.agg(
        *checksum_aggs, F.max("received_at")
    ).first()
    ingested_checksum, total_checksum = (
        merge_checksums(skipped_checksum, partial) for partial in partial_checksums
    )
    if last_intake and ingested_checksum != last_intake["checksum"]:
        raise DataError(
            f"the readings received until {last_intake['until']} differ from those merged into {store.root}"
        )
    if not last_intake or total_checksum != ingested_checksum:
        high_water_mark = (
            datetime.fromisoformat(last_intake["until"])
            if last_intake
            else datetime.min
        )
        pending_cuts = [
            cut for cut in cuts if datetime.fromisoformat(cut) > high_water_mark
        ]
        intakes.append(
            {
                "until": str(max_received_at or datetime.min),
                "checksum": total_checksum,
                "cuts": pending_cuts,
            }
        )
        store.write_json("intakes", intakes)
    tracker.record(len(intakes))
    batches = (
        batch_df
        for readings, (before, intake) in zip(
            [*source_dfs, unverified_df], pairwise([None, *intakes])
        )
        for batch_df in hourly.split_by_arrival(
            readings.filter(_arrived_between(before, intake)), intake["cuts"]
        )
    )
    return enumerate(batches, start=1)


class IncrementalHourlyTable:
    """Hourly load table that merges new and late-arriving readings without reprocessing earlier ones.

    Only sums and counts are stored, and only for hours that have readings. Means are computed and empty
    hours are zero-filled at read time, so a new meter does not cause earlier days to be rewritten.
    """

    def __init__(self, store: Store):
        schema = f"{hourly.SUMS_SCHEMA}, last_delivery int"
        self.table = MergeTable(
            store,
            "hourly_loads",
            schema,
            epoch_hour_to_day(F.col("hour")),
            self._add_up,
        )

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return hourly.merge_sums(df, F.max("last_delivery").alias("last_delivery"))

    def merge(self, batch_id: int, readings: DataFrame) -> None:
        """Merge a batch of readings, skipping it if ``batch_id`` was already applied."""
        self.table.merge(
            batch_id,
            hourly.hourly_sums(readings).withColumn("last_delivery", F.lit(batch_id)),
        )

    def read(self) -> DataFrame:
        """Return one row per meter and calendar hour."""
        fill_values = {"load_kw": 0.0, "n_readings": 0, "last_delivery": None}
        series = MeterSeries.from_hours(
            hourly.with_mean_load(self.table.read()), **fill_values
        )
        return series.rows(*fill_values).drop("hour_index")


class LatestReadingsTable:
    """Table of the latest reading per meter and timestamp by ``received_at``, with ties broken by highest ``kw``."""

    def __init__(self, store: Store):
        self.store = store
        schema = f"{SCHEMAS['meter_readings']}, first_received_at timestamp_ntz"
        self.table = MergeTable(
            store,
            "readings",
            schema,
            epoch_day(F.col("ts")),
            self._keep_latest,
            arranged=True,
        )

    def upsert(self, batch_id: int, readings: DataFrame) -> None:
        """Upsert a batch, skipping it if ``batch_id`` was already applied. Batches can be applied in any order."""
        if self.table.has_applied(batch_id):
            return
        self.store.write(
            f"quarantine/delivery-{batch_id}",
            readings.filter(~hourly.has_meter_and_time()),
        )
        valid_df = readings.filter(hourly.has_meter_and_time()).withColumn(
            "kw", finite_or_null(F.col("kw"))
        )
        self.table.merge(batch_id, self._keep_latest(valid_df, "received_at"))

    @staticmethod
    def _keep_latest(
        df: DataFrame, first_received_col: str = "first_received_at"
    ) -> DataFrame:
        """Deduplicate and range-partition by day in one shuffle. Skips map-side aggregation, as few keys repeat."""
        key_cols = ["day", "meter_id", "ts"]
        partitioned_df = df.withColumn(
            "day", epoch_day(F.col("ts"))
        ).repartitionByRange(*key_cols)
        latest_df = partitioned_df.groupBy(key_cols).agg(
            F.max(F.struct("received_at", "kw")).alias("latest"),
            F.min(first_received_col).alias("first_received_at"),
        )
        return latest_df.select("meter_id", "ts", "latest.*", "first_received_at")

    def read(self) -> DataFrame:
        """Return the latest reading for each meter and timestamp."""
        return self.table.read()


def hourly_late_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cuts: Sequence[str] = DELIVERY_CUTS,
) -> DataFrame:
    """Build the hourly table incrementally, merging late-arriving readings into their event-time hours."""
    store = Store(spark, output_dir)
    table = IncrementalHourlyTable(store)
    for batch_id, batch_df in iter_delivery_batches(data_dir, store, cuts):
        table.merge(batch_id, batch_df)
    return table.read()


def latest_reading_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cuts: Sequence[str] = DELIVERY_CUTS,
) -> DataFrame:
    """Upsert each batch to keep the latest reading per meter and timestamp across resends and corrections."""
    table = LatestReadingsTable(Store(spark, output_dir))
    for batch_id, batch_df in iter_delivery_batches(data_dir, table.store, cuts):
        table.upsert(batch_id, batch_df)
    return table.read()
