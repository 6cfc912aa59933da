"""Merge tables shared by the incremental ingestion jobs. Batches must be applied in ascending order."""

from pyspark.sql import functions as F

from loadweave.functions.times import epoch_hour_to_day
from loadweave.operators.hourly import SUMS_SCHEMA, merge_sums
from loadweave.sources.merge_table import MergeTable, UpsertTable
from loadweave.sources.store import Store

_HOURS_PER_PARTITION = 24 * 366


def open_sums_table(store: Store, name: str) -> MergeTable:
    """Open a merge table of ``hourly_sums``, partitioned by day."""
    day = epoch_hour_to_day(F.col("hour"))
    return MergeTable(
        store,
        name,
        SUMS_SCHEMA,
        day,
        merge_sums,
        in_order=True,
        key=["meter_id", "hour"],
    )


def open_hour_table(store: Store, name: str, columns: str) -> UpsertTable:
    """Open an upsert table keyed by epoch ``hour``."""
    return UpsertTable(
        store,
        name,
        f"hour int, {columns}",
        F.floor(F.col("hour") / _HOURS_PER_PARTITION),
        ["hour"],
    )


def open_meter_hour_table(store: Store, name: str, columns: str) -> UpsertTable:
    """Open an upsert table keyed by ``meter_id`` and epoch ``hour``, partitioned by day."""
    schema = f"meter_id string, hour int, {columns}"
    return UpsertTable(
        store, name, schema, epoch_hour_to_day(F.col("hour")), ["meter_id", "hour"]
    )
