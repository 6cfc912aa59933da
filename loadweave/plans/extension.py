"""Incrementally add load files to a prepared dataset, reusing the threshold and scaler its models were trained with."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadweave.errors import DataError
from loadweave.functions.numbers import binarize
from loadweave.functions.times import (
    epoch_hour,
    epoch_hour_to_timestamp,
    timestamp_ntz_literal,
)
from loadweave.operators import hourly, scaling
from loadweave.operators.calendar import WINDOW_HOURS, Calendar
from loadweave.operators.joins import Lookup
from loadweave.operators.labels import CONGESTION_QUANTILE, NetworkHours, total_load
from loadweave.operators.parallel import run_concurrently
from loadweave.operators.series import MeterSeries
from loadweave.operators.staging import checkpoint_df
from loadweave.operators.windows import build_scaled_windows
from loadweave.plans import preparation
from loadweave.plans.deliveries import DELIVERY_CUTS
from loadweave.sources import exports
from loadweave.sources.export_intake import ExportIngestor
from loadweave.sources.hour_tables import open_hour_table, open_meter_hour_table
from loadweave.sources.merge_table import MergeTable
from loadweave.sources.store import Store
from loadweave.sources.tables import read_table


def _get_first_deliveries(rows: DataFrame) -> DataFrame:
    return rows.groupBy("meter_id").agg(F.min("first_delivery").alias("first_delivery"))


class IncrementalPreparation(ExportIngestor):
    """Incrementally updated hourly loads, labels and samples, stored in the ``current`` subfolder of a prepared dataset.

    The output of the preparation job counts as the first delivery. If there is none, the threshold
    and scaler are fitted on the first delivery ingested.
    """

    def __init__(self, prepared: Store):
        super().__init__(prepared.child("current"))
        self.prepared = prepared
        meters_schema = "meter_id string, first_delivery int"
        self.meters = MergeTable(
            self.store,
            "meters",
            meters_schema,
            F.lit(0),
            _get_first_deliveries,
            in_order=True,
        )
        self.labels = open_hour_table(
            self.store, "labels", "load_total_kw double, threshold_kw double, label int"
        )
        self.samples = open_meter_hour_table(
            self.store, "samples", "x array<float>, y float"
        )

    def read(self) -> DataFrame:
        """Return one row per meter and hour with 24 hours of history, including that hour's total load and label."""
        samples, labels = (
            table.read().withColumnRenamed("hour", "hour_index")
            for table in (self.samples, self.labels)
        )
        joined_df = self._calendar(len(self.journal)).join(samples, labels)
        target_ts = epoch_hour_to_timestamp(F.col("hour_index")).alias("target_ts")
        return joined_df.select(
            "meter_id", target_ts, "x", "y", "load_total_kw", "threshold_kw", "label"
        )

    def _calendar(self, n_deliveries: int) -> Calendar:
        hours = [
            hour
            for entry in self.journal[:n_deliveries]
            for hour in entry["hours"]
            if hour is not None
        ]
        return Calendar.between(
            self.spark, min(hours, default=None), max(hours, default=None)
        )

    def _adopt_preparation(self) -> None:
        """Register the output of the preparation job as the first delivery.

        That output is not aggregated per file, so its sums have no source file and the days each file covers are unknown.
        """
        loads = preparation.stored(self.prepared, "hourly_loads").filter(
            "n_readings > 0"
        )
        load_kw = F.col("load_kw")
        key_columns = (
            F.lit(None).cast("long"),
            F.lit(0),
            "meter_id",
            epoch_hour(loads.hour_ts),
        )
        sums = loads.select(
            *key_columns, load_kw * loads.n_readings, load_kw, load_kw, "n_readings"
        ).toDF(*self.sums.columns)
        files = preparation.stored(self.prepared, "files").withColumn(
            "generation", F.lit(0)
        )
        rejected_df = self.prepared.read(
            "quarantine", exports.REJECTS_SCHEMA
        ).withColumn("generation", F.lit(0))
        ledger = self.ledger().unionByName(files, allowMissingColumns=True)
        self._enter(ledger, {"new": files.count()}, sums=sums, quarantine=rejected_df)

    def _retractions(self, replaced_files: DataFrame) -> DataFrame:
        if baseline_file := replaced_files.filter("known.days IS NULL").first():
            file_name = baseline_file.path or baseline_file.file_id
            raise DataError(
                f"{self.prepared.root} was prepared from the file {file_name}, which has been rewritten"
            )
        return super()._retractions(replaced_files)

    def _describe(self, sums: DataFrame) -> dict:
        if not self.prepared.has("scaler"):
            self._fit(
                MeterSeries.from_hours(
                    hourly.with_mean_load(hourly.merge_sums(sums)), load_kw=0.0
                )
            )
        return super()._describe(sums) | {"scaler": self.prepared.version("scaler")}

    def _fit(self, series: MeterSeries) -> None:
        if not series.calendar.n_calibration:
            raise DataError(
                "the first delivery has no calibration hours to fit the threshold and the scaler on"
            )
        summary = NetworkHours.from_series(series).summary()
        self.prepared.write(
            "threshold",
            summary.withColumn("percentile", F.lit(CONGESTION_QUANTILE * 100)),
        )
        self.prepared.write(
            "scaler",
            scaling.with_fitted_scaler(series).meters().select(*scaling.SCALER_COLUMNS),
        )

    def _catch_up(self) -> None:
        if not self.journal and self.prepared.has("hourly_loads"):
            self._adopt_preparation()
        if self.journal and self.journal[0]["scaler"] != self.prepared.version(
            "scaler"
        ):
            raise DataError(
                f"{self.prepared.root} was prepared anew after deliveries had been added to it"
            )
        super()._catch_up()

    def _apply(self, number: int, sums: DataFrame) -> None:
        """Update the tables, reading only the days around the delivery and around both ends of the previous calendar."""
        first_hour, last_hour = self.journal[number]["hours"]
        if first_hour is None:
            return
        spans = sums.groupBy("meter_id").agg(
            F.min("hour").alias("changed_from"), F.max("hour").alias("changed_to")
        )
        self.meters.merge(number, spans.withColumn("first_delivery", F.lit(number)))
        prev_calendar = self._calendar(number)
        hour_ranges = [
            (first_hour, last_hour),
            (prev_calendar.first_hour,) * 2,
            (prev_calendar.last_hour,) * 2,
        ]
        days = {
            day
            for first, last in hour_ranges
            for day in range(first // 24 - 1, last // 24 + 2)
        }
        loads = self.loads(days)
        updates = [
            partial(
                self._update_labels,
                number,
                loads,
                F.col("hour").between(first_hour, last_hour),
            ),
            partial(self._update_samples, number, loads, spans),
        ]
        run_concurrently(self.spark, updates)

    def _update_labels(self, number: int, loads: DataFrame, is_changed: Column) -> None:
        prev_calendar = self._calendar(number)
        calendar = self._calendar(number + 1)
        zero_loads = calendar.hours(self.spark).select(
            F.col("hour_index") + calendar.first_hour, F.lit(0.0)
        )
        is_stale = is_changed | ~F.col("hour").between(
            prev_calendar.first_hour, prev_calendar.last_hour
        )
        totals = (
            loads.select("hour", "load_kw")
            .union(zero_loads)
            .filter(is_stale)
            .groupBy("hour")
            .agg(total_load())
        )
        threshold = F.lit(
            preparation.stored(self.prepared, "threshold").first().threshold_kw
        )
        labelled_df = totals.withColumns(
            {
                "threshold_kw": threshold,
                "label": binarize(totals.load_total_kw, threshold),
            }
        )
        self.labels.upsert(number, labelled_df)

    def _update_samples(self, number: int, loads: DataFrame, spans: DataFrame) -> None:
        """Upsert the samples of new meters and new hours, and those whose window or target overlaps the delivery."""
        prev_calendar = self._calendar(number)
        calendar = self._calendar(number + 1)

        def is_stale(first_index: Column, last_index: Column) -> Column:
            first_hour = first_index + calendar.first_hour
            last_hour = last_index + calendar.first_hour
            is_changed = (last_hour >= F.col("changed_from")) & (
                first_hour <= F.col("changed_to") + WINDOW_HOURS
            )
            is_new = (first_hour < prev_calendar.first_hour + WINDOW_HOURS) | (
                last_hour > prev_calendar.last_hour
            )
            return (F.col("first_delivery") == number) | is_changed | is_new

        meter_spans = self.meters.read().join(spans, "meter_id", "left")
        meters = checkpoint_df(
            meter_spans.join(
                preparation.stored(self.prepared, "scaler"), "meter_id", "left"
            )
        )
        self.store.write(
            "reports/unscaled_meters",
            meters.filter("divisor IS NULL").select(self.meters.columns),
        )
        series = MeterSeries.of_meters(
            meters.fillna({"min_kw": 0.0, "divisor": 1.0}),
            meters.count(),
            loads,
            calendar,
        )
        stale_periods = series.frame.filter(
            is_stale(series.own_index, calendar.start_of(F.col("period") + 1) - 1)
        )
        windows = build_scaled_windows(
            series.with_frame(stale_periods).with_columns(
                scaled=scaling.scaled_loads()
            ),
            meter_spans.columns,
        )
        hour_index = F.col("hour_index")
        stale_windows = windows.filter(is_stale(hour_index, hour_index))
        self.samples.upsert(
            number, stale_windows.withColumn("hour", hour_index + calendar.first_hour)
        )


def add_delivery(spark: SparkSession, prepared_dir: str, files_dir: str) -> DataFrame:
    """Ingest a folder's new and changed wide-format load files into a prepared dataset and return all its samples.

    The threshold and scaler are not refitted. Meters missing from the scaler are reported and left unscaled.
    Files are identified by path and skipped if their size and modification time are unchanged. If a file
    was appended to, only the new lines are ingested. A rewritten file replaces its earlier readings, but meters
    and hours that already have samples are kept. The job fails if the dataset was originally prepared from that file.
    """
    dataset = IncrementalPreparation(Store(spark, prepared_dir))
    dataset.add_folder(files_dir)
    return dataset.read()


def extend_preparation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cuts: Sequence[str] = DELIVERY_CUTS,
) -> DataFrame:
    """Backfill a prepared dataset one delivery at a time, as ``add_delivery`` would, and return its samples.

    Each file is assigned to the first cutoff in ``cuts`` at or after its latest valid timestamp.
    The remaining files form a final delivery.
    """
    lines = read_table(spark, data_dir, "load_export_lines")
    latest_ts = F.max(F.when(F.col("status") == exports.STATUS_GOOD, F.col("ts")))
    delivery_number = F.coalesce(
        *(
            F.when(latest_ts <= timestamp_ntz_literal(cutoff), i)
            for i, cutoff in enumerate(cuts)
        ),
        F.lit(len(cuts)),
    )
    delivery_lookup = Lookup(
        exports.classify_lines(lines)
        .groupBy("file_id")
        .agg(delivery_number.alias("delivery")),
        "file_id",
    )
    dataset = IncrementalPreparation(Store(spark, output_dir))
    for delivery in range(len(cuts) + 1):
        dataset.add(
            delivery_lookup.attach(lines)
            .filter(F.col("delivery") == delivery)
            .drop("delivery")
        )
    return dataset.read()
