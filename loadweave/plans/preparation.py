"""Preprocessing job that turns wide-format load files into hourly loads, labels, splits, a scaler and samples.

Each step persists its output, so an interrupted run can be resumed without the raw files. Hours and
samples are split either chronologically or by separate stratified random splits.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadweave.errors import DataError
from loadweave.functions.arrays import array_sum
from loadweave.limits import limit
from loadweave.operators import scaling, splits
from loadweave.operators.calendar import SPLITS, WINDOW_HOURS
from loadweave.operators.hourly import hourly_means, to_meter_series
from loadweave.operators.labels import CONGESTION_QUANTILE, NetworkHours
from loadweave.operators.parallel import run_concurrently, estimate_task_count
from loadweave.operators.series import MeterSeries
from loadweave.operators.splits import SEED
from loadweave.operators.windows import build_window_rows
from loadweave.sources import exports
from loadweave.sources.store import Store
from loadweave.sources.tables import read_table

SCHEMAS = {
    "hourly_loads": "meter_id string, hour_ts timestamp_ntz, load_kw double, n_readings bigint",
    "files": exports.FILES_SCHEMA,
    "labels": "hour_index int, hour_ts timestamp_ntz, load_total_kw double, label int, split string",
    "threshold": "percentile double, threshold_kw double, n_hours bigint, n_calibration bigint",
    "scaler": scaling.SCALER_SCHEMA,
    "sample_targets": "hour_index int, target_ts timestamp_ntz, label int, split string",
}
SAMPLES_SCHEMA = (
    "meter_id string, target_ts timestamp_ntz, x array<double>, y double, label int"
)


def stored(store: Store, name: str) -> DataFrame:
    """Read one of the job's output tables. Fails if the table was never fully written."""
    return store.read(name, SCHEMAS[name])


def prepare_hours(
    lines: DataFrame,
    store: Store,
    seed: int | None = SEED,
    quantile: float = CONGESTION_QUANTILE,
    cutoffs: Sequence[str] = (),
) -> MeterSeries:
    """Parse, resample, label and split the loads, and write the tables that later steps need, the scaler last.

    If ``seed`` is None, the split is chronological: by ratio, or after the two timestamps in ``cutoffs``.
    """
    classified = exports.classify_lines(lines)
    parse_tasks = [
        lambda: MeterSeries.from_hours(
            hourly_means(exports.readings(classified)), load_kw=0.0, n_readings=0
        ),
        lambda: store.write("quarantine", exports.get_rejected_lines(classified)),
        lambda: store.write("files", exports.compute_file_checksums(lines)),
    ]
    series, *_ = run_concurrently(store.spark, parse_tasks)
    if cutoffs:
        series = replace(series, calendar=series.calendar.split_after(*cutoffs))
    network = NetworkHours.from_series(series, quantile)
    loads = series.rows("load_kw", "n_readings")
    hours = network.frame
    targets = hours.filter(hours.hour_index >= WINDOW_HOURS).withColumnRenamed(
        "hour_ts", "target_ts"
    )

    def write_with_splits(name: str, df: DataFrame, key: str) -> DataFrame:
        table = store.write(
            name,
            (
                df
                if seed is None
                else splits.stratified_split(df.drop("split"), key, seed=seed)
            ),
        )
        class_report = splits.build_class_report(table)
        store.report(
            name,
            {
                "classes": class_report,
                "lacking_a_class": splits.find_splits_missing_class(class_report),
            },
        )
        splits.require_both_classes(class_report, ["train"] if seed is None else SPLITS)
        return table

    write_tasks = [
        partial(write_with_splits, "labels", hours, "hour_index"),
        partial(write_with_splits, "sample_targets", targets, "target_ts"),
        lambda: store.write(
            "hourly_loads", network.attach(loads, "load_total_kw").drop("hour_index")
        ),
        lambda: store.write(
            "threshold",
            network.summary().withColumn("percentile", F.lit(quantile * 100)),
        ),
    ]
    labels, *_ = run_concurrently(store.spark, write_tasks)
    train_loads = series.calendar.join(
        series.rows("load_kw"), labels.filter("split = 'train'"), "semi"
    )
    store.write("scaler", scaling.fit_scaler(train_loads))
    return series


def with_stored_scaling(store: Store, series: MeterSeries) -> MeterSeries:
    """Add the ``scaled`` array column using the stored scaler."""
    return scaling.with_scaled_loads(series, stored(store, "scaler"))


def read_scaled_series(store: Store) -> MeterSeries:
    """Read the stored hourly loads as a series, with the ``scaled`` array and the threshold's calibration period."""
    series = to_meter_series(stored(store, "hourly_loads"))
    n_calibration = stored(store, "threshold").first().n_calibration
    calendar = replace(
        series.calendar,
        cuts=(n_calibration, max(n_calibration, series.calendar.n_before_test)),
    )
    return with_stored_scaling(store, replace(series, calendar=calendar))


def write_scaled(store: Store, scaled: MeterSeries) -> DataFrame:
    """Write the scaled table sorted by time, both unpartitioned and partitioned by split, from a single shuffle.

    Every hour has the same row count, so equal time ranges give balanced partitions without sampling. Partitions
    are small enough to sort without spilling. If the labels can be broadcast, they are joined after the shuffle.
    """
    calendar = scaled.calendar
    labels = stored(store, "labels").drop("hour_ts")
    loads = scaled.rows("load_kw", "scaled").drop("hour_ts")
    min_tasks = min(
        math.ceil(scaled.n_meters * calendar.n_hours / limit(store.spark, "taskRows")),
        calendar.n_hours,
    )
    n_tasks = max(estimate_task_count(loads), min_tasks)
    sort_cols = ["hour_ts", "meter_id"]
    partition_id = F.expr(f"int(bigint(hour_index) * {n_tasks} div {calendar.n_hours})")
    if calendar.can_broadcast(labels):
        labelled = calendar.join(loads.repartitionById(n_tasks, partition_id), labels)
    else:
        labelled = calendar.join(loads, labels).repartitionById(n_tasks, partition_id)
    columns = [
        "meter_id",
        "hour_ts",
        "load_kw",
        "load_total_kw",
        "label",
        "split",
        "scaled",
    ]
    timestamped = labelled.withColumn("hour_ts", calendar.time_of(F.col("hour_index")))
    sorted_df = timestamped.select(columns).sortWithinPartitions(sort_cols).persist()
    try:
        store.write("scaled", sorted_df)
        return store.write(
            "scaled_by_split",
            sorted_df.sortWithinPartitions("split", *sort_cols),
            partition_by=["split"],
        )
    finally:
        sorted_df.unpersist()


def build_split_samples(store: Store, scaled: MeterSeries, split: str) -> DataFrame:
    """Build one split's samples: each meter's scaled input window ``x``, next-hour load ``y`` and the label."""
    targets = (
        stored(store, "sample_targets")
        .filter(F.col("split") == split)
        .select("hour_index", "label")
    )
    return build_window_rows(scaled, F.col("scaled"), targets=targets).drop(
        "hour_index"
    )


def read_samples(store: Store) -> DataFrame:
    """Read and union the stored samples of all splits, adding a ``split`` column."""
    split_dfs = (
        store.read(f"samples/{split}", SAMPLES_SCHEMA).withColumn("split", F.lit(split))
        for split in SPLITS
    )
    return reduce(DataFrame.unionByName, split_dfs)


def write_samples(
    store: Store, scaled: MeterSeries, names: Sequence[str] = SPLITS
) -> None:
    """Write the samples of each named split to a separate table."""
    write_tasks = [
        partial(
            store.write, f"samples/{split}", build_split_samples(store, scaled, split)
        )
        for split in names
    ]
    run_concurrently(store.spark, write_tasks)


def validate_samples(store: Store) -> None:
    """Raise ``DataError`` unless each split's samples match the class distribution of its validated targets."""
    actual = splits.build_class_report(
        read_samples(store).select("target_ts", "split", "label").distinct()
    )
    if actual != (
        expected := splits.build_class_report(stored(store, "sample_targets"))
    ):
        raise DataError(
            f"the stored samples have the classes {actual}, but their targets have {expected}"
        )


def preprocess_load_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = SEED,
    quantile: float = CONGESTION_QUANTILE,
    in_time_order: bool = False,
    train_end: str | None = None,
    val_end: str | None = None,
) -> DataFrame:
    """Preprocess wide-format load files for modelling, and return the scaled, labelled and split loads.

    A random split requires both classes in every split; a chronological one (``in_time_order``) only in train.
    ``train_end`` and ``val_end`` (inclusive) override the split ratios, and calibration then ends at ``train_end``.
    """
    cutoffs = [cutoff for cutoff in (train_end, val_end) if cutoff]
    if len(cutoffs) == 1:
        raise ValueError(
            "give both the last train hour and the last validation hour, or neither"
        )
    store = Store(spark, output_dir)
    lines = read_table(spark, data_dir, "load_export_lines")
    series = prepare_hours(
        lines, store, None if in_time_order or cutoffs else seed, quantile, cutoffs
    )
    scaled = with_stored_scaling(store, series)
    scaled_df, _ = run_concurrently(
        spark,
        [lambda: write_scaled(store, scaled), lambda: write_samples(store, scaled)],
    )
    return scaled_df


def resume_samples(spark: SparkSession, prepared_dir: str) -> DataFrame:
    """Resume writing the samples of an interrupted preprocessing run, using only its stored tables.

    Complete splits are skipped; missing and partially written ones are written. Returns one row
    per sample, with sums for reconciling its windows against the hourly totals.
    """
    store = Store(spark, prepared_dir)
    scaler = stored(store, "scaler")
    store.report("resumed_with", stored(store, "threshold").first().asDict())
    splits.require_both_classes(
        splits.build_class_report(stored(store, "labels")), ["train"]
    )
    missing_splits = [split for split in SPLITS if not store.has(f"samples/{split}")]
    if missing_splits:
        write_samples(store, read_scaled_series(store), missing_splits)
    validate_samples(store)
    window_kw = array_sum(F.col("x")) * F.col("divisor") + F.size("x") * F.col("min_kw")
    samples = (
        read_samples(store)
        .join(scaler, "meter_id")
        .withColumn("reused", ~F.col("split").isin(missing_splits))
    )
    return samples.groupBy("target_ts", "label", "split", "reused").agg(
        F.count("*").alias("n_meters"),
        F.sum(F.size("x")).alias("n_values"),
        F.sum(window_kw).alias("window_kw"),
    )
