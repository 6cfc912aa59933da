"""Prepare per-meter samples under configurable congestion labelling schemes."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadweave.errors import DataError
from loadweave.functions.numbers import binarize
from loadweave.operators import labels, scaling, splits
from loadweave.operators.calendar import Calendar
from loadweave.operators.hourly import hourly_means
from loadweave.operators.labels import CONGESTION_QUANTILE, NetworkHours
from loadweave.operators.parallel import run_concurrently
from loadweave.operators.series import MeterSeries
from loadweave.operators.windows import build_window_rows
from loadweave.sources import exports
from loadweave.sources.store import Store
from loadweave.sources.tables import read_table

# A scheme returns the series with a ``threshold_kw`` per meter, and a function that adds ``label`` to meter-hour rows.
Labelling = tuple[MeterSeries, Callable[[DataFrame], DataFrame]]


def _label_by_meter_load(rows: DataFrame) -> DataFrame:
    return rows.withColumn("label", binarize(F.col("load_kw"), F.col("threshold_kw")))


def _label_per_node_quantile(series: MeterSeries, quantile: float) -> Labelling:
    return labels.with_meter_thresholds(series, quantile), _label_by_meter_load


def _label_global_from_node_max(series: MeterSeries, quantile: float) -> Labelling:
    return (
        series.with_columns(
            threshold_kw=F.lit(labels.compute_peak_threshold(series, quantile))
        ),
        _label_by_meter_load,
    )


def _label_network_total(series: MeterSeries, quantile: float) -> Labelling:
    network_hours = NetworkHours.from_series(series, quantile)
    return series.with_columns(
        threshold_kw=network_hours.threshold()
    ), lambda rows: network_hours.attach(rows, "label")


SCHEMES = {
    "per_node_quantile": _label_per_node_quantile,
    "global_from_node_max": _label_global_from_node_max,
    "network_total": _label_network_total,
}


def _prepare_scheme(
    scaled: MeterSeries, store: Store, scheme: str, quantile: float
) -> DataFrame:
    """Write one scheme's thresholds, labels and samples, report the class counts and return the samples."""
    series, add_labels = SCHEMES[scheme](scaled, quantile)
    split_col = series.calendar.split_of(F.col("hour_index")).alias("split")
    scheme_col = F.lit(scheme).alias("scheme")
    thresholds = series.meters().select(
        scheme_col, F.lit(quantile).alias("quantile"), "meter_id", "threshold_kw"
    )
    store.write("thresholds", thresholds)
    labelled_df = add_labels(series.rows("load_kw", keep=["threshold_kw"]))
    store.write(
        "labels",
        labelled_df.select(
            "meter_id", "hour_ts", split_col, "load_kw", "threshold_kw", "label"
        ),
    )

    zipped_loads = F.arrays_zip(
        F.col("scaled").cast("array<float>").alias("scaled"), "load_kw"
    )
    windows = build_window_rows(
        series, zipped_loads, ["meter_id", "threshold_kw"]
    ).withColumn("load_kw", F.col("y.load_kw"))
    value_columns = (
        F.col("x.scaled").alias("x"),
        F.col("y.scaled").alias("y"),
        "load_kw",
        "threshold_kw",
        "label",
    )
    rows = add_labels(windows).select(
        scheme_col, "meter_id", "target_ts", split_col, *value_columns
    )
    samples = store.write("samples", rows, partition_by=["split"])
    class_counts = splits.build_class_report(samples)
    empty_splits = [
        split_name
        for split_name, counts in class_counts.items()
        if not any(counts.values())
    ]
    splits_missing_class = splits.find_splits_missing_class(class_counts)
    store.report(
        "samples",
        {
            "classes": class_counts,
            "empty": empty_splits,
            "lacking_a_class": splits_missing_class,
        },
    )
    return samples


def prepare_by_label_scheme(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schemes: Sequence[str] = ("per_node_quantile", "global_from_node_max"),
    quantile: float = CONGESTION_QUANTILE,
    train_end: str = "2023-03-19 23:00",
    val_end: str = "2023-03-26 23:00",
) -> DataFrame:
    """Build labelled 24-hour samples per meter from wide-format load files for each scheme, split by date.

    A meter-hour is congested if its load exceeds the quantile of that meter's training loads (per_node_quantile)
    or of all meters' training peaks (global_from_node_max), or if the network total exceeds the quantile of the
    training totals (network_total). The files are parsed and scaled once; each scheme writes to its own subfolder.
    """
    if not schemes or set(schemes) - set(SCHEMES):
        raise ValueError(f"the schemes must be among {list(SCHEMES)}, not {schemes}")
    if not 0 <= quantile <= 1:
        raise ValueError(f"the quantile must lie between 0 and 1, not {quantile}")
    Calendar(0, 0).split_after(train_end, val_end)

    store = Store(spark, output_dir)
    lines = exports.classify_lines(read_table(spark, data_dir, "load_export_lines"))
    store.write("quarantine", exports.get_rejected_lines(lines))
    series = MeterSeries.from_hours(
        hourly_means(exports.readings(lines)), load_kw=0.0, n_readings=0
    )
    series = replace(series, calendar=series.calendar.split_after(train_end, val_end))
    if not series.calendar.n_calibration:
        raise DataError(f"there are no train hours up to {train_end}")
    store.write("hourly_loads", series.rows("load_kw", "n_readings").drop("hour_index"))
    scaler = store.write(
        "scaler",
        scaling.with_fitted_scaler(series).meters().select(*scaling.SCALER_COLUMNS),
    )
    scaled = scaling.with_scaled_loads(series, scaler)
    tasks = [
        partial(_prepare_scheme, scaled, store.child(scheme), scheme, float(quantile))
        for scheme in dict.fromkeys(schemes)
    ]
    return reduce(DataFrame.union, run_concurrently(spark, tasks))
