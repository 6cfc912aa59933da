"""Jobs on raw meter readings: profiling, resampling, labelling, scaling, windowing and export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadweave.functions.times import timestamp_ntz_literal
from loadweave.operators import labels, profiles, scaling, splits, windows
from loadweave.operators.hourly import hourly_means, hourly_series
from loadweave.operators.labels import CONGESTION_QUANTILE, NetworkHours
from loadweave.operators.series import MeterSeries
from loadweave.sources import wide_hourly
from loadweave.sources.store import Store
from loadweave.sources.tables import read_readings

WINDOWS_SCHEMA = "meter_id string, target_ts timestamp_ntz, x array<float>, y float, label int, split string"


def load_series(spark: SparkSession, data_dir: str) -> MeterSeries:
    """Return the hourly loads of all meters. This is a job's only scan of the raw readings."""
    return hourly_series(read_readings(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each meter's missing, duplicate and late readings, and count the hours that resampling must fill."""
    return profiles.count_reading_gaps(read_readings(spark, data_dir))


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the readings per meter and clock hour, on a calendar without gaps.

    Missing values count as 0 in the mean, and hours without readings are filled with 0.
    """
    means = hourly_means(read_readings(spark, data_dir))
    return (
        MeterSeries.from_hours(means, load_kw=0.0, n_readings=0)
        .rows("load_kw", "n_readings")
        .drop("hour_index")
    )


def meter_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each meter became active, so that leading zeros are not mistaken for measured load."""
    return profiles.compute_activity_spans(load_series(spark, data_dir))


def approx_meter_thresholds(
    spark: SparkSession, data_dir: str, *, quantile: float = CONGESTION_QUANTILE
) -> DataFrame:
    """Approximate a high quantile of each meter's raw readings in a single pass, regardless of data volume."""
    return profiles.compute_approx_thresholds(read_readings(spark, data_dir), quantile)


def congestion_threshold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    quantile: float = CONGESTION_QUANTILE,
) -> DataFrame:
    """Calibrate the network's threshold on the first 70% of hours and write it to the ``threshold`` table."""
    network_hours = NetworkHours.from_readings(read_readings(spark, data_dir), quantile)
    threshold_df = network_hours.summary().withColumn(
        "percentile", F.lit(quantile * 100)
    )
    return Store(spark, output_dir).write("threshold", threshold_df).drop("percentile")


def congestion_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    quantile: float = CONGESTION_QUANTILE,
) -> DataFrame:
    """Label each hour as congested if the network's total load exceeds the calibrated threshold."""
    network_hours = NetworkHours.from_readings(read_readings(spark, data_dir), quantile)
    labels_df = network_hours.frame.select(
        "hour_ts", "load_total_kw", network_hours.threshold(), "label"
    )
    return Store(spark, output_dir).write("labels", labels_df)


def meter_quantile_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    quantile: float = CONGESTION_QUANTILE,
) -> DataFrame:
    """Label each meter-hour against a quantile of that meter's own calibration loads."""
    store = Store(spark, output_dir)
    series = labels.with_meter_thresholds(load_series(spark, data_dir), quantile)
    store.write("thresholds", series.meters().select("meter_id", "threshold_kw"))
    return store.write("labels", labels.explode_meter_labels(series))


def peak_quantile_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    quantile: float = CONGESTION_QUANTILE,
) -> DataFrame:
    """Label each meter-hour against a global threshold: a quantile of all meters' calibration peaks."""
    store = Store(spark, output_dir)
    series = load_series(spark, data_dir)
    threshold = labels.compute_peak_threshold(series, quantile)
    row = {"percentile": quantile * 100, "threshold_kw": threshold}
    store.write_rows("threshold", [row], "percentile double, threshold_kw double")
    series_with_threshold = series.with_columns(
        threshold_kw=F.lit(threshold).cast("double")
    )
    return store.write("labels", labels.explode_meter_labels(series_with_threshold))


def minmax_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write each meter's min-max scaler, and report how far later loads drift outside the fitted range."""
    store = Store(spark, output_dir)
    scaler = store.write(
        "scaler", scaling.compute_scaler_drift(load_series(spark, data_dir))
    )
    ranges = scaler.agg(
        F.min(F.col("scaled_min") * F.col("divisor") + F.col("min_kw")).alias("min_kw"),
        F.max(F.col("scaled_max") * F.col("divisor") + F.col("min_kw")).alias("max_kw"),
        F.min("scaled_min").alias("scaled_min"),
        F.max("scaled_max").alias("scaled_max"),
    )
    store.report("load_range", ranges.first().asDict())
    return scaler


def minmax_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write the scaler, then write the scaled hourly loads with totals and labels, partitioned by split."""
    store = Store(spark, output_dir)
    series = load_series(spark, data_dir)
    scaler = store.write(
        "scaler",
        scaling.with_fitted_scaler(series).meters().select(*scaling.SCALER_COLUMNS),
    )
    scaled_df = scaling.with_scaled_loads(series, scaler).rows("scaled")
    labelled_df = NetworkHours.from_series(series).attach(
        scaled_df, "load_total_kw", "label", "split"
    )
    return store.write("scaled", labelled_df.drop("hour_index"), partition_by=["split"])


def sliding_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build 24-hour sliding windows over each meter's scaled loads, with the next hour's load and label."""
    series = load_series(spark, data_dir)
    samples = windows.build_scaled_windows(scaling.with_scaled_loads(series))
    labelled_df = NetworkHours.from_series(series).attach(samples, "label", "split")
    return Store(spark, output_dir).write(
        "windows", labelled_df.drop("hour_index"), partition_by=["split"]
    )


def lag_features(
    spark: SparkSession, data_dir: str, *, quantile: float = CONGESTION_QUANTILE
) -> DataFrame:
    """Build lags and rolling statistics per meter and hour, using only earlier hours."""
    features = windows.build_lag_features(load_series(spark, data_dir), quantile)
    return features.select("meter_id", "target_ts", *windows.LAG_COLUMNS, "label")


def split_chronological(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the hours 70/15/15 chronologically, so that no future data leaks into training."""
    store = Store(spark, output_dir)
    series = load_series(spark, data_dir)
    hours_df = NetworkHours.from_series(series).frame
    loads = series.rows("load_kw").withColumn(
        "split", series.calendar.split_of(F.col("hour_index"))
    )
    store.write(
        "loads",
        loads.drop("hour_index"),
        partition_by=["split"],
        order_by=["hour_ts", "meter_id"],
    )
    class_counts = splits.build_class_report(hours_df)
    store.report(
        "classes",
        {
            "counts": class_counts,
            "lacking_a_class": splits.find_splits_missing_class(class_counts),
        },
    )
    return hours_df.select(
        "hour_ts", F.col("hour_index").cast("long"), "split", "label"
    )


def split_by_dates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_end: str = "2023-03-19 23:00",
    val_end: str = "2023-03-26 23:00",
) -> DataFrame:
    """Write the hourly loads partitioned by split and return summary statistics per split and meter.

    ``train_end`` and ``val_end`` are inclusive.
    """
    hour = F.col("hour_ts")
    split = (
        F.when(hour <= timestamp_ntz_literal(train_end), "train")
        .when(hour <= timestamp_ntz_literal(val_end), "val")
        .otherwise("test")
    )
    loads = (
        load_series(spark, data_dir)
        .rows("load_kw")
        .select("meter_id", "hour_ts", "load_kw", split.alias("split"))
    )
    stored_df = Store(spark, output_dir).write("loads", loads, partition_by=["split"])
    return stored_df.groupBy("split", "meter_id").agg(
        F.count("*").alias("n_hours"),
        F.min(hour).alias("first_hour"),
        F.max(hour).alias("last_hour"),
        F.avg("load_kw").alias("mean_kw"),
        F.max("load_kw").alias("max_kw"),
    )


def hourly_wide_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    meters_per_file: int = wide_hourly.METERS_PER_FILE,
) -> DataFrame:
    """Export the hourly loads as wide-format gzip CSV for other tools, then read the export back and return it."""
    path = wide_hourly.write_wide(
        Store(spark, output_dir), "wide", load_series(spark, data_dir), meters_per_file
    )
    return wide_hourly.read_wide_by_hour(spark, path)


def flat_window_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    meters_per_line: int = 32,
) -> DataFrame:
    """Export the 24-hour samples as text lines of numbers, partitioned by split and sorted by time."""
    blocks = windows.build_scaled_text_blocks(
        scaling.with_scaled_loads(load_series(spark, data_dir)), meters_per_line
    )
    Store(spark, output_dir).export(
        "flat_windows",
        windows.format_sorted_window_lines(blocks),
        "text",
        partition_by=["split"],
    )
    return windows.format_window_lines(blocks)
