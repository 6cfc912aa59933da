"""Per-meter profiles of data quality and activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadweave.functions.arrays import array_sum, sum_squared_deviations
from loadweave.functions.numbers import finite_or_null, is_finite
from loadweave.functions.times import epoch_day, epoch_hour
from loadweave.operators.hourly import is_late
from loadweave.operators.scaling import load_range
from loadweave.operators.series import MeterSeries
from loadweave.operators.staging import checkpoint_df

# Bounds the relative rank error of percentile_approx at 1 / 1000.
_SKETCH_ACCURACY = 1000


def count_reading_gaps(readings: DataFrame) -> DataFrame:
    """Count missing, duplicate and late readings per meter, along with hours that have no readings.

    Aggregates in stages (timestamp, day, meter) so that no stage holds all rows of a high-volume
    meter. The hours with readings in each day are tracked as an integer bitmask.
    """
    count_cols = ("n_rows", "n_no_time", "n_missing_kw", "n_late", "n_repeats")
    sum_aggs = [F.sum(name).alias(name) for name in count_cols]
    per_timestamp = (
        readings.filter(F.col("meter_id").isNotNull())
        .groupBy("meter_id", "ts")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(finite_or_null(F.col("kw")).isNull()).alias("n_missing_kw"),
            F.count_if(is_late()).alias("n_late"),
        )
        .withColumn(
            "n_no_time", F.when(F.col("ts").isNull(), F.col("n_rows")).otherwise(0)
        )
        .withColumn(
            "n_repeats", F.when(F.col("ts").isNull(), 0).otherwise(F.col("n_rows") - 1)
        )
    )
    hour = epoch_hour(F.col("ts"))
    per_day = per_timestamp.groupBy("meter_id", epoch_day(F.col("ts"))).agg(
        *sum_aggs,
        F.bit_count(F.bit_or(F.expr("shiftleft(1, hour(ts))"))).alias("n_filled"),
        F.min(hour).alias("first"),
        F.max(hour).alias("last"),
    )
    n_filled = F.coalesce(F.sum("n_filled"), F.lit(0)).alias("n_filled")
    span_aggs = F.min("first").alias("first"), F.max("last").alias("last")
    per_meter = checkpoint_df(
        per_day.groupBy("meter_id").agg(*sum_aggs, n_filled, *span_aggs)
    )
    n_hours = per_meter.agg(
        F.coalesce(F.max("last") - F.min("first") + 1, F.lit(0))
    ).scalar()
    return per_meter.select(
        "meter_id", *count_cols, (n_hours - F.col("n_filled")).alias("n_empty_hours")
    )


def compute_activity_spans(series: MeterSeries) -> DataFrame:
    """Return each meter's first and last hour with a non-zero load, and its mean load over that span."""
    calendar = series.calendar
    flagged = series.with_columns(
        active=F.transform(series.own("load_kw"), lambda load: load != 0)
    )
    flag_arrays = F.col("active"), F.reverse("active")
    from_start, from_end = (
        F.nullif(F.array_position(flags, True), F.lit(0)) for flags in flag_arrays
    )
    spans = flagged.summarise(
        first=series.overall(F.min, series.own_index + from_start - 1),
        last=series.overall(F.max, series.own_index + F.size("active") - from_end),
        total=series.overall(F.sum, array_sum(series.own("load_kw"))),
    )
    first, last = F.col("first"), F.col("last")
    n_leading = F.coalesce(first, F.lit(calendar.n_hours))
    return spans.select(
        "meter_id",
        calendar.time_of(first).alias("first_active_ts"),
        calendar.time_of(last).alias("last_active_ts"),
        n_leading.alias("n_leading_hours"),
        (F.col("total") / (last - first + 1)).alias("active_mean_kw"),
        (n_leading >= calendar.n_calibration).alias("idle_in_calibration"),
    )


def _has_variance(series: MeterSeries) -> Column:
    min_load, max_load = load_range(series, series.calibration_loads())
    return F.coalesce(min_load < max_load, F.lit(False))


def compute_variance_screen(series: MeterSeries) -> DataFrame:
    """Compute the mean and sample standard deviation of each meter's calibration loads.

    ``kept`` flags non-constant meters. ``std_kw`` is exactly 0 for constant loads and null for fewer than two values.
    """
    loads = series.calibration_loads()
    count = F.lit(series.calendar.n_calibration)
    with_mean = series.with_summaries(
        mean_kw=F.try_divide(series.overall(F.sum, array_sum(loads)), count)
    )
    sum_squares = series.overall(F.sum, sum_squared_deviations(loads, F.col("mean_kw")))
    stddev = F.when(
        _has_variance(series), F.sqrt(F.try_divide(sum_squares, count - 1))
    ).when(count > 1, 0.0)
    return with_mean.summarise("mean_kw", std_kw=stddev, kept=_has_variance(series))


def filter_varying_meters(series: MeterSeries) -> MeterSeries:
    """Keep only the meters that ``compute_variance_screen`` flags as ``kept``."""
    return series.with_frame(
        series.with_summaries(kept=_has_variance(series))
        .frame.filter("kept")
        .drop("kept")
    )


def compute_approx_thresholds(readings: DataFrame, quantile: float) -> DataFrame:
    """Approximate a quantile of each meter's raw readings with mergeable sketches; count and maximum are exact."""
    valid_readings = readings.filter(
        F.col("meter_id").isNotNull() & is_finite(F.col("kw"))
    )
    return valid_readings.groupBy("meter_id").agg(
        F.count("*").alias("n_values"),
        F.max("kw").alias("max_kw"),
        F.percentile_approx("kw", quantile, _SKETCH_ACCURACY).alias("threshold_kw"),
    )
