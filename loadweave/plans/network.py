"""Diagnostic jobs for the network congestion labels: data quality, contributing meters and a forecast baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadweave.functions.arrays import let_bind
from loadweave.operators.calendar import WINDOW_HOURS
from loadweave.operators.hourly import hourly_sums
from loadweave.operators.labels import NetworkHours
from loadweave.operators.metrics import compute_classification_metrics
from loadweave.operators.series import MeterSeries
from loadweave.plans.loads import load_series
from loadweave.sources.tables import read_readings


def hour_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the hours that most meters skipped or reported twice, such as at daylight saving time transitions.

    Resampling zero-fills a skipped hour, which looks like a blackout. Each meter is compared with
    its own median reading count per reported hour, so one high-volume meter cannot skew the result.
    """
    series = MeterSeries.from_hours(
        hourly_sums(read_readings(spark, data_dir)), n_readings=0
    )
    sorted_counts = F.sort_array(series.overall_non_zero(series.own("n_readings")))
    median_count = let_bind(
        sorted_counts, lambda counts: counts[F.shiftright(F.size(counts) - 1, 1)]
    )
    by_hour = (
        series.with_summaries(usual=median_count)
        .rows("n_readings", keep=["usual"])
        .groupBy("hour_ts")
    )
    n_readings = F.col("n_readings")
    n_missing = F.count_if(n_readings == 0)
    n_doubled = F.count_if(n_readings >= 2 * F.col("usual"))
    half = series.n_meters / 2
    return by_hour.agg(
        F.sum(n_readings).alias("n_readings"),
        n_missing.alias("n_silent_meters"),
        n_doubled.alias("n_doubled_meters"),
        F.when(n_missing > half, "skipped")
        .when(n_doubled > half, "doubled")
        .otherwise("normal")
        .alias("status"),
    )


def congestion_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's excess load during congested hours and its share of the network's excess.

    The shares sum to 1. A meter that draws less during congestion has a negative share.
    """
    series = load_series(spark, data_dir)
    network = NetworkHours.from_series(series)

    def mean_for_label(label: int, load_col: str) -> Column:
        return F.avg(F.when(F.col("label") == label, F.col(load_col)))

    network_excess = network.frame.agg(
        mean_for_label(1, "load_total_kw") - mean_for_label(0, "load_total_kw")
    ).first()[0]
    meter_excess = mean_for_label(1, "load_kw") - mean_for_label(0, "load_kw")
    by_meter = network.attach(series.rows("load_kw"), "label").groupBy("meter_id")
    return by_meter.agg(
        mean_for_label(0, "load_kw").alias("normal_mean_kw"),
        mean_for_label(1, "load_kw").alias("congested_mean_kw"),
        meter_excess.alias("excess_kw"),
        F.try_divide(meter_excess, F.lit(network_excess).cast("double")).alias(
            "excess_share"
        ),
    )


def persistence_baseline(
    spark: SparkSession, data_dir: str, *, lags: Sequence[int] = (1, 24)
) -> DataFrame:
    """Evaluate a persistence baseline that predicts the label from ``lags`` hours earlier.

    Metrics are computed per lag and split, on the same target hours that the graph neural network forecasts.
    """
    network = NetworkHours.from_readings(read_readings(spark, data_dir))
    lagged_labels = network.frame.withColumn(
        "lag_hours", F.explode(F.lit(list(lags)))
    ).select(
        "lag_hours",
        (F.col("hour_index") + F.col("lag_hours")).alias("hour_index"),
        F.col("label").alias("y_pred"),
    )
    forecasts = network.attach(
        lagged_labels.filter(F.col("hour_index") >= WINDOW_HOURS), "label", "split"
    )
    return compute_classification_metrics(
        forecasts.withColumnRenamed("label", "y_true"), ["lag_hours", "split"]
    )
