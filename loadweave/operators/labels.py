"""Congestion labels: a load is congested if it is strictly above a calibrated quantile."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadweave.functions.arrays import array_quantile, let_bind
from loadweave.functions.numbers import binarize, reproducible_sum
from loadweave.operators.calendar import Calendar
from loadweave.operators.hourly import hourly_means
from loadweave.operators.ordering import exact_quantiles
from loadweave.operators.series import MeterSeries
from loadweave.operators.staging import checkpoint_df

CONGESTION_QUANTILE = 0.95


@dataclass(frozen=True)
class NetworkHours:
    """Hourly total load and congestion labels for the whole network.

    ``frame`` has ``hour_index``, ``hour_ts``, ``load_total_kw``, ``label`` and the chronological
    ``split``. ``threshold_kw`` is None if there are no calibration hours.
    """

    frame: DataFrame
    calendar: Calendar
    threshold_kw: float | None

    @classmethod
    def from_readings(
        cls, readings_df: DataFrame, quantile: float = CONGESTION_QUANTILE
    ) -> "NetworkHours":
        """Build labels directly from raw readings, for when no per-meter series is needed."""
        totals_df = checkpoint_df(
            hourly_means(readings_df).groupBy("hour").agg(total_load())
        )
        calendar = Calendar.covering(totals_df)
        observed_df = totals_df.select(
            (F.col("hour") - calendar.first_hour).alias("hour_index"), "load_total_kw"
        )
        dense_df = calendar.join(
            calendar.hours(readings_df.sparkSession), observed_df, "left"
        )
        return cls._from_totals(
            dense_df.fillna(0.0, ["load_total_kw"]), calendar, quantile
        )

    @classmethod
    def from_series(
        cls, series: MeterSeries, quantile: float = CONGESTION_QUANTILE
    ) -> "NetworkHours":
        """Build labels from the meters' hourly loads."""
        totals_df = series.rows("load_kw").groupBy("hour_index").agg(total_load())
        return cls._from_totals(checkpoint_df(totals_df), series.calendar, quantile)

    @classmethod
    def _from_totals(
        cls, totals_df: DataFrame, calendar: Calendar, quantile: float
    ) -> "NetworkHours":
        hour_index = F.col("hour_index")
        calibration_df = totals_df.filter(hour_index < calendar.n_calibration)
        threshold = calibration_df.agg(F.percentile("load_total_kw", quantile)).first()[
            0
        ]
        labeled_df = totals_df.select(
            "hour_index",
            calendar.time_of(hour_index).alias("hour_ts"),
            "load_total_kw",
            binarize(F.col("load_total_kw"), F.lit(threshold)).alias("label"),
            calendar.split_of(hour_index).alias("split"),
        )
        return cls(labeled_df, calendar, threshold)

    def threshold(self) -> Column:
        """Return the threshold as a literal column named ``threshold_kw``."""
        return F.lit(self.threshold_kw).cast("double").alias("threshold_kw")

    def attach(self, df: DataFrame, *columns: str) -> DataFrame:
        """Join the given network-level columns to ``df`` on ``hour_index``."""
        return self.calendar.join(df, self.frame.select("hour_index", *columns))

    def summary(self) -> DataFrame:
        """Return a one-row summary of the threshold, its calibration period and how often it is exceeded."""
        is_calibration = F.col("hour_index") < self.calendar.n_calibration
        is_congested = F.col("label") == 1
        return self.frame.agg(
            self.threshold(),
            F.count("*").alias("n_hours"),
            F.count_if(is_calibration).alias("n_calibration"),
            F.min(F.when(is_calibration, F.col("hour_ts"))).alias("calibration_start"),
            F.max(F.when(is_calibration, F.col("hour_ts"))).alias("calibration_end"),
            F.count_if(is_congested).alias("n_congested"),
            F.count_if(is_congested & is_calibration).alias("n_congested_calibration"),
            F.min("load_total_kw").alias("min_total_kw"),
            F.max("load_total_kw").alias("max_total_kw"),
        )


def total_load() -> Column:
    """Return the ``load_total_kw`` aggregate, which gives identical results in batch and streaming jobs."""
    return reproducible_sum(F.col("load_kw")).alias("load_total_kw")


def with_meter_thresholds(
    series: MeterSeries, quantile: float = CONGESTION_QUANTILE
) -> MeterSeries:
    """Add ``threshold_kw``, the given quantile of each meter's own calibration loads."""
    loads = series.overall_non_zero(series.calibration_loads())
    return series.with_summaries(
        threshold_kw=array_quantile(loads, series.calendar.n_calibration, quantile)
    )


def compute_peak_threshold(
    series: MeterSeries, quantile: float = CONGESTION_QUANTILE
) -> float | None:
    """Compute a single threshold for all meters: the given quantile of their peak calibration loads."""
    peaks_df = series.summarise(
        value=series.overall(F.max, F.array_max(series.calibration_loads())), n=F.lit(1)
    )
    return (
        exact_quantiles(peaks_df, [quantile])[0]
        if series.calendar.n_calibration
        else None
    )


def with_meter_labels(series: MeterSeries) -> MeterSeries:
    """Add the ``label`` array, which flags the hourly loads above the meter's ``threshold_kw``."""
    labels = let_bind(
        F.col("threshold_kw"),
        lambda threshold: F.transform("load_kw", lambda kw: binarize(kw, threshold)),
    )
    return series.with_columns(label=labels)


def explode_meter_labels(series: MeterSeries) -> DataFrame:
    """Return one row per meter and hour with the load, the meter's ``threshold_kw`` and the label."""
    label = binarize(F.col("load_kw"), F.col("threshold_kw")).alias("label")
    return series.rows("load_kw", keep=["threshold_kw"]).select(
        "meter_id", "hour_ts", "load_kw", "threshold_kw", label
    )
