"""Per-meter min-max scaling, fitted on training hours only.

The scaler is a plain table. A meter that is constant in training gets a divisor of 1. Values are
not clipped, so later loads may fall outside [0, 1].
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadweave.functions.arrays import let_bind
from loadweave.operators.series import MeterSeries

SCALER_SCHEMA = "meter_id string, min_kw double, max_kw double, divisor double"
SCALER_COLUMNS = ("meter_id", "min_kw", "max_kw", "divisor")


def _scaler_divisor() -> Column:
    return F.when(
        F.col("max_kw") > F.col("min_kw"), F.col("max_kw") - F.col("min_kw")
    ).otherwise(1.0)


def scale(load: Column) -> Column:
    """Min-max scale a load. Requires the scaler columns in the same row."""
    return (load - F.col("min_kw")) / F.col("divisor")


def load_range(series: MeterSeries, loads: Column) -> tuple[Column, Column]:
    """Return each meter's minimum and maximum load as ``MeterSeries.overall`` expressions."""
    return series.overall(F.min, F.array_min(loads)), series.overall(
        F.max, F.array_max(loads)
    )


def with_fitted_scaler(series: MeterSeries) -> MeterSeries:
    """Add the scaler columns, fitted on the calibration hours. The result is empty if there are no such hours."""
    min_load, max_load = load_range(series, series.calibration_loads())
    fitted = series.with_summaries(min_kw=min_load, max_kw=max_load).with_columns(
        divisor=_scaler_divisor()
    )
    return fitted.with_frame(
        fitted.frame.filter(F.lit(series.calendar.n_calibration > 0))
    )


def fit_scaler(train_df: DataFrame) -> DataFrame:
    """Fit the scaler table on arbitrary training hours, given as rows of ``meter_id`` and ``load_kw``."""
    ranges = train_df.groupBy("meter_id").agg(
        F.min("load_kw").alias("min_kw"), F.max("load_kw").alias("max_kw")
    )
    return ranges.withColumn("divisor", _scaler_divisor())


def scaled_loads() -> Column:
    """Min-max scale the ``load_kw`` array. Requires the scaler columns in the same row."""
    return let_bind(
        F.struct("min_kw", "divisor"),
        lambda scaler: F.transform(
            "load_kw", lambda load: (load - scaler["min_kw"]) / scaler["divisor"]
        ),
    )


def with_scaled_loads(
    series: MeterSeries, scaler: DataFrame | None = None
) -> MeterSeries:
    """Add the ``scaled`` array, using a stored scaler if given and otherwise fitting one on the calibration hours."""
    fitted = (
        with_fitted_scaler(series) if scaler is None else series.joined_with(scaler)
    )
    return fitted.with_columns(scaled=scaled_loads())


def compute_scaler_drift(series: MeterSeries) -> DataFrame:
    """Return the fitted scaler with each meter's scaled minimum, scaled maximum and count of out-of-range loads."""
    loads = series.own("load_kw")
    n_outside = let_bind(
        F.struct("min_kw", "max_kw"),
        lambda scaler: F.size(
            F.filter(
                loads, lambda load: ~load.between(scaler["min_kw"], scaler["max_kw"])
            )
        ),
    )
    min_load, max_load = load_range(series, loads)
    return with_fitted_scaler(series).summarise(
        *SCALER_COLUMNS[1:],
        scaled_min=scale(min_load),
        scaled_max=scale(max_load),
        n_outside=series.overall(F.sum, n_outside).cast("long"),
    )
