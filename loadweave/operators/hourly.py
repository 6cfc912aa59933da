"""Resample raw readings to hourly mean loads.

Readings are pre-aggregated per meter and hour before the shuffle, so a meter that produces a large
share of the rows does not cause skew downstream.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadweave.functions.numbers import finite_or_null
from loadweave.functions.times import epoch_hour, timestamp_ntz_literal
from loadweave.operators.series import MeterSeries

SUMS_SCHEMA = "meter_id string, hour int, kw_sum double, kw_min double, kw_max double, n_readings bigint"


def has_meter_and_time() -> Column:
    """True for a reading with a non-null ``meter_id`` and ``ts``."""
    return F.col("meter_id").isNotNull() & F.col("ts").isNotNull()


def is_late() -> Column:
    """True for a reading that arrived more than a day after it was measured."""
    return F.col("received_at") > F.col("ts") + F.expr("INTERVAL 24 HOURS")


def split_by_arrival(
    readings_df: DataFrame, cutoffs: Sequence[str]
) -> Iterator[DataFrame]:
    """Split readings into batches by ``received_at``; each of the ascending ``cutoffs`` starts a new batch.

    Readings with a null ``received_at`` go in the first batch.
    """
    received_at = F.col("received_at")
    for start, end in pairwise([None, *cutoffs, None]):
        lower_bound = (
            received_at >= timestamp_ntz_literal(start) if start else F.lit(True)
        )
        upper_bound = (
            received_at.isNull() | (received_at < timestamp_ntz_literal(end))
            if end
            else F.lit(True)
        )
        yield readings_df.filter(lower_bound & upper_bound)


def kw_or_zero() -> Column:
    """Return the ``kw`` column with null and non-finite values replaced by 0."""
    return F.coalesce(finite_or_null(F.col("kw")), F.lit(0.0))


def kw_aggregates() -> list[Column]:
    """Return the mergeable aggregates of the ``kw`` column."""
    aggs = {
        "kw_sum": F.sum("kw"),
        "kw_min": F.min("kw"),
        "kw_max": F.max("kw"),
        "n_readings": F.count("*"),
    }
    return [agg.alias(name) for name, agg in aggs.items()]


def hourly_sums(readings_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute mergeable aggregates of ``kw_or_zero``, grouped by meter, hour and any ``by`` columns."""
    hour = F.window("ts", "1 hour").start.alias("hour")
    valid_df = readings_df.filter(has_meter_and_time()).select(
        *by, "meter_id", hour, kw_or_zero().alias("kw")
    )
    return (
        valid_df.groupBy(*by, "meter_id", "hour")
        .agg(*kw_aggregates())
        .withColumn("hour", epoch_hour(F.col("hour")))
    )


def merge_sums(sums: DataFrame, *extra: Column, by: Sequence[str] = ()) -> DataFrame:
    """Merge the ``hourly_sums`` of several batches, also computing any ``extra`` aggregates."""
    return sums.groupBy(*by, "meter_id", "hour").agg(
        F.sum("kw_sum").alias("kw_sum"),
        F.min("kw_min").alias("kw_min"),
        F.max("kw_max").alias("kw_max"),
        F.sum("n_readings").alias("n_readings"),
        *extra,
    )


def with_mean_load(sums: DataFrame) -> DataFrame:
    """Replace the partial ``kw`` aggregates with the mean, ``load_kw``.

    The mean is clamped to the readings' min and max. Otherwise floating-point rounding would give
    different means for three and four readings of 0.1, and a stuck meter would appear to vary.
    """
    mean = F.least(
        F.greatest(F.col("kw_sum") / F.col("n_readings"), "kw_min"), "kw_max"
    )
    return sums.withColumn("load_kw", mean).drop("kw_sum", "kw_min", "kw_max")


def hourly_means(readings_df: DataFrame) -> DataFrame:
    """Return ``load_kw`` and ``n_readings`` for each ``meter_id`` and ``hour`` that has readings."""
    return with_mean_load(hourly_sums(readings_df))


def hourly_series(readings_df: DataFrame) -> MeterSeries:
    """Build each meter's ``load_kw`` series on the shared calendar, filling missing hours with 0."""
    return MeterSeries.from_hours(hourly_means(readings_df), load_kw=0.0)


def to_meter_series(loads_df: DataFrame) -> MeterSeries:
    """Convert a stored table of ``meter_id``, ``hour_ts`` and ``load_kw`` to a ``MeterSeries``."""
    return MeterSeries.from_hours(
        loads_df.withColumn("hour", epoch_hour(F.col("hour_ts"))), load_kw=0.0
    )
