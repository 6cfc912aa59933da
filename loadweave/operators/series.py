"""Hourly values stored as one row per meter and period, with one array element per hour.

Most operations on hourly loads (scaling, thresholds, windows, screening) are per meter, and this
layout makes them plain projections. Each array starts with a lookback of the 24 hours before its period,
so windows can be built from a single row. Array length is bounded regardless of the calendar's length.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadweave.functions.arrays import let_bind
from loadweave.operators.calendar import WINDOW_HOURS, Calendar, period_hours
from loadweave.operators.joins import Lookup
from loadweave.operators.ordering import number_rows
from loadweave.operators.parallel import repartition_by_keys
from loadweave.operators.staging import checkpoint_df, staged

_SERIES_KEY = ("meter_id", "period")


@dataclass(frozen=True)
class MeterSeries:
    """Hourly series of at most ``n_meters`` meters. ``frame`` has a row of arrays per ``meter_id`` and ``period``."""

    frame: DataFrame
    calendar: Calendar
    n_meters: int

    @classmethod
    def from_hours(
        cls, hourly_df: DataFrame, **fill_values: float | None
    ) -> "MeterSeries":
        """Build a series from one row per ``meter_id`` and ``hour`` number, on a calendar spanning those hours.

        Each keyword names a column to collect into an array and gives its fill value for missing hours.
        """
        spans = staged(_collect_spans(hourly_df, fill_values))
        *bounds, n_meters = spans.agg(
            F.min("first_hour"), F.max("last_hour"), F.count_distinct("meter_id")
        ).first()
        calendar = Calendar.between(hourly_df.sparkSession, *bounds)
        if len(calendar.periods) > 1:
            missing = _explode_periods(
                spans.select("meter_id").distinct(), calendar
            ).join(spans, list(_SERIES_KEY), "anti")
            spans = spans.unionByName(
                checkpoint_df(repartition_by_keys(missing, *_SERIES_KEY)),
                allowMissingColumns=True,
            )
        return cls(_pad_spans(spans, calendar, fill_values), calendar, n_meters)

    @classmethod
    def of_meters(
        cls, meters: DataFrame, n_meters: int, loads: DataFrame, calendar: Calendar
    ) -> "MeterSeries":
        """Build a ``load_kw`` series for exactly these meters and hours, keeping meter columns and zero-filling gaps."""
        fill_values = {"load_kw": 0.0}
        spans = _collect_spans(
            loads.filter(
                F.col("hour").between(calendar.first_hour, calendar.last_hour)
            ),
            fill_values,
        )
        meter_periods = _explode_periods(meters, calendar).join(
            spans.hint("merge"), list(_SERIES_KEY), "left"
        )
        return cls(_pad_spans(meter_periods, calendar, fill_values), calendar, n_meters)

    @property
    def is_cut(self) -> bool:
        """Whether each meter's series is split across multiple rows."""
        return len(self.calendar.periods) > 1

    @property
    def first_index(self) -> Column:
        """The ``hour_index`` of the first element of a row's arrays, including the lookback."""
        return (
            self.calendar.start_of(F.col("period"), WINDOW_HOURS)
            if self.is_cut
            else F.lit(0)
        )

    @property
    def own_index(self) -> Column:
        """The ``hour_index`` of the first element after the lookback."""
        return self.calendar.start_of(F.col("period")) if self.is_cut else F.lit(0)

    def own(self, array_col: str, end: int | None = None) -> Column:
        """Return the array without its lookback, optionally truncated at hour index ``end`` (exclusive)."""
        if end is None and not self.is_cut:
            return F.col(array_col)
        length = F.greatest(
            (self.calendar.n_hours if end is None else end) - self.own_index, F.lit(0)
        )
        return F.slice(array_col, self.own_index - self.first_index + 1, length)

    def calibration_loads(self) -> Column:
        """Return the row's loads that may be used for fitting, excluding the lookback."""
        return self.own("load_kw", self.calendar.n_calibration)

    def overall(
        self, agg_func: Callable[[Column], Column], row_value: Column
    ) -> Column:
        """Aggregate a per-row value over all rows of a meter, for use in ``summarise`` and ``with_summaries``."""
        return agg_func(row_value) if self.is_cut else row_value

    def overall_non_zero(self, values: Column) -> Column:
        """Collect a meter's non-zero elements via ``overall``. The size is bounded by its hours with readings."""
        return self.overall(
            lambda arrays: F.flatten(F.collect_list(arrays)), F.array_remove(values, 0)
        )

    def summarise(self, *keep: str, **summaries: Column) -> DataFrame:
        """Return one row per meter with the per-meter ``keep`` columns and expressions over ``overall`` values."""
        summary_cols = [summary.alias(name) for name, summary in summaries.items()]
        keys = ["meter_id", *keep]
        return (
            self.frame.groupBy(*keys).agg(*summary_cols)
            if self.is_cut
            else self.frame.select(*keys, *summary_cols)
        )

    def with_summaries(self, **summaries: Column) -> "MeterSeries":
        """Add the per-meter results of ``summarise`` to every row of that meter."""
        if not self.is_cut:
            return self.with_columns(**summaries)
        return self.joined_with(checkpoint_df(self.summarise(**summaries)))

    def meters(self) -> DataFrame:
        """Return one row per meter, for reading its id and per-meter columns."""
        return self.frame.filter(F.col("period") == self.calendar.periods.start)

    def with_frame(self, df: DataFrame) -> "MeterSeries":
        """Return a copy on the same calendar backed by ``df``, which may have different columns or fewer meters."""
        return replace(self, frame=df)

    def with_columns(self, **columns: Column) -> "MeterSeries":
        """Add array or per-meter columns."""
        return self.with_frame(self.frame.withColumns(columns))

    def joined_with(self, lookup_df: DataFrame, key: str = "meter_id") -> "MeterSeries":
        """Inner join with a materialised lookup table that has one row per ``key``."""
        return self.with_frame(Lookup(lookup_df, key, stored=True).attach(self.frame))

    def with_positions(self) -> "MeterSeries":
        """Add each meter's zero-based ``position``, ordered by ``meter_id``."""
        positions, n_meters = number_rows(
            self.meters().select("meter_id"), ["meter_id"], "position"
        )
        return replace(self.joined_with(positions), n_meters=n_meters)

    def rows(
        self, *array_cols: str, keep: Sequence[str] = (), key: str = "meter_id"
    ) -> DataFrame:
        """Explode the arrays into one row per ``key`` and hour, with ``hour_index`` and ``hour_ts``."""
        zipped = F.arrays_zip(*(self.own(name).alias(name) for name in array_cols))
        exploded = self.frame.select(
            key, "period", *keep, F.posexplode(zipped).alias("place", "hour")
        )
        index = self.own_index + F.col("place")
        hour_ts = self.calendar.time_of(index).alias("hour_ts")
        return exploded.select(key, index.alias("hour_index"), hour_ts, "hour.*", *keep)


def _explode_periods(meters: DataFrame, calendar: Calendar) -> DataFrame:
    return meters.withColumn(
        "period",
        F.explode(F.sequence(F.lit(calendar.periods[0]), F.lit(calendar.periods[-1]))),
    )


def _collect_spans(
    hourly_df: DataFrame, fill_values: dict[str, float | None]
) -> DataFrame:
    """Collect gap-filled arrays per meter and period, covering that group's ``first_hour`` to ``last_hour``.

    The input is already unique per meter and hour, so group size is bounded by the period length plus the lookback.
    """
    period_length = period_hours(hourly_df.sparkSession)
    first_period, last_period = (
        F.floor((F.col("hour") + offset) / period_length).cast("int")
        for offset in (0, WINDOW_HOURS)
    )
    sorted_entries = F.sort_array(F.collect_list(F.struct("hour", *fill_values)))
    with_period = hourly_df.withColumn(
        "period", F.explode(F.sequence(first_period, last_period))
    )
    grouped = (
        repartition_by_keys(with_period, *_SERIES_KEY)
        .groupBy(*_SERIES_KEY)
        .agg(sorted_entries.alias("entries"))
    )
    entries = F.col("entries")

    def gap_before(index: Column) -> Column:
        return F.get(entries, index)["hour"] - entries[index - 1]["hour"] - 1

    def fill_gaps(name: str, fill_value: Column) -> Column:
        def pad_run(ends: Column, end: Column, run_index: Column) -> Column:
            start = F.coalesce(F.get(ends, run_index - 1), F.lit(0))
            padding = F.array_repeat(fill_value, F.coalesce(gap_before(end), F.lit(0)))
            return F.concat(F.slice(entries, start + 1, end - start)[name], padding)

        return let_bind(
            F.col("ends"),
            lambda ends: F.flatten(
                F.transform(ends, lambda end, i: pad_run(ends, end, i))
            ),
        )

    run_ends = F.filter(
        F.sequence(F.lit(1), F.size(entries)),
        lambda index: ~gap_before(index).eqNullSafe(0),
    )
    return grouped.withColumn("ends", run_ends).select(
        *_SERIES_KEY,
        F.element_at(entries, 1)["hour"].alias("first_hour"),
        F.element_at(entries, -1)["hour"].alias("last_hour"),
        *(
            fill_gaps(name, F.lit(fill_value)).alias(name)
            for name, fill_value in fill_values.items()
        ),
    )


def _pad_spans(
    spans: DataFrame, calendar: Calendar, fill_values: dict[str, float | None]
) -> DataFrame:
    """Pad the arrays from ``_collect_spans`` to the full period plus lookback. Null arrays are filled entirely."""
    period = F.col("period")
    start = calendar.start_of(period, WINDOW_HOURS)
    end = calendar.start_of(period + 1)
    n_before = F.col("first_hour") - calendar.first_hour - start
    n_after = end - (F.col("last_hour") - calendar.first_hour + 1)

    def pad_array(name: str, fill_value: Column) -> Column:
        padded = F.concat(
            F.array_repeat(fill_value, n_before),
            name,
            F.array_repeat(fill_value, n_after),
        )
        return F.coalesce(padded, F.array_repeat(fill_value, end - start))

    arrays = {
        name: pad_array(name, F.lit(fill_value))
        for name, fill_value in fill_values.items()
    }
    return (
        spans.filter(period < calendar.periods.stop)
        .withColumns(arrays)
        .drop("first_hour", "last_hour")
    )
