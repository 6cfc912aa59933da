"""Sliding windows over the 24 hours before a target hour, and features derived from them."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadweave.functions.arrays import let_bind, long_array
from loadweave.functions.numbers import sum_columns, binarize
from loadweave.limits import limit, parallelism
from loadweave.operators.calendar import WINDOW_HOURS
from loadweave.operators.labels import CONGESTION_QUANTILE, with_meter_thresholds
from loadweave.operators.parallel import repartition_by_keys
from loadweave.operators.series import MeterSeries
from loadweave.operators.staging import checkpoint_df

LAG_COLUMNS = ("lag_1", "lag_2", "lag_24", "mean_24", "std_24", "min_24", "max_24")

# A series is first split into chunks of this many targets, so that no exploded row carries the full array.
_TARGETS_PER_CHUNK = 48
# Hour ranges with fewer targets overlap so much that sorting the formatted lines is no more expensive.
_MIN_TARGETS_PER_RANGE = 8


def build_window_chunks(
    series: MeterSeries, values: Column, keep_cols: Sequence[str]
) -> DataFrame:
    """Split ``values`` into overlapping chunks. A ``piece`` holds the window before ``first_target``, then its targets."""
    calendar = series.calendar
    max_targets = min(calendar.n_hours - WINDOW_HOURS, calendar.period_hours)

    def to_chunks(array: Column) -> Column:
        starts = long_array(range(0, max_targets, _TARGETS_PER_CHUNK)).cast(
            "array<int>"
        )
        return F.transform(
            starts,
            lambda start: F.slice(array, start + 1, WINDOW_HOURS + _TARGETS_PER_CHUNK),
        )

    chunks = series.frame.select(
        *keep_cols,
        "period",
        F.posexplode(let_bind(values, to_chunks)).alias("piece_no", "piece"),
    )
    first_target = (
        series.first_index + F.col("piece_no") * _TARGETS_PER_CHUNK + WINDOW_HOURS
    )
    return chunks.filter(F.size("piece") > WINDOW_HOURS).select(
        *keep_cols, first_target.alias("first_target"), "piece"
    )


def build_window_rows(
    series: MeterSeries,
    values: Column,
    keep_cols: Sequence[str] = ("meter_id",),
    targets: DataFrame | None = None,
) -> DataFrame:
    """Return one row per series and target hour that is preceded by a full window.

    ``x`` holds the window's ``values``, oldest first, and ``y`` the value at the target hour, which is
    identified by ``hour_index`` and ``target_ts``. If ``targets`` is given, windows are built only for its
    hours, and its other columns are included in the result.
    """
    calendar, offset = series.calendar, F.col("place")
    offsets = F.explode(F.sequence(F.lit(WINDOW_HOURS), F.size("piece") - 1))
    hours = build_window_chunks(series, values, keep_cols).withColumn("place", offsets)
    hours = hours.withColumn(
        "hour_index", F.col("first_target") + offset - WINDOW_HOURS
    )
    return (hours if targets is None else calendar.join(hours, targets)).select(
        *keep_cols,
        "hour_index",
        calendar.time_of(F.col("hour_index")).alias("target_ts"),
        F.slice("piece", offset - WINDOW_HOURS + 1, WINDOW_HOURS).alias("x"),
        F.col("piece")[offset].alias("y"),
        *([] if targets is None else targets.drop("hour_index").columns),
    )


def build_hour_windows(hours: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Given one row per ``hour_index``, return each index preceded by 24 hours, with their values oldest first."""
    hour = F.col("hour_index")
    exploded = hours.withColumn(
        "target", F.explode(F.sequence(hour + 1, hour + WINDOW_HOURS))
    )
    window = F.sort_array(F.collect_list(F.struct(hour, value_col)))[value_col]
    return (
        exploded.groupBy("target")
        .agg(window)
        .toDF("hour_index", output_col)
        .filter(F.size(output_col) == WINDOW_HOURS)
    )


def build_scaled_windows(
    series: MeterSeries, keep_cols: Sequence[str] = ("meter_id",)
) -> DataFrame:
    """Build the model input: ``build_window_rows`` over the scaled loads in single precision."""
    return build_window_rows(series, F.col("scaled").cast("array<float>"), keep_cols)


def build_lag_features(
    series: MeterSeries, quantile: float = CONGESTION_QUANTILE
) -> DataFrame:
    """Compute lags and rolling statistics of unscaled loads, labelled using each meter's threshold."""
    windows = build_window_rows(
        with_meter_thresholds(series, quantile),
        F.col("load_kw"),
        ["meter_id", "threshold_kw"],
    )
    # Unrolling the mean is fastest. Unrolling the sum of squares too would generate too much code to compile.
    lags = [F.get("x", position) for position in range(WINDOW_HOURS)]
    sum_squares = F.aggregate(
        "x", F.lit(0.0), lambda acc, load: acc + F.pow(load - F.col("mean_24"), 2)
    )
    features = {
        "lag_1": lags[-1],
        "lag_2": lags[-2],
        "lag_24": lags[-24],
        "mean_24": sum_columns(lags) / WINDOW_HOURS,
        "min_24": F.array_min("x"),
        "max_24": F.array_max("x"),
        "label": binarize(F.col("y"), F.col("threshold_kw")),
    }
    stddev = F.when(
        F.col("min_24") < F.col("max_24"), F.sqrt(sum_squares / (WINDOW_HOURS - 1))
    ).otherwise(0.0)
    return windows.withColumns(features).withColumn("std_24", stddev).drop("x", "y")


def build_scaled_text_blocks(series: MeterSeries, block_size: int) -> MeterSeries:
    """Apply ``build_text_blocks`` to the scaled loads. Each is formatted once, to six decimals, and reused in 24 lines."""
    texts = F.transform("scaled", lambda value: F.format_string("%.6f", value))
    return series.with_frame(
        checkpoint_df(build_text_blocks(series, texts, block_size))
    )


def format_window_lines(blocks: MeterSeries) -> DataFrame:
    """Format ``build_scaled_text_blocks`` output as one line per target hour and meter block, in hour-major order."""
    return build_window_rows(blocks, F.col("cells"), ["block_no", "n_meters"]).select(
        "target_ts",
        "block_no",
        blocks.calendar.split_of(F.col("hour_index")).alias("split"),
        (F.col("n_meters") * WINDOW_HOURS).alias("n_values"),
        F.array_join("x", ",").alias("line"),
    )


def format_sorted_window_lines(blocks: MeterSeries) -> DataFrame:
    """Return ``split`` and ``line`` as in ``format_window_lines``, sorted by target hour and block within each split.

    Lines are 24 times as large as their cells, so each task sorts the cells of one hour range and then concatenates
    them. Falls back to sorting the lines when there are too few hours or too many blocks for range partitioning.
    """
    spark = blocks.frame.sparkSession
    calendar = blocks.calendar
    hour = F.col("hour_index")
    n_blocks = blocks.meters().count()
    n_targets = calendar.n_hours - WINDOW_HOURS
    max_targets = limit(spark, "taskRows") // max(n_blocks, 1) - (WINDOW_HOURS - 1)
    range_size = min(math.ceil(n_targets / (2 * parallelism(spark))), max_targets)
    if range_size < _MIN_TARGETS_PER_RANGE:
        return (
            format_window_lines(blocks)
            .orderBy("split", "target_ts", "block_no")
            .select("split", "line")
        )

    range_id = F.floor((hour - WINDOW_HOURS) / range_size).cast("int").alias("stretch")
    range_key = F.struct(calendar.split_of(hour).alias("split"), range_id).alias("use")
    lookback_hour = F.explode(F.sequence(hour - WINDOW_HOURS, hour - 1)).alias(
        "hour_index"
    )
    required_hours = (
        calendar.hours(spark)
        .filter(hour >= WINDOW_HOURS)
        .select(range_key, lookback_hour)
    )
    ranges_by_hour = required_hours.groupBy(hour).agg(
        F.collect_set("use").alias("uses")
    )
    cells = calendar.join(blocks.rows("cells", key="block_no"), ranges_by_hour)
    replicated = cells.select(F.inline("uses"), hour, "block_no", "cells")

    # Every hour has a row for every block, so a block's previous hour is at a lag of ``n_blocks`` rows.
    window_spec = Window.partitionBy("split", "stretch").orderBy(hour, "block_no")
    lags = {
        f"back_{lag}": F.lag("cells", lag * n_blocks).over(window_spec)
        for lag in range(WINDOW_HOURS - 1, 0, -1)
    }
    with_lags = replicated.repartitionById(
        math.ceil(n_targets / range_size), "stretch"
    ).withColumns(lags)
    full_windows = with_lags.filter(F.col(f"back_{WINDOW_HOURS - 1}").isNotNull())
    line = F.concat_ws(",", *lags, "cells").alias("line")
    return full_windows.sortWithinPartitions(
        "split", "stretch", hour, "block_no"
    ).select("split", line)


def build_text_blocks(series: MeterSeries, texts: Column, block_size: int) -> DataFrame:
    """Group the meters into blocks in id order and concatenate their hourly ``texts`` with commas.

    Returns one row per ``block_no`` and ``period``, with ``meter_ids``, ``n_meters`` and the per-hour array ``cells``.
    """
    members = series.with_positions().frame.withColumn(
        "block_no", F.expr(f"position div {int(block_size)}")
    )
    sorted_members = F.sort_array(
        F.collect_list(F.struct("meter_id", texts.alias("texts")))
    ).alias("members")
    blocks = (
        repartition_by_keys(members, "block_no", "period")
        .groupBy("block_no", "period")
        .agg(sorted_members)
    )

    def concat_hour_texts(_: Column, hour: Column) -> Column:
        return F.array_join(
            F.transform("members", lambda member: member["texts"][hour]), ","
        )

    return blocks.select(
        "block_no",
        "period",
        F.col("members.meter_id").alias("meter_ids"),
        F.size("members").alias("n_meters"),
        F.transform(F.col("members")[0]["texts"], concat_hour_texts).alias("cells"),
    )
