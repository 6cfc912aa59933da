"""Pearson correlations between meters' load profiles, computed and reduced tile by tile."""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadweave.functions.matrices import in_slices, to_lists, to_matrix
from loadweave.functions.numbers import quantile_position, safe_divide
from loadweave.limits import limit, parallelism
from loadweave.operators.ball_tree import BallTree
from loadweave.operators.ordering import exact_quantiles
from loadweave.operators.pair_tiles import (
    PairStrip,
    StripReducer,
    scan_blocks,
    reduce_group_pairs,
    unit_rows,
)
from loadweave.operators.profiles import filter_varying_meters
from loadweave.operators.series import MeterSeries
from loadweave.operators.splits import SEED
from loadweave.operators.staging import staged

CORRELATION_THRESHOLD = 0.85
EDGES_SCHEMA = "src string, dst string, r double"

# Block size bounds: the minimum when splitting only for parallelism, and the maximum even for short profiles.
_SMALLEST_BLOCK, _LARGEST_BLOCK = 128, 16_384
# Meters within this angle of each other are co-located, regardless of the query threshold.
_CLUSTER_ANGLE = math.acos(CORRELATION_THRESHOLD)
_HISTOGRAM_BINS = 2**14
# Approximate size of the random groups within which meters are paired to estimate quantiles.
_SAMPLE_GROUP_SIZE = 1024
_SUMMARY_POINTS = 2048
# Exact statistics start from a sample of random groups that covers at most 1/_MIN_GROUPS of the pairs.
_MIN_GROUPS = 16
# Half-width of the bracket around each quantile, in standard errors of the sample rank.
_BRACKET_STD_ERRORS = 6.0


def _bin_index(r: np.ndarray) -> np.ndarray:
    return ((r + 1) * (_HISTOGRAM_BINS / 2)).astype(np.int64)


def _histogram_reducer(exact_bin_mask: np.ndarray) -> StripReducer:
    """Build a reducer that counts each ``value`` in the selected bins and reduces any other ``bin`` to its midpoint."""

    def count_values(pairs: PairStrip) -> dict:
        bin_counts = np.zeros(len(exact_bin_mask), np.int64)
        exact_values = []
        for r in pairs.r_in_parts():
            bin_indices = _bin_index(r)
            exact_values.append(r[exact_bin_mask.take(bin_indices)])
            bin_counts += np.bincount(bin_indices, minlength=len(exact_bin_mask))
        bin_counts[exact_bin_mask] = 0
        values, value_counts = np.unique(
            np.concatenate(exact_values), return_counts=True
        )
        values = np.append(
            values, (np.flatnonzero(bin_counts) + 0.5) / (_HISTOGRAM_BINS / 2) - 1
        )
        return {
            "bin": _bin_index(values),
            "value": values,
            "n": np.append(value_counts, bin_counts[bin_counts > 0]),
        }

    return StripReducer(count_values, "bin bigint, value double, n bigint")


def _quantile_bin_mask(
    histogram: DataFrame, fractions: Sequence[float], n_std_errors: float
) -> np.ndarray:
    """Return a mask of the ``_histogram_reducer`` bins within ``n_std_errors`` rank standard errors of each quantile."""
    bins = histogram.groupBy("bin").sum("n").toArrow()
    counts = np.zeros(_HISTOGRAM_BINS + 1, np.int64)
    counts[bins[0].to_numpy()] = bins[1].to_numpy()
    cumulative_counts = counts.cumsum()
    mask = np.zeros(len(counts), bool)
    margin = n_std_errors * math.sqrt(cumulative_counts[-1]) / 2
    for fraction in fractions:
        low, high, _ = quantile_position(fraction, int(cumulative_counts[-1]))
        first, last = np.searchsorted(
            cumulative_counts,
            [low - math.ceil(margin), high + math.ceil(margin)],
            "right",
        )
        mask[first : last + 1] = True
    return mask


def _build_profiles(series: MeterSeries) -> tuple[DataFrame, int]:
    """Return each non-constant meter's calibration loads as one ``profile`` array, along with the array length.

    Periods in which all loads are 0 are dropped, so an outlier timestamp adds only its own period.
    """
    parts = filter_varying_meters(series).frame.select(
        "meter_id", "period", series.calibration_loads().alias("profile")
    )
    if not series.is_cut:
        return parts.drop("period"), series.calendar.n_calibration
    nonzero_parts = parts.filter(F.exists("profile", lambda load: load != 0))
    lengths = dict(
        nonzero_parts.select("period", F.size("profile")).distinct().collect()
    )
    profile = F.flatten(
        F.sort_array(F.collect_list(F.struct("period", "profile")))["profile"]
    ).alias("profile")
    return staged(
        parts.filter(F.col("period").isin([*lengths])).groupBy("meter_id").agg(profile)
    ), sum(lengths.values())


class Correlations:
    """Pairwise correlations over the calibration hours, for all meters whose load varies during those hours."""

    def __init__(self, series: MeterSeries):
        self.spark = series.frame.sparkSession
        self.profiles, profile_length = _build_profiles(series)
        self.n_meters = self.profiles.count()
        self.n_pairs = math.comb(self.n_meters, 2)
        self.unit_rows = partial(
            unit_rows, n_zeros=series.calendar.n_calibration - profile_length
        )
        self.width = profile_length + 1
        self.block_meters = max(
            2, min(limit(self.spark, "taskBytes") // (8 * self.width), _LARGEST_BLOCK)
        )

    def _scan(self, reducer: StripReducer) -> DataFrame:
        blocks_for_parallelism = min(
            math.isqrt(2 * parallelism(self.spark)), self.n_meters // _SMALLEST_BLOCK
        )
        n_blocks = max(
            2, blocks_for_parallelism, math.ceil(self.n_meters / self.block_meters)
        )
        grouped = self.profiles.withColumns(
            {"group": F.lit(0), "n_blocks": F.lit(n_blocks)}
        )
        return reduce_group_pairs(
            grouped,
            math.comb(n_blocks + 1, 2),
            reducer._replace(to_unit_rows=self.unit_rows),
        )

    def _scan_random_groups(
        self, reducer: StripReducer, n_groups: int, seed: int
    ) -> DataFrame:
        n_blocks = max(
            2 if n_groups == 1 else 1,
            math.ceil(self.n_meters / n_groups / self.block_meters),
        )
        group = F.pmod(F.xxhash64(F.lit(seed), "meter_id"), n_groups)
        grouped = self.profiles.withColumns(
            {"group": group, "n_blocks": F.lit(n_blocks)}
        )
        n_tiles = n_groups * math.comb(n_blocks + 1, 2)
        return reduce_group_pairs(
            grouped, n_tiles, reducer._replace(to_unit_rows=self.unit_rows)
        )

    def _scan_sample(self, reducer: StripReducer) -> DataFrame:
        """Scan a sample of pairs that covers every meter, at a cost linear in the number of meters."""
        return self._scan_random_groups(
            reducer, max(_MIN_GROUPS, self.n_meters // _SAMPLE_GROUP_SIZE), SEED
        )

    @property
    def _has_many_blocks(self) -> bool:
        return self.n_meters > 2 * self.block_meters

    def blocks_for(
        self, threshold: float, at_most: float | None = None
    ) -> tuple[DataFrame, int]:
        """Return blocks of unit profiles and the tile count for pairs with r >= ``threshold`` or r <= ``at_most``."""
        to_unit_rows = self.unit_rows

        def normalise_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chain.from_iterable(map(in_slices, batches)):
                yield pa.record_batch(
                    {
                        "meter_id": chunk["meter_id"],
                        "centre": to_lists(to_unit_rows(chunk["profile"])),
                    }
                )

        points = self.profiles.mapInArrow(
            normalise_batches, "meter_id string, centre array<double>"
        )
        tree = BallTree.build(points, self.block_meters, _CLUSTER_ANGLE)
        far_angle = math.inf if at_most is None else math.acos(at_most)
        blocks, n_tiles = tree.tiling(math.acos(threshold), far_angle).placed()
        return blocks.withColumnRenamed("centre", "profile"), n_tiles

    def _scan_strong(self, reducer: StripReducer) -> DataFrame:
        """Like ``_scan``, but with many blocks, prune the tiles that cannot reach the reducer's threshold."""
        if not (self._has_many_blocks and 0 < reducer.at_least <= 1):
            return self._scan(reducer)
        return scan_blocks(
            *self.blocks_for(reducer.at_least), reducer._replace(to_unit_rows=to_matrix)
        )

    def edges(self, threshold: float = CORRELATION_THRESHOLD) -> DataFrame:
        """Return ``src`` < ``dst`` and ``r`` for every pair at or above the threshold, compared in single precision."""
        return self._scan_strong(StripReducer(PairStrip.named, EDGES_SCHEMA, threshold))

    def nearest(
        self, count: int, threshold: float = CORRELATION_THRESHOLD
    ) -> DataFrame:
        """Return the top ``count`` neighbours per ``meter_id``: ``rank``, ``neighbour_id``, ``r`` and a ``mutual`` flag.

        Correlations are compared in single precision, with ties broken by smaller id. Each strip keeps only its top
        neighbours per meter, so even a cluster of a million correlated meters never materialises all its pairs.
        """
        if count < 1:
            raise ValueError(f"a meter needs at least one neighbour, not {count}")
        schema = "meter_id string, neighbour_id string, r double"
        candidates = self._scan_strong(
            StripReducer(
                partial(PairStrip.strongest, count=count),
                schema,
                threshold,
                both_ways=True,
            )
        )
        rank_window = Window.partitionBy("meter_id").orderBy(
            F.col("r").cast("float").desc(), "neighbour_id"
        )
        ranked = candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= count
        )
        pair_window = Window.partitionBy(
            F.least("meter_id", "neighbour_id"), F.greatest("meter_id", "neighbour_id")
        )
        return ranked.select(
            "meter_id",
            "rank",
            "neighbour_id",
            "r",
            (F.count("*").over(pair_window) > 1).alias("mutual"),
        )

    def mutual_edges(
        self, max_degree: int, threshold: float = CORRELATION_THRESHOLD
    ) -> DataFrame:
        """Return the ``edges`` that rank in the top ``max_degree`` for both endpoints, which prevents hub nodes."""
        mutual_pairs = self.nearest(max_degree, threshold).filter(
            "mutual AND meter_id < neighbour_id"
        )
        return mutual_pairs.select("meter_id", "neighbour_id", "r").toDF(
            "src", "dst", "r"
        )

    def extremes(self) -> tuple[float, float]:
        """Return the minimum and maximum over all correlations and 0, using branch and bound.

        With many blocks, a sample sets the initial bounds and only tiles that could exceed them are scanned.
        """
        reducer = StripReducer(
            lambda pairs: {"low": [pairs.r.min()], "high": [pairs.r.max()]},
            "low double, high double",
        )

        def collect_range(strips: DataFrame) -> tuple[float, float]:
            return tuple(
                strips.agg(
                    F.least(F.min("low"), F.lit(0.0)),
                    F.greatest(F.max("high"), F.lit(0.0)),
                ).first()
            )

        if not self._has_many_blocks:
            return collect_range(self._scan(reducer))
        low, high = collect_range(self._scan_sample(reducer))
        return collect_range(
            scan_blocks(
                *self.blocks_for(high, low), reducer._replace(to_unit_rows=to_matrix)
            )
        )

    def summary(self) -> DataFrame:
        """Return the range and mean of the full correlation matrix with its diagonal set to zero.

        The mean needs no pairwise scan: the sum of all entries equals the squared norm of the summed unit profiles.
        """
        to_unit_rows = self.unit_rows

        def sum_by_hour(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for unit_profiles in (
                to_unit_rows(chunk)
                for batch in batches
                for chunk in in_slices(batch["profile"])
            ):
                sums = {
                    "total": unit_profiles.sum(axis=0),
                    "diagonal": np.square(unit_profiles).sum(axis=0),
                }
                yield pa.record_batch(
                    {"hour": np.arange(unit_profiles.shape[1])} | sums
                )

        low, high = self.extremes() if self.n_meters else (None, None)
        partial_sums = self.profiles.select("profile").mapInArrow(
            sum_by_hour, "hour bigint, total double, diagonal double"
        )
        off_diagonal = partial_sums.groupBy("hour").agg(
            (F.sum("total") * F.sum("total") - F.sum("diagonal")).alias("total")
        )
        return off_diagonal.agg(
            F.lit(self.n_meters).cast("long").alias("n_meters"),
            F.lit(self.n_pairs).cast("long").alias("n_pairs"),
            F.lit(low).cast("double").alias("min_r"),
            F.lit(high).cast("double").alias("max_r"),
            F.try_divide(F.sum("total"), F.lit(float(self.n_meters**2))).alias(
                "mean_r"
            ),
        )

    def quantiles(
        self, fractions: Sequence[float], bracket_errors: float = _BRACKET_STD_ERRORS
    ) -> list[float | None]:
        """Compute exact quantiles of all correlations, normally in one scan of the pairs.

        A sample brackets each quantile. The scan keeps exact values inside the brackets and only bin
        counts outside them, which preserves ranks. If a bracket misses its quantile, those counts
        identify the correct bin for a second scan.
        """
        if not self.n_pairs:
            return [None] * len(fractions)
        sample = self._scan_sample(
            _histogram_reducer(np.zeros(_HISTOGRAM_BINS + 1, bool))
        )
        exact_bin_mask = _quantile_bin_mask(sample, fractions, bracket_errors)
        while True:
            histogram = staged(
                self._scan(_histogram_reducer(exact_bin_mask))
                .groupBy("bin", "value")
                .agg(F.sum("n").alias("n"))
            )
            required_bin_mask = _quantile_bin_mask(histogram, fractions, 0)
            if exact_bin_mask[required_bin_mask].all():
                return exact_quantiles(histogram, fractions)
            exact_bin_mask = exact_bin_mask | required_bin_mask

    def threshold_sweep(self, percents: Sequence[int]) -> DataFrame:
        """Compute the graph's edge count, density and isolated meter count at each threshold in one scan."""
        percents = sorted(percents)
        thresholds = (np.array(percents) / 100).astype(np.float32)

        def count_by_level(pairs: PairStrip) -> dict:
            """Emit each meter's highest threshold level. Per-level edge counts are attributed to the top meter."""
            r = pairs.masked()
            meter_indices = np.append(pairs.rows, pairs.columns)
            max_levels = (
                np.searchsorted(
                    thresholds, np.append(r.max(axis=1), r.max(axis=0)), "right"
                )
                - 1
            )
            levels = np.arange(max_levels.max() + 1)
            connected = np.flatnonzero(max_levels >= 0)
            n_edges = -np.diff(
                [np.count_nonzero(r >= threshold) for threshold in thresholds[levels]],
                append=0,
            )
            ids = pairs.meter_ids.take(
                meter_indices[
                    np.append(np.full(len(levels), max_levels.argmax()), connected)
                ]
            )
            return {
                "meter_id": ids,
                "level": np.append(levels, max_levels[connected]),
                "n": np.pad(n_edges, (0, len(connected))),
            }

        def build_level_stats(level: int, percent: int) -> Column:
            n_edges = F.coalesce(F.sum(f"edges_{level}"), F.lit(0))
            return F.struct(
                F.lit(percent).alias("threshold_percent"),
                F.lit(self.n_meters).cast("long").alias("n_nodes"),
                n_edges.alias("n_edges"),
                safe_divide(n_edges, F.lit(self.n_pairs)).alias("density"),
                (self.n_meters - F.count(f"edges_{level}")).alias("n_isolated"),
            )

        counts = self._scan_strong(
            StripReducer(
                count_by_level, "meter_id string, level bigint, n bigint", thresholds[0]
            )
        )
        meter_counts = counts.groupBy("meter_id").agg(
            *(
                F.sum(F.when(counts.level >= level, counts.n)).alias(f"edges_{level}")
                for level in range(len(percents))
            )
        )
        stats = meter_counts.agg(
            F.array(
                *(build_level_stats(*entry) for entry in enumerate(percents))
            ).alias("table")
        )
        return stats.select(F.inline("table"))

    def estimated_quantiles(
        self,
        fractions: Sequence[float],
        seed: int,
        group_meters: int = _SAMPLE_GROUP_SIZE,
    ) -> list[float | None]:
        """Estimate quantiles from pairs within random groups of meters, at a cost linear in the number of meters.

        Every meter is included and every pair is equally likely to be sampled, so the estimate is
        unbiased. Its rank error is on the order of 1 / group size.
        """

        def summarise(pairs: PairStrip) -> dict:
            sorted_r = np.sort(pairs.r)
            bounds = np.unique(
                np.linspace(0, len(sorted_r), _SUMMARY_POINTS + 1).astype(np.int64)
            )
            return {
                "value": sorted_r[(bounds[:-1] + bounds[1:]) // 2],
                "n": np.diff(bounds),
            }

        n_groups = max(1, self.n_meters // group_meters)
        summaries = self._scan_random_groups(
            StripReducer(summarise, "value double, n bigint"), n_groups, seed
        )
        return exact_quantiles(summaries, fractions, interpolate=False)
