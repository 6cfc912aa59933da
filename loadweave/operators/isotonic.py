"""Exact isotonic regression of labels on scores, for many groups of any size.

Pooling adjacent violators gives the same result in any order (Ayer et al., 1955). Short ranges of the sorted
scores are therefore pooled first, each in its own task, and the results are merged over progressively wider ranges.
Intermediate results stay small: steps have distinct positive rates, so m samples yield at most about m^(2/3) steps.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadweave.limits import limit
from loadweave.operators.ordering import SortedGroups, number_rows

_RANGES_PER_MERGE = 64
_COUNTS = ["n_pos", "n"]


def _pool_adjacent_violators(blocks: pa.Table) -> pa.Table:
    """Merge adjacent blocks until the positive rate is strictly increasing. A merged block keeps its lowest score."""
    blocks, stack = blocks.sort_by("place"), []
    for start, (n_pos, n) in enumerate(
        zip(*(blocks[name].to_pylist() for name in _COUNTS))
    ):
        while stack and stack[-1][1] * n >= n_pos * stack[-1][2]:
            start, prev_n_pos, prev_n = stack.pop()
            n_pos, n = n_pos + prev_n_pos, n + prev_n
        stack.append((start, n_pos, n))
    starts, positives, sizes = map(pa.array, zip(*stack))
    return (
        blocks.drop_columns(_COUNTS)
        .take(starts)
        .append_column("n_pos", positives)
        .append_column("n", sizes)
    )


def fit_isotonic(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit, per group, the increasing step function of ``score`` that minimises squared error on ``y_true``.

    Each step starts at its ``score`` and covers ``n`` samples, ``n_pos`` of them positive. Tied scores share a step.
    """
    counts_df = df.groupBy(*keys, "score").agg(
        F.count_if(F.col("y_true") == 1).alias("n_pos"), F.count("*").alias("n")
    )
    blocks_df, n_blocks = number_rows(counts_df, [*keys, "score"], "place")
    range_size = max(2, limit(df.sparkSession, "taskRows"))
    while True:
        ranges_df = blocks_df.withColumn("range", F.expr(f"place div {range_size}"))
        blocks_df = ranges_df.groupBy(*keys, "range").applyInArrow(
            _pool_adjacent_violators, ranges_df.schema.toNullable()
        )
        if range_size >= n_blocks:
            return blocks_df.select(*keys, "score", *_COUNTS)
        range_size *= _RANGES_PER_MERGE


def apply_isotonic(
    df: DataFrame, steps_df: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Add ``calibrated``, the positive rate of the step that contains each sample's ``score``.

    Scores below the first step get its value, and groups without steps get null. To avoid a skewed join, steps and
    samples are sorted together and the step counts are forward-filled using running sums of their deltas.
    """
    window = Window.partitionBy(*keys).orderBy("score")
    start = F.when(F.row_number().over(window) == 1, float("-inf")).otherwise(
        F.col("score")
    )
    deltas = (
        (F.col(name) - F.lag(name, 1, 0).over(window)).alias(f"{name}_change")
        for name in _COUNTS
    )
    combined_df = df.unionByName(
        steps_df.select(*keys, start.alias("score"), *deltas), allowMissingColumns=True
    )
    # Step rows have a null sample id, so they sort before samples with the same score.
    sorted_groups = SortedGroups.of(combined_df, keys, F.struct("score", id_col))
    filled_df = sorted_groups.running(
        {name: F.coalesce(f"{name}_change", F.lit(0)) for name in _COUNTS}
    )
    return filled_df.filter("n_change IS NULL").select(
        *df.columns, F.try_divide(*_COUNTS).alias("calibrated")
    )
