"""Stratified splits, cross-validation folds and class balance checks."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadweave.errors import DataError
from loadweave.functions.numbers import safe_divide
from loadweave.functions.scores import class_weight
from loadweave.operators.calendar import SPLITS, VAL_FRACTION
from loadweave.operators.ordering import number_rows
from loadweave.operators.staging import create_small_df

SEED = 42
N_FOLDS = 5

# Each class needs at least one sample per split.
MIN_CLASS_SIZE = len(SPLITS)

_POSITION_COL = "_position"


def _value_by_position(runs: Sequence[tuple[int, str | int]]) -> Column:
    """Map a row's position to the value of the run containing it, given consecutive (length, value) runs."""
    ends = accumulate(length for length, _ in runs)
    return F.coalesce(
        *(
            F.when(F.col(_POSITION_COL) < end, value)
            for end, (_, value) in zip(ends, runs)
        )
    )


def _class_count_aggs() -> list[Column]:
    return [
        F.count_if(F.col("label") == 0).alias("n_normal"),
        F.count_if(F.col("label") == 1).alias("n_congested"),
    ]


def stratified_split(
    samples: DataFrame, key_col: str, output_col: str = "split", seed: int = SEED
) -> DataFrame:
    """Add a random 70/15/15 split, stratified by ``label``.

    Rows are ordered by a hash of the unique ``key_col``, so the result does not depend on row order or file layout.
    Overlapping windows leak across splits; prefer the chronological split for unbiased evaluation.
    """
    shuffled = number_rows(
        samples, ["label", F.xxhash64(key_col, F.lit(seed)), key_col], _POSITION_COL
    )
    counts = shuffled.rows.agg(*_class_count_aggs()).first()
    if sum(counts) != shuffled.n_rows:
        raise DataError(
            f"{shuffled.n_rows - sum(counts)} samples have a label other than 0 or 1"
        )
    if min(counts) < MIN_CLASS_SIZE:
        raise DataError(
            f"a stratified split needs {MIN_CLASS_SIZE} samples of each class, found {counts.asDict()}"
        )
    runs = []
    for count in counts:
        n_holdout = max(1, round(count * VAL_FRACTION))
        runs += zip((count - 2 * n_holdout, n_holdout, n_holdout), SPLITS)
    return shuffled.rows.withColumn(output_col, _value_by_position(runs)).drop(
        _POSITION_COL
    )


def assign_folds(samples: DataFrame, key_col: str, n_folds: int = N_FOLDS) -> DataFrame:
    """Add a stratified ``fold``: per class, contiguous ranges in ``key_col`` order whose sizes differ by at most one.

    Fold sizes match a round-robin assignment of one class after the other, starting with the first sample's class.
    """
    numbered = number_rows(samples, ["label", key_col], _POSITION_COL).rows
    *counts, first_label = numbered.agg(
        *_class_count_aggs(), F.min_by("label", key_col)
    ).first()
    runs = []
    for label, count in enumerate(counts):
        offset = 0 if label == first_label else counts[1 - label]
        runs += [
            (len(range((fold - offset) % n_folds, count, n_folds)), fold)
            for fold in range(n_folds)
        ]
    return numbered.withColumn("fold", _value_by_position(runs)).drop(_POSITION_COL)


def assign_forward_folds(hours: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Split consecutive hours into equal forward-chaining folds. ``fold`` starts at -1, which is never held out."""
    first_index, n_hours = hours.agg(F.min("hour_index"), F.count("*")).first()
    if n_hours <= n_folds:
        raise DataError(f"{n_folds} folds in time order need more than {n_hours} hours")
    return hours.withColumn(
        "fold",
        F.floor((F.col("hour_index") - first_index) * (n_folds + 1) / n_hours) - 1,
    )


def count_classes(samples: DataFrame) -> DataFrame:
    """Return ``n_normal`` and ``n_congested`` for each of the three splits, including empty ones."""
    placeholders = create_small_df(
        samples.sparkSession,
        [{"split": split} for split in SPLITS],
        "split string, label int",
    )
    split_labels = samples.filter(F.col("split").isin(*SPLITS)).select("split", "label")
    return (
        split_labels.unionByName(placeholders)
        .groupBy("split")
        .agg(*_class_count_aggs())
    )


def build_class_report(samples: DataFrame) -> dict[str, dict[str, int]]:
    """Collect the result of ``count_classes`` into a dict keyed by split."""
    rows = {row.split: row for row in count_classes(samples).collect()}
    return {
        split: {
            "n_normal": rows[split].n_normal,
            "n_congested": rows[split].n_congested,
        }
        for split in SPLITS
    }


def find_splits_missing_class(report: dict[str, dict[str, int]]) -> list[str]:
    """Return the splits in a ``build_class_report`` result that are missing at least one class."""
    return [split for split, counts in report.items() if 0 in counts.values()]


def require_both_classes(
    report: dict[str, dict[str, int]], splits: Sequence[str] = SPLITS
) -> None:
    """Raise ``DataError`` unless each of ``splits`` has both classes in the ``build_class_report`` result."""
    invalid_splits = {
        split: report[split]
        for split in find_splits_missing_class(report)
        if split in splits
    }
    if invalid_splits:
        raise DataError(f"every split needs both classes, but found {invalid_splits}")


def compute_class_weights(counts: dict[str, int]) -> tuple[float, float]:
    """Return the (normal, congested) class weights for one split of a ``build_class_report`` result."""
    sizes = counts["n_normal"], counts["n_congested"]
    return tuple(sum(sizes) / (2 * size) if all(sizes) else 1.0 for size in sizes)


def compute_class_balance(samples: DataFrame) -> DataFrame:
    """Compute the count, share and balanced class weight of both labels in every split."""
    class_counts = F.array("n_normal", "n_congested")
    n = F.col("n")
    n_split = F.col("n_normal") + F.col("n_congested")
    per_class = count_classes(samples).select(
        "*", F.posexplode(class_counts).alias("label", "n")
    )
    return per_class.select(
        "split",
        "label",
        "n",
        safe_divide(n, n_split).alias("share"),
        (F.array_min(class_counts) > 0).alias("both_classes"),
        class_weight(n, n_split - n).alias("class_weight"),
    )
