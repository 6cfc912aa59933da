"""ROC and precision-recall curves and their AUCs, for groups of any size."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadweave.operators.metrics import (
    CONFUSION_CELLS,
    confusion_count_aggs,
    with_classification_metrics,
)
from loadweave.operators.ordering import SortedGroups
from loadweave.operators.staging import checkpoint_df

# Approximating a class by this many quantiles, each with a rank error of at most 1/accuracy, changes
# the AUC by at most 1/(2*quantiles) + 1/accuracy. Summed over both classes, the bound is 0.003.
_SKETCH_QUANTILES = 400
_SKETCH_ACCURACY = 4000


class ScoreSweep:
    """A sweep over each group's distinct scores as decision thresholds, in descending order.

    Tied scores are aggregated before sorting. ``pos`` and ``neg`` count the rows at a threshold;
    ``tp`` and ``fp`` count the rows at or above it.
    """

    def __init__(
        self,
        predictions: DataFrame,
        keys: Sequence[str],
        score: str = "y_proba",
        *,
        reused: bool = False,
    ):
        """Build the sweep. If ``y_pred`` is present, also compute confusion counts without an extra shuffle."""
        self.keys = list(keys)
        self.cells = list(CONFUSION_CELLS) if "y_pred" in predictions.columns else []
        threshold_counts = predictions.groupBy(
            *keys, F.col(score).alias("threshold")
        ).agg(
            F.count_if(F.col("y_true") == 1).alias("pos"),
            F.count_if(F.col("y_true") == 0).alias("neg"),
            *(
                count.alias(f"n_{cell}")
                for cell, count in zip(self.cells, confusion_count_aggs())
            ),
        )
        running_sums = {"tp": F.col("pos"), "fp": F.col("neg"), "step_no": F.lit(1)}
        steps = SortedGroups.of(threshold_counts, keys, F.desc("threshold")).running(
            running_sums, following=["pos", "neg"]
        )
        self.steps = checkpoint_df(steps) if reused else steps

    def areas(self) -> DataFrame:
        """Return ``n_pos``, ``n_neg``, ``roc_auc`` (null with one class) and ``pr_auc`` (null without positives)."""
        tp, fp, pos, neg = map(F.col, ("tp", "fp", "pos", "neg"))
        previous_precision = F.coalesce(
            F.try_divide(tp - pos, tp - pos + fp - neg), F.lit(1.0)
        )
        n_pos, n_neg = F.sum(pos), F.sum(neg)
        return self.steps.groupBy(*self.keys).agg(
            n_pos.alias("n_pos"),
            n_neg.alias("n_neg"),
            F.try_divide(
                F.sum(neg * (tp - pos / 2)), n_pos.cast("double") * n_neg
            ).alias("roc_auc"),
            F.try_divide(
                F.sum(pos * (tp / (tp + fp) + previous_precision) / 2), n_pos
            ).alias("pr_auc"),
            *(F.sum(f"n_{cell}").alias(cell) for cell in self.cells),
        )

    def roc_points(self) -> DataFrame:
        """Return ROC curves for groups with both classes, dropping intermediate points in runs of equal steps."""
        is_redundant = F.col("next_pos").eqNullSafe(F.col("pos")) & F.col(
            "next_neg"
        ).eqNullSafe(F.col("neg"))
        has_both_classes = (F.col("tp_total") > 0) & (F.col("fp_total") > 0)
        points = checkpoint_df(
            self.steps.where(
                has_both_classes & ((F.col("step_no") == 1) | ~is_redundant)
            )
        )
        return self._from_origin(
            SortedGroups(points, self.keys).running({"point_no": F.lit(1)}),
            F.col("point_no"),
            fp=(0, F.col("fp")),
            tp=(0, F.col("tp")),
            fpr=(0.0, F.try_divide("fp", "fp_total")),
            tpr=(0.0, F.try_divide("tp", "tp_total")),
        )

    def precision_recall_points(self) -> DataFrame:
        """Return precision-recall curves for groups with at least one positive, with one point per threshold."""
        return self._from_origin(
            self.steps.where(F.col("tp_total") > 0),
            F.col("step_no"),
            precision=(1.0, F.col("tp") / (F.col("tp") + F.col("fp"))),
            recall=(0.0, F.try_divide("tp", "tp_total")),
        )

    def _from_origin(
        self, points: DataFrame, point_no: Column, **columns: tuple[float, Column]
    ) -> DataFrame:
        """Prepend point 0 to each curve. ``columns`` maps names to (origin value, expression for the other points)."""
        columns = {
            "point_no": (0, point_no),
            "threshold": (None, F.col("threshold")),
        } | columns
        origin_flags = F.when(point_no == 1, F.lit([True, False])).otherwise(
            F.lit([False])
        )
        return points.withColumn("is_origin", F.explode(origin_flags)).select(
            *self.keys,
            *(
                F.when(F.col("is_origin"), origin).otherwise(expr).alias(name)
                for name, (origin, expr) in columns.items()
            ),
        )


def all_metrics(
    predictions: DataFrame, keys: Sequence[str], score: str = "y_proba"
) -> DataFrame:
    """Compute confusion counts, derived classification metrics, ROC-AUC and PR-AUC for each group."""
    return with_classification_metrics(ScoreSweep(predictions, keys, score).areas())


def _auc_from_quantiles(positives: pd.Series, negatives: pd.Series) -> pd.Series:
    def compute_auc(pos: np.ndarray | None, neg: np.ndarray | None) -> float | None:
        if pos is None or neg is None:
            return None
        return (
            np.searchsorted(neg, pos, "left") + np.searchsorted(neg, pos, "right")
        ).mean() / (2 * len(neg))

    return pd.Series(map(compute_auc, positives, negatives), dtype="float64")


def sketched_roc_auc(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Approximate ROC-AUC to within 0.003 without sorting, using one mergeable quantile sketch per class.

    The sketches adapt to the score distribution, so the bound also holds when scores cluster near 0 or 1.
    """
    fractions = F.expr(
        f"array({', '.join(f'{(i + 0.5) / _SKETCH_QUANTILES}D' for i in range(_SKETCH_QUANTILES))})"
    )
    scores = [F.when(F.col("y_true") == label, F.col("y_proba")) for label in (1, 0)]
    quantiles = [
        F.percentile_approx(score, fractions, _SKETCH_ACCURACY) for score in scores
    ]
    return predictions.groupBy(*keys).agg(
        F.count(scores[0]).alias("n_pos"),
        F.count(scores[1]).alias("n_neg"),
        F.pandas_udf(_auc_from_quantiles, "double")(*quantiles).alias("roc_auc"),
    )
