"""Probability, prediction and loss expressions for a binary classifier."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadweave.functions.numbers import binarize, is_finite

# Losses are divided by this factor before summing, so even the largest finite logits cannot overflow.
_LOSS_SCALE = 2.0**64


def has_finite_logits() -> Column:
    """Return true if both ``logit_normal`` and ``logit_congestion`` are finite."""
    return is_finite(F.col("logit_normal")) & is_finite(F.col("logit_congestion"))


def log_odds() -> Column:
    """Return the log-odds of congestion."""
    return F.col("logit_congestion") - F.col("logit_normal")


def softmax_columns() -> dict[str, Column]:
    """Return the ``y_pred``, ``prob_normal`` and ``prob_congestion`` columns; ties predict normal."""
    return {
        "y_pred": binarize(F.col("logit_congestion"), F.col("logit_normal")),
        "prob_normal": 1 / (1 + F.exp(log_odds())),
        "prob_congestion": 1 / (1 + F.exp(-log_odds())),
    }


def scaled_cross_entropy(label: Column) -> Column:
    """Return the cross-entropy loss divided by ``_LOSS_SCALE``; ``unscaled_loss`` reverses the scaling."""
    margin = (
        F.col("logit_congestion") / _LOSS_SCALE - F.col("logit_normal") / _LOSS_SCALE
    )
    hinge_term = F.greatest(F.when(label == 1, -margin).otherwise(margin), F.lit(0.0))
    return hinge_term + F.log1p(F.exp(-F.abs(log_odds()))) / _LOSS_SCALE


def unscaled_loss(mean_loss: Column) -> Column:
    """Convert a mean of ``scaled_cross_entropy`` back to nats, capped at the largest finite double."""
    return F.least(mean_loss * _LOSS_SCALE, F.lit(sys.float_info.max))


def class_weight(n_class: Column, n_other: Column) -> Column:
    """Return the balanced class weight, or 1 if either class is absent."""
    return F.when(
        (n_class > 0) & (n_other > 0), (n_class + n_other) / (2 * n_class)
    ).otherwise(1.0)
