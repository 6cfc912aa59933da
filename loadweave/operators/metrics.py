"""Per-group classification metrics for predictions (``y_true``, ``y_pred``, ``y_proba``).

Class 1, congestion, is the positive class. A ratio with a zero denominator is 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadweave.functions.numbers import is_binary, safe_divide
from loadweave.functions.scores import class_weight, scaled_cross_entropy, unscaled_loss
from loadweave.operators.joins import Lookup
from loadweave.operators.ordering import SortedGroups

RUN_SPLIT_KEY = ("run_id", "split")
SAMPLE_KEY = (*RUN_SPLIT_KEY, "sample_index")

# Maps each confusion matrix cell to its (true class, predicted class).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

HEADLINE_METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")


def has_valid_prediction() -> Column:
    """True for a prediction whose true and predicted class are both valid."""
    return is_binary(F.col("y_true")) & is_binary(F.col("y_pred"))


def has_valid_probability() -> Column:
    """True for a prediction with a valid true class and a probability within [0, 1]."""
    return is_binary(F.col("y_true")) & F.col("y_proba").between(0, 1)


def confusion_count_aggs() -> list[Column]:
    """Return the aggregates ``tn``, ``fp``, ``fn`` and ``tp``."""
    return [
        F.count_if((F.col("y_true") == actual) & (F.col("y_pred") == predicted)).alias(
            cell
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def with_classification_metrics(counts_df: DataFrame) -> DataFrame:
    """Add the metrics derived from the confusion matrix counts."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    n = tn + fp + fn + tp
    f1 = safe_divide(2 * tp, 2 * tp + fp + fn)
    f1_negative = safe_divide(2 * tn, 2 * tn + fp + fn)
    return counts_df.withColumns(
        {
            "accuracy": safe_divide(tn + tp, n),
            "precision": safe_divide(tp, tp + fp),
            "recall": safe_divide(tp, tp + fn),
            "specificity": safe_divide(tn, tn + fp),
            "f1": f1,
            "weighted_f1": safe_divide((tp + fn) * f1 + (tn + fp) * f1_negative, n),
        }
    )


def compute_classification_metrics(
    predictions_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the confusion matrix counts and derived metrics for each group."""
    return with_classification_metrics(
        predictions_df.groupBy(*keys).agg(*confusion_count_aggs())
    )


def bin_probabilities(
    predictions_df: DataFrame, keys: Sequence[str], n_bins: int
) -> DataFrame:
    """Count ``y_proba`` in equal-width bins over [0, 1] per group and true class, including empty bins."""
    class_bin = F.col("y_true") * n_bins + F.least(
        F.floor(F.col("y_proba") * n_bins), F.lit(n_bins - 1)
    ).cast("int")
    counts_df = predictions_df.groupBy(*keys, class_bin.alias("slot")).count()
    hist_df = counts_df.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "count"))).alias("counts")
    )
    bin_index = F.col("slot") % n_bins
    return hist_df.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(2 * n_bins - 1)))
    ).select(
        *keys,
        (F.col("slot") >= n_bins).cast("int").alias("y_true"),
        bin_index.alias("bin"),
        (bin_index / n_bins).alias("bin_start"),
        ((bin_index + 1) / n_bins).alias("bin_end"),
        F.coalesce(F.try_element_at("counts", "slot"), F.lit(0)).alias("n"),
    )


def class_loss_aggs() -> list[Column]:
    """Return aggregates over logits: the count ``n_<class>`` and summed ``loss_<class>`` for each true class.

    Aggregating each class separately allows class weights to be applied after the aggregation.
    """
    label = F.col("y_true")
    loss = scaled_cross_entropy(label)
    return [
        *(F.count_if(label == value).alias(f"n_{value}") for value in (0, 1)),
        *(
            F.sum(F.when(label == value, loss).otherwise(0.0)).alias(f"loss_{value}")
            for value in (0, 1)
        ),
    ]


def weighted_mean_loss(weights: Sequence[Column | float], prefix: str = "") -> Column:
    """Return the class-weighted mean loss from ``class_loss_aggs``. Pass the result to ``unscaled_loss``."""

    def weighted_sum(name: str) -> Column:
        return (
            F.col(f"{prefix}{name}_0") * weights[0]
            + F.col(f"{prefix}{name}_1") * weights[1]
        )

    return weighted_sum("loss") / weighted_sum("n")


def compute_cross_entropy(logits_df: DataFrame, batch_size: int) -> DataFrame:
    """Compute the class-weighted loss per run and split, both over all rows and as a mean of batch means."""
    sorted_groups = SortedGroups.of(logits_df, RUN_SPLIT_KEY, "sample_index")
    is_train = F.col("split") == "train"
    n_normal, n_congested = (
        F.count_if(is_train & (F.col("y_true") == value)) for value in (0, 1)
    )
    run_weights_df = sorted_groups.rows.groupBy("run_id").agg(
        class_weight(n_normal, n_congested).alias("weight_normal"),
        class_weight(n_congested, n_normal).alias("weight_congestion"),
    )
    numbered_df = sorted_groups.running({"row_no": F.lit(1)})
    batches_df = numbered_df.groupBy(
        *RUN_SPLIT_KEY, F.expr(f"(row_no - 1) div {int(batch_size)}")
    ).agg(*class_loss_aggs())
    weights = [F.col("weight_normal"), F.col("weight_congestion")]
    splits_df = (
        Lookup(run_weights_df, "run_id")
        .attach(batches_df)
        .groupBy(*RUN_SPLIT_KEY, *weights)
        .agg(
            F.avg(weighted_mean_loss(weights)).alias("batch_loss"),
            *(
                F.sum(name).alias(f"all_{name}")
                for name in ("n_0", "n_1", "loss_0", "loss_1")
            ),
        )
    )
    return splits_df.select(
        *RUN_SPLIT_KEY,
        (F.col("all_n_0") + F.col("all_n_1")).alias("n"),
        *weights,
        unscaled_loss(weighted_mean_loss(weights, "all_")).alias("loss"),
        unscaled_loss(F.col("batch_loss")).alias("batch_loss"),
    )


def compute_diagnostics(predictions_df: DataFrame, n_first: int) -> DataFrame:
    """Return sanity-check counts and the first ``n_first`` valid predictions for each run and split."""
    is_valid = F.coalesce(
        has_valid_prediction() & has_valid_probability(), F.lit(False)
    )
    counts_df = predictions_df.groupBy(*RUN_SPLIT_KEY).agg(
        F.count("*").alias("n"),
        F.sort_array(F.collect_set("y_true")).alias("true_values"),
        F.count_if(F.col("y_true") == 1).alias("n_true_pos"),
        F.count_if(F.col("y_pred") == 1).alias("n_pred_pos"),
        F.count_if(~is_valid).alias("n_unusable"),
    )
    # Spark pushes the row_number limit down into each task, before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy(*RUN_SPLIT_KEY).orderBy(~is_valid, "sample_index")
    )
    head_df = predictions_df.withColumn("rank", rank).filter(
        (F.col("rank") <= n_first) & is_valid
    )
    samples = F.sort_array(F.collect_list(F.struct("rank", "y_proba", "y_true")))
    return counts_df.join(
        head_df.groupBy(*RUN_SPLIT_KEY).agg(samples.alias("first")),
        list(RUN_SPLIT_KEY),
        "left",
    ).select(
        *counts_df.columns,
        F.coalesce("first.y_proba", F.array()).alias("first_probas"),
        F.coalesce("first.y_true", F.array()).alias("first_labels"),
    )


def compare_models(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the 'tree' and 'gcn' model scores and the GCN's gain over the tree, per group and metric."""
    unpivoted_df = scores_df.unpivot(
        [*keys, "model"], list(HEADLINE_METRICS), "metric", "value"
    )
    paired_df = unpivoted_df.groupBy(*keys, "metric").agg(
        *(
            F.max(F.when(F.col("model") == model, F.col("value"))).alias(
                f"{model}_value"
            )
            for model in ("tree", "gcn")
        ),
        F.count("*").alias("n_models"),
    )
    gain = F.col("gcn_value") - F.col("tree_value")
    gain_cols = {"gain": gain, "relative_gain": F.try_divide(gain, "tree_value")}
    return (
        paired_df.filter(F.col("n_models") == 2).drop("n_models").withColumns(gain_cols)
    )


def join_model_predictions(tree_df: DataFrame, gcn_df: DataFrame) -> DataFrame:
    """Return one row per sample with ``<model>_truth`` and ``<model>_pred``, null if that model lacks the sample."""

    def prefix_columns(df: DataFrame, model: str) -> DataFrame:
        return df.select(*SAMPLE_KEY, "y_true", "y_pred").toDF(
            *SAMPLE_KEY, f"{model}_truth", f"{model}_pred"
        )

    # A single aggregation both deduplicates the rows and acts as a full outer join.
    union_df = prefix_columns(tree_df, "tree").unionByName(
        prefix_columns(gcn_df, "gcn"), allowMissingColumns=True
    )
    return union_df.groupBy(*SAMPLE_KEY).agg(
        *(F.max(name).alias(name) for name in union_df.drop(*SAMPLE_KEY).columns)
    )


def incomparable_conditions() -> dict[str, Column]:
    """Return the conditions under which a ``join_model_predictions`` row cannot be used to compare the models."""
    tree_label = F.col("tree_truth")
    gcn_label = F.col("gcn_truth")
    return {
        "n_tree_only": gcn_label.isNull(),
        "n_gcn_only": tree_label.isNull(),
        "n_truth_differs": tree_label != gcn_label,
    }


def count_disagreements(tree_df: DataFrame, gcn_df: DataFrame) -> DataFrame:
    """Join two models' predictions by sample and count, per run and split, which of them is correct."""
    joined_df = join_model_predictions(tree_df, gcn_df)
    labels_match = joined_df.tree_truth == joined_df.gcn_truth
    tree_correct = joined_df.tree_pred == joined_df.tree_truth
    gcn_correct = joined_df.gcn_pred == joined_df.gcn_truth
    outcomes = incomparable_conditions() | {
        "both_right": labels_match & tree_correct & gcn_correct,
        "only_tree_right": labels_match & tree_correct & ~gcn_correct,
        "only_gcn_right": labels_match & ~tree_correct & gcn_correct,
        "both_wrong": labels_match & ~tree_correct & ~gcn_correct,
    }
    return joined_df.groupBy(*RUN_SPLIT_KEY).agg(
        *(F.count_if(outcome).alias(name) for name, outcome in outcomes.items())
    )
