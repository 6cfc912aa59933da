"""Jobs for model selection, decision threshold tuning and probability calibration on logged predictions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadweave.functions.numbers import binarize, is_binary, safe_divide
from loadweave.functions.scores import has_finite_logits, log_odds, softmax_columns
from loadweave.operators import isotonic, metrics
from loadweave.operators.bootstrap import bootstrap_gains
from loadweave.operators.curves import ScoreSweep
from loadweave.operators.joins import Lookup
from loadweave.operators.metrics import SAMPLE_KEY
from loadweave.operators.splits import SEED
from loadweave.operators.staging import staged
from loadweave.sources.store import Store
from loadweave.sources.tables import read_table, require_columns

BLOCK_LENGTH = 24
RESAMPLES = 2000

_RUN_MODEL = ["run_id", "model"]


def _get_test_predictions(predictions: DataFrame) -> DataFrame:
    """Return the valid test rows, deriving ``y_pred`` from the two logit columns if it is missing."""
    if "y_pred" not in predictions.columns:
        require_columns(
            predictions,
            ["logit_normal", "logit_congestion"],
            "a table of predictions without y_pred",
        )
        predictions = predictions.filter(has_finite_logits()).withColumns(
            softmax_columns()
        )
    require_columns(predictions, [*SAMPLE_KEY, "y_true"], "a table of predictions")
    return predictions.filter(
        (F.col("split") == "test") & metrics.has_valid_prediction()
    )


def graph_gain_bootstrap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tree_table: str | None = None,
    gcn_table: str | None = None,
    block_length: int = BLOCK_LENGTH,
    resamples: int = RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Estimate 95% confidence intervals for the GCN's test gain over the tree model with a block bootstrap.

    Predictions are read from ``data_dir``, or from the Parquet tables at ``tree_table`` and ``gcn_table`` if given.
    Only samples with a prediction from both models and matching labels are compared; the rest are reported.
    """
    if min(block_length, resamples) < 1:
        raise ValueError(
            "the block length and the number of resamples must be at least 1"
        )
    store = Store(spark, output_dir)
    paths = {"tree_predictions": tree_table, "gcn_logits": gcn_table}
    tables = (
        spark.read.parquet(str(path)) if path else read_table(spark, data_dir, name)
        for name, path in paths.items()
    )
    pairs = staged(metrics.join_model_predictions(*map(_get_test_predictions, tables)))
    exclusion_aggs = (
        F.count_if(condition).alias(name)
        for name, condition in metrics.incomparable_conditions().items()
    )
    store.write("reports/left_out", pairs.groupBy("run_id").agg(*exclusion_aggs))
    matched_df = pairs.filter(pairs.tree_truth == pairs.gcn_truth).withColumnRenamed(
        "tree_truth", "y_true"
    )
    param_columns = {
        "block_length": F.lit(block_length),
        "resamples": F.lit(resamples),
        "seed": F.lit(seed),
    }
    gains = bootstrap_gains(matched_df, block_length, resamples, seed)
    return store.write("comparison", gains.withColumns(param_columns)).drop(
        *param_columns
    )


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ``model`` and labelled validation or test sample, with ``score`` and ``default_pred``."""

    def read_model_scores(
        table: str,
        model: str,
        is_valid: Column,
        score: Column,
        default_threshold: float,
    ) -> DataFrame:
        df = read_table(spark, data_dir, table).filter(
            is_valid & F.col("split").isin("val", "test")
        )
        new_columns = {
            "model": F.lit(model),
            "score": score,
            "default_pred": binarize(score, default_threshold),
        }
        return df.withColumns(new_columns).select(*SAMPLE_KEY, "y_true", *new_columns)

    tree_df = read_model_scores(
        "tree_predictions",
        "tree",
        metrics.has_valid_probability(),
        F.col("y_proba"),
        0.5,
    )
    gcn_df = read_model_scores(
        "gcn_logits",
        "gcn",
        is_binary(F.col("y_true")) & has_finite_logits(),
        log_odds(),
        0.0,
    )
    return staged(tree_df.union(gcn_df).dropDuplicates([*SAMPLE_KEY, "model"]))


def _select_best_thresholds(val: DataFrame) -> DataFrame:
    candidates = ScoreSweep(val, _RUN_MODEL, "score").steps.filter("tp_total > 0")
    f1 = 2 * F.col("tp") / (F.col("tp") + F.col("fp") + F.col("tp_total"))
    best_df = candidates.groupBy(_RUN_MODEL).agg(
        F.max(F.struct(f1.alias("val_f1"), "threshold")).alias("best")
    )
    return best_df.select(*_RUN_MODEL, "best.threshold", "best.val_f1")


def tune_decision_threshold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the threshold that maximizes validation F1 per run and model, and compare its test F1 to the default's.

    The score is the probability for the tree model and the logit difference for the GCN. Scores at or above the
    threshold are predicted positive, and F1 ties go to the highest threshold. Thresholds and test predictions are
    written to the store. A model with no positive (congested) validation sample gets no threshold and is reported.
    """
    store = Store(spark, output_dir)
    scores = _scores(spark, data_dir)
    thresholds = store.write(
        "thresholds", _select_best_thresholds(scores.filter("split = 'val'"))
    )
    store.write(
        "reports/without_threshold",
        scores.select(_RUN_MODEL).distinct().join(thresholds, _RUN_MODEL, "anti"),
    )

    join_key = F.concat_ws(":", *_RUN_MODEL).alias("key")
    test_df = Lookup(thresholds.select(join_key, "threshold"), "key").attach(
        scores.filter("split = 'test'").select("*", join_key)
    )
    predictions = test_df.withColumn(
        "y_pred", (F.col("score") >= F.col("threshold")).cast("int")
    )
    decisions = store.write("decisions", predictions.drop("key", "split"))

    def f1_agg(pred_col: str) -> Column:
        return safe_divide(
            2 * F.sum(F.col("y_true") * F.col(pred_col)),
            F.sum(F.col("y_true") + F.col(pred_col)),
        )

    aggs = (
        *metrics.confusion_count_aggs(),
        f1_agg("y_pred").alias("test_f1"),
        f1_agg("default_pred").alias("default_test_f1"),
    )
    return thresholds.join(
        decisions.groupBy(_RUN_MODEL).agg(*aggs), _RUN_MODEL, "left"
    ).fillna(0)


def calibrate_probabilities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert scores to calibrated probabilities per run and model.

    Training with class weights overestimates congestion. Isotonic regression on the validation split corrects this
    and never reverses the order of two scores. The fitted steps and test probabilities are written to the store.
    Returns the test Brier score before and after calibration; the latter is null for a model with no validation samples.
    """
    store = Store(spark, output_dir)
    scores = _scores(spark, data_dir)
    steps = store.write(
        "steps", isotonic.fit_isotonic(scores.filter("split = 'val'"), _RUN_MODEL)
    )
    raw_proba = F.when(F.col("model") == "tree", F.col("score")).otherwise(
        1 / (1 + F.exp(-F.col("score")))
    )
    test_df = scores.filter("split = 'test'").select(
        *_RUN_MODEL, "sample_index", "y_true", "score", raw_proba.alias("raw")
    )
    calibrated_df = store.write(
        "probabilities",
        isotonic.apply_isotonic(test_df, steps, _RUN_MODEL, "sample_index"),
    )
    brier_aggs = (
        F.avg((F.col(name) - F.col("y_true")) ** 2).alias(f"{name}_brier")
        for name in ("raw", "calibrated")
    )
    return calibrated_df.groupBy(_RUN_MODEL).agg(
        F.count("*").alias("n_test"), *brier_aggs
    )
