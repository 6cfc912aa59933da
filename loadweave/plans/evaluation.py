"""Jobs that evaluate logged predictions across runs. Duplicate rows are counted once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadweave.functions.numbers import is_binary
from loadweave.functions.scores import has_finite_logits, log_odds, softmax_columns
from loadweave.operators import curves, metrics
from loadweave.operators.curves import ScoreSweep
from loadweave.operators.metrics import (
    HEADLINE_METRICS,
    RUN_SPLIT_KEY,
    SAMPLE_KEY,
    has_valid_prediction,
    has_valid_probability,
)
from loadweave.operators.parallel import run_concurrently, repartition_small_scan
from loadweave.operators.staging import checkpoint_df
from loadweave.sources import run_logs
from loadweave.sources.store import Store
from loadweave.sources.tables import read_optional_table, read_table

HISTOGRAM_BINS = 39
DASHBOARD_BINS = 29


def _deduplicate_samples(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(list(SAMPLE_KEY))


def _read_tree_predictions(
    spark: SparkSession, data_dir: str, usable: Column, *columns: str
) -> DataFrame:
    return _deduplicate_samples(
        read_table(spark, data_dir, "tree_predictions")
        .filter(usable)
        .select(*SAMPLE_KEY, *columns)
    )


def _read_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_tree_predictions(
        spark, data_dir, has_valid_probability(), "y_true", "y_proba"
    )


def _read_labelled_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gcn_logits").filter(
        is_binary(F.col("y_true")) & has_finite_logits()
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and derived metrics per run and split."""
    return metrics.compute_classification_metrics(
        _read_tree_predictions(
            spark, data_dir, has_valid_prediction(), "y_true", "y_pred"
        ),
        RUN_SPLIT_KEY,
    )


def auc_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC and PR-AUC per run and split."""
    return ScoreSweep(_read_probabilities(spark, data_dir), RUN_SPLIT_KEY).areas()


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC-AUC per run and split to within 0.003, without sorting the predictions."""
    return curves.sketched_roc_auc(_read_probabilities(spark, data_dir), RUN_SPLIT_KEY)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve per run and split, merging tied scores and dropping redundant points."""
    return ScoreSweep(_read_probabilities(spark, data_dir), RUN_SPLIT_KEY).roc_points()


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at each decision threshold, per run and split."""
    return ScoreSweep(
        _read_probabilities(spark, data_dir), RUN_SPLIT_KEY
    ).precision_recall_points()


def probability_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute a histogram of predicted probabilities per run, split and true class (normal or congested)."""
    return metrics.bin_probabilities(
        _read_probabilities(spark, data_dir), RUN_SPLIT_KEY, bins
    )


def prediction_diagnostics(
    spark: SparkSession, data_dir: str, *, first: int = 10
) -> DataFrame:
    """Report label counts, prediction counts and the first few predictions to help diagnose broken runs."""
    return metrics.compute_diagnostics(
        checkpoint_df(
            _deduplicate_samples(read_table(spark, data_dir, "tree_predictions"))
        ),
        first,
    )


def softmax_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert GCN logits to class probabilities and predicted labels, and write both to the store."""
    store = Store(spark, output_dir)
    logits = _deduplicate_samples(
        read_table(spark, data_dir, "gcn_logits").filter(has_finite_logits())
    )
    predictions = store.write("predictions", logits.withColumns(softmax_columns()))
    store.write(
        "probabilities",
        predictions.select(*SAMPLE_KEY, "prob_normal", "prob_congestion"),
    )
    return predictions.drop("logit_normal", "logit_congestion")


def weighted_cross_entropy(
    spark: SparkSession, data_dir: str, *, batch_size: int = 32
) -> DataFrame:
    """Recompute the class-weighted training loss per run and split from the logged logits."""
    return metrics.compute_cross_entropy(
        _deduplicate_samples(_read_labelled_logits(spark, data_dir)), batch_size
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test metrics of the tree model and the GCN per run, including the GCN's gain."""
    tree_df = read_table(spark, data_dir, "tree_predictions").filter(
        has_valid_prediction() & has_valid_probability()
    )
    gcn_df = _read_labelled_logits(spark, data_dir).withColumns(softmax_columns())

    def get_test_scores(df: DataFrame, model: str, score: Column) -> DataFrame:
        test_df = df.filter(F.col("split") == "test").select(
            *SAMPLE_KEY, "y_true", "y_pred", score.alias("score")
        )
        return _deduplicate_samples(test_df).withColumn("model", F.lit(model))

    scores = get_test_scores(tree_df, "tree", F.col("y_proba")).unionByName(
        get_test_scores(gcn_df, "gcn", log_odds())
    )
    return metrics.compare_models(
        curves.all_metrics(scores, ["run_id", "model"], "score"), ["run_id"]
    )


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both models' predictions on the sample key and count the samples where only one model is correct."""
    tree_df = read_table(spark, data_dir, "tree_predictions").filter(
        has_valid_prediction()
    )
    return metrics.count_disagreements(
        tree_df, _read_labelled_logits(spark, data_dir).withColumns(softmax_columns())
    )


def tree_evaluation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the curves, histograms and metrics table for each run's test dashboard.

    Uses the metrics logged by the run, and falls back to computed metrics if it has no valid report.
    """
    store = Store(spark, output_dir)
    is_valid_test_row = (
        (F.col("split") == "test") & has_valid_prediction() & has_valid_probability()
    )
    test_df = checkpoint_df(
        _read_tree_predictions(
            spark, data_dir, is_valid_test_row, "y_true", "y_pred", "y_proba"
        )
    )
    sweep = ScoreSweep(test_df, ["run_id"], reused=True)

    def write_metrics() -> DataFrame:
        reported_df = run_logs.stored_test_metrics(
            repartition_small_scan(read_optional_table(spark, data_dir, "tree_reports"))
        )
        logged_df = reported_df.select(
            "run_id", F.struct(*HEADLINE_METRICS).alias("logged")
        )
        run_metrics = metrics.with_classification_metrics(
            store.write("areas", sweep.areas())
        ).join(logged_df, "run_id", "left")
        source = F.when(F.col("logged").isNull(), "computed").otherwise("stored")
        resolved_df = run_metrics.withColumn(
            "chosen", F.coalesce("logged", F.struct(*HEADLINE_METRICS))
        )
        return store.write(
            "metrics",
            resolved_df.select(
                "run_id", source.alias("source"), *metrics.CONFUSION_CELLS, "chosen.*"
            ),
        )

    def write_histogram(n_bins: int) -> None:
        store.write(
            f"histogram_{n_bins}",
            metrics.bin_probabilities(test_df, ["run_id"], n_bins),
        )

    write_tasks = [
        write_metrics,
        lambda: store.write("roc_points", sweep.roc_points()),
        lambda: store.write("precision_recall_points", sweep.precision_recall_points()),
        lambda: write_histogram(HISTOGRAM_BINS),
        lambda: write_histogram(DASHBOARD_BINS),
    ]
    return run_concurrently(spark, write_tasks)[0]
