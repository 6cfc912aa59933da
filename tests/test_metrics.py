"""Tests for classification metrics and curves on predictions with known results."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadweave.operators import curves, metrics
from tests.comparison import assert_same_rows


def test_metrics_for_known_confusion_matrix(spark):
    counts_df = spark.sql("SELECT 4662 AS tn, 0 AS fp, 174 AS fn, 425 AS tp")
    actual = (
        metrics.with_classification_metrics(counts_df)
        .select("accuracy", "precision", "recall", "specificity", "f1")
        .first()
    )
    assert list(actual) == pytest.approx([0.9669, 1.0, 0.7095, 1.0, 0.8301], abs=5e-5)


def test_tied_scores_get_half_credit_and_share_one_roc_point(spark):
    predictions_df = spark.createDataFrame(
        [(1, 0.5), (0, 0.5), (1, 0.9), (0, 0.1)], "y_true int, y_proba double"
    )
    sweep = curves.ScoreSweep(predictions_df.withColumn("run_id", F.lit(1)), ["run_id"])
    assert sweep.areas().first().roc_auc == 0.875
    points = (
        sweep.roc_points()
        .orderBy("point_no")
        .select("threshold", "fpr", "tpr")
        .collect()
    )
    assert points == [
        (None, 0.0, 0.0),
        (0.9, 0.0, 0.5),
        (0.5, 0.5, 1.0),
        (0.1, 1.0, 1.0),
    ]


def test_sketched_roc_auc_stays_within_error_bound_for_clustered_scores(spark):
    rng = np.random.default_rng(0)
    y_true = (rng.random(40_000) < 0.05).astype(np.int32)
    scores = 1 / (1 + np.exp(-rng.normal(y_true, 1)))
    score_variants = [
        scores,
        scores * 1e-200,
        1 - scores * 1e-12,
        scores.round(1),
        np.full(len(scores), 0.5),
    ]
    runs = [
        pa.table({"run_id": [n] * len(y_true), "y_true": y_true, "y_proba": y})
        for n, y in enumerate(score_variants)
    ]
    predictions_df = spark.createDataFrame(pa.concat_tables(runs))
    predictions_df = predictions_df.union(
        predictions_df.filter("run_id = 0 AND y_true = 1").withColumn(
            "run_id", F.lit(9)
        )
    )
    exact = (
        curves.ScoreSweep(predictions_df, ["run_id"])
        .areas()
        .drop("pr_auc")
        .toArrow()
        .sort_by("run_id")
    )
    sketched = (
        curves.sketched_roc_auc(predictions_df, ["run_id"]).toArrow().sort_by("run_id")
    )
    assert_same_rows(sketched.drop(["roc_auc"]), exact.drop(["roc_auc"]))
    assert sketched["roc_auc"].to_pylist() == pytest.approx(
        exact["roc_auc"].to_pylist(), abs=0.003
    )
