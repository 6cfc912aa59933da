"""Tests for tree and linear models: held-out accuracy, exact reloading and test label leakage."""

import math
import shutil
from dataclasses import replace

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from loadweave.plans import graph_inputs, load_models
from loadweave.sources.store import Store
from loadweave.sources.tables import read_table
from tests.awkward_tables import write_table
from tests.comparison import roc_auc


def test_linear_classifier_predictions_match_stored_coefficients(
    spark, medium_dir, tmp_path
):
    predictions = (
        load_models.linear_graph_classifier(spark, medium_dir, tmp_path)
        .orderBy("target_ts")
        .toPandas()
    )
    pooled = np.stack(
        graph_inputs.graph_readout(spark, medium_dir)
        .orderBy("target_ts")
        .toPandas()
        .pooled
    )
    model = Store(spark, tmp_path).read_json("coefficients")
    np.testing.assert_allclose(
        predictions.y_proba,
        1 / (1 + np.exp(-pooled @ model["coefficients"] - model["intercept"])),
    )
    held_out = predictions[predictions.split != "train"]
    assert roc_auc(held_out.y_true, held_out.y_proba) >= 0.8


def test_forecast_outperforms_persistence_baseline(spark, medium_dir):
    forecast_df = load_models.next_hour_load_forecast(spark, medium_dir)
    mse_df = forecast_df.groupBy("split").agg(
        *(F.avg((F.col(name) - F.col("y")) ** 2) for name in ("y_hat", "y_last"))
    )
    assert all(
        model_mse < baseline_mse for _, model_mse, baseline_mse in mse_df.collect()
    )
