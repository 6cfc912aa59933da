"""Tests for stratified splits, label validation and the preprocessing job that uses them."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loadweave.errors import DataError, MissingOutputError
from loadweave.operators import splits
from loadweave.plans import preparation
from loadweave.plans.exports_sql import PARSED_CTES
from loadweave.plans.loads_sql import HOURLY_CTES
from loadweave.sources.store import Store
from loadweave.sources.tables import read_table
from tests.comparison import assert_same_rows, run_sql

SPLIT_FRACTIONS = {"train": 0.7, "val": 0.15, "test": 0.15}


def make_labelled_df(session, n_normal, n_congested):
    return session.range(n_normal + n_congested).withColumn(
        "label", (F.col("id") >= n_normal).cast("int")
    )


def assert_stratified(pdf, split_col="split"):
    for _, group in pdf.groupby("label"):
        counts = group[split_col].value_counts()
        assert all(
            abs(counts[name] - fraction * len(group)) <= 2
            for name, fraction in SPLIT_FRACTIONS.items()
        )


def test_split_is_stratified_and_independent_of_partitioning_and_id_order(
    spark, cramped
):
    split_df = splits.stratified_split(make_labelled_df(spark, 3000, 3), "id")
    assert_same_rows(
        split_df,
        splits.stratified_split(
            make_labelled_df(cramped, 3000, 3).repartition(7), "id"
        ),
    )
    pdf = split_df.toPandas()
    assert_stratified(pdf)
    assert 0.65 < (pdf[pdf.id < 1500].split == "train").mean() < 0.75


def test_split_rejects_undersized_classes_and_non_binary_labels(spark):
    with pytest.raises(DataError, match="3 samples of each class"):
        splits.stratified_split(make_labelled_df(spark, 50, 2), "id")
    with pytest.raises(DataError, match="other than 0 or 1"):
        splits.stratified_split(
            spark.range(30).withColumn("label", F.col("id") % 3), "id"
        )


def test_class_weights_are_balanced_or_default_to_one():
    assert splits.compute_class_weights({"n_normal": 3, "n_congested": 1}) == (
        2 / 3,
        2.0,
    )
    assert splits.compute_class_weights({"n_normal": 3, "n_congested": 0}) == (1.0, 1.0)


@pytest.fixture(scope="module")
def prepared(spark, awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("prepared")
    return output_dir, preparation.preprocess_load_exports(
        spark, awkward_dir, output_dir
    )


def test_preparation_labels_splits_and_scales_parsed_loads(prepared, awkward_dir):
    _, result = prepared
    statement = f"""WITH {PARSED_CTES}, meter_readings AS (FROM parsed), {HOURLY_CTES}
        SELECT meter_id, hour_ts, load_kw, load_total_kw, label FROM hourly JOIN network USING (hour_ts)"""
    assert_same_rows(result.drop("split", "scaled"), run_sql(statement, awkward_dir))
    pdf = result.toPandas()
    assert_stratified(pdf.drop_duplicates(["hour_ts", "split"]))
    for _, group in pdf.groupby("meter_id"):
        train = group[group.split == "train"].load_kw
        expected = (group.load_kw - train.min()) / ((train.max() - train.min()) or 1)
        assert group.scaled.tolist() == pytest.approx(expected.tolist())


def test_resumed_preparation_matches_uninterrupted_run(
    spark, prepared, awkward_dir, tmp_path
):
    store = Store(spark, tmp_path)
    series = preparation.prepare_hours(
        read_table(spark, awkward_dir, "load_export_lines"), store
    )
    preparation.write_samples(
        store, preparation.with_stored_scaling(store, series), ["train", "val"]
    )
    Path(store.path("samples/val"), "_SUCCESS").unlink()
    train_path = store.path("samples/train")

    resumed = (
        preparation.resume_samples(spark, tmp_path)
        .toPandas()
        .set_index("target_ts")
        .sort_index()
    )
    assert store.path("samples/train") == train_path
    assert (resumed.reused == (resumed.split == "train")).all()
    assert_same_rows(
        preparation.read_samples(store),
        preparation.read_samples(Store(spark, prepared[0])),
    )
    totals = (
        preparation.stored(store, "labels")
        .toPandas()
        .set_index("hour_ts")
        .sort_index()
        .load_total_kw
    )
    assert resumed.window_kw.tolist() == pytest.approx(
        totals.rolling(24).sum().shift().dropna().tolist()
    )
    assert (resumed.n_values == 24 * series.n_meters).all()
    assert preparation.resume_samples(spark, tmp_path).where("NOT reused").isEmpty()


def test_resume_requires_stored_scaler(spark, tmp_path):
    with pytest.raises(MissingOutputError, match="scaler"):
        preparation.resume_samples(spark, tmp_path)
