"""Jobs that fit tree and linear models on features derived from the readings."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadweave.errors import DataError
from loadweave.functions.numbers import binarize, finite_or_null
from loadweave.models.network_trees import fit_network_trees
from loadweave.models.tree_search import Tuning
from loadweave.models.trees import TrainingSet, TreeParams, Trees, feature_array
from loadweave.operators import splits, windows
from loadweave.operators.calendar import WINDOW_HOURS
from loadweave.operators.labels import NetworkHours
from loadweave.operators.profiles import filter_varying_meters
from loadweave.operators.scaling import with_scaled_loads
from loadweave.operators.splits import SEED
from loadweave.operators.staging import checkpoint_df
from loadweave.plans import preparation
from loadweave.plans.graph_inputs import graph_readout
from loadweave.plans.loads import load_series
from loadweave.sources.store import Store


def network_tree_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    trials: int = 0,
    halving: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Detect congested hours with a tree ensemble whose features are all meters' scaled loads in the same hour.

    Hours are split chronologically, unless ``data_dir`` is a study folder whose ``prepared`` tables define the split.
    If ``trials`` is above 0, a hyperparameter search runs first, and ``halving`` prunes weak trials early.
    """
    tuning = Tuning(trials, halving)
    store = Store(spark, output_dir)
    prepared = Store(spark, data_dir).child("prepared")
    if prepared.has("scaler"):
        scaled = preparation.read_scaled_series(prepared)
        labels = preparation.stored(prepared, "labels")
    else:
        series = load_series(spark, data_dir)
        scaled = with_scaled_loads(series)
        labels = NetworkHours.from_series(series).frame
    fit_result = fit_network_trees(scaled, labels, TreeParams(seed=seed), store, tuning)
    store.write(
        "meter_importance",
        fit_result.importances,
        order_by=[F.desc("importance"), "meter_id"],
    )
    n_features = F.lit(fit_result.n_features).cast("long").alias("n_features")
    return fit_result.predictions.select(
        "hour_ts", "split", n_features, "y_true", "y_pred", "y_proba"
    )


def meter_congestion_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_estimators: int = TreeParams.n_estimators,
    max_depth: int = TreeParams.max_depth,
    learning_rate: float = TreeParams.learning_rate,
    seed: int = SEED,
) -> DataFrame:
    """Predict whether each meter will exceed its own threshold in the next hour, using one global model.

    Lags and rolling statistics are normalised by the meter's threshold, so that the same tree splits
    apply to households and factories. Returns the validation and test predictions.
    """
    series = load_series(spark, data_dir)
    threshold = F.col("threshold_kw")
    divisor = F.when(threshold != 0, F.abs(threshold)).otherwise(1.0)
    features = [
        (F.col(name) - (0 if name == "std_24" else threshold)) / divisor
        for name in windows.LAG_COLUMNS
    ]
    samples = windows.build_lag_features(series).select(
        "meter_id",
        "target_ts",
        series.calendar.split_of(F.col("hour_index")).alias("split"),
        "label",
        feature_array(features).alias("features"),
    )
    is_train = F.col("split") == "train"
    n_train = series.n_meters * max(series.calendar.n_calibration - WINDOW_HOURS, 0)
    train_set = TrainingSet.of(
        samples.filter(is_train).drop("split"),
        ["meter_id", "target_ts"],
        n_train,
        len(features),
    )
    params = TreeParams(
        n_estimators, max_depth, learning_rate, subsample=1.0, colsample=1.0, seed=seed
    )
    model = Trees.fit(train_set, params)
    with Store(spark, output_dir).bundle("tree_model") as bundle:
        model.save(bundle)
    scored_df = model.score(samples.filter(~is_train))
    return scored_df.select(
        "meter_id",
        "target_ts",
        "split",
        F.col("label").alias("y_true"),
        "y_pred",
        "y_proba",
    )


def _save_coefficients(
    model: LogisticRegressionModel | LinearRegressionModel, store: Store
) -> None:
    coefficients = model.coefficients.toArray().tolist()
    store.write_json(
        "coefficients", {"intercept": model.intercept, "coefficients": coefficients}
    )


def linear_graph_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    regularisation: float = 0.01,
) -> DataFrame:
    """Predict next-hour congestion by logistic regression on graph-propagated, pooled windows.

    This is a graph network without non-linearities (Wu et al., 2019), used as a cheap baseline for the full model.
    """
    samples = checkpoint_df(
        graph_readout(spark, data_dir).withColumn(
            "features", array_to_vector(F.col("pooled"))
        )
    )
    class_counts = splits.build_class_report(samples)
    splits.require_both_classes(class_counts, ["train"])
    class_weight = F.lit(list(splits.compute_class_weights(class_counts["train"])))[
        F.col("label")
    ]
    train_df = samples.filter(F.col("split") == "train").withColumn(
        "weight", class_weight
    )
    model = LogisticRegression(weightCol="weight", regParam=regularisation).fit(
        train_df
    )
    _save_coefficients(model, Store(spark, output_dir))
    probability = vector_to_array(F.col("probability"))[1]
    y_pred = binarize(probability, 0.5).alias("y_pred")
    scored_df = model.transform(samples)
    return scored_df.select(
        "target_ts",
        "split",
        F.col("label").alias("y_true"),
        y_pred,
        probability.alias("y_proba"),
    )


def next_hour_load_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    regularisation: float = 1e-4,
) -> DataFrame:
    """Forecast each non-constant meter's next scaled load from its window, using one global linear autoregression.

    The normal equation solver needs only a single pass over the training samples.
    """
    series = load_series(spark, data_dir)
    samples = windows.build_scaled_windows(
        with_scaled_loads(filter_varying_meters(series))
    ).select(
        "meter_id",
        "target_ts",
        series.calendar.split_of(F.col("hour_index")).alias("split"),
        F.col("y").cast("double"),
        F.element_at("x", -1).cast("double").alias("y_last"),
        array_to_vector(F.col("x")).alias("features"),
    )
    train_df = samples.filter(F.col("split") == "train")
    if train_df.isEmpty():
        raise DataError("there are no train samples")
    model = LinearRegression(
        labelCol="y", solver="normal", regParam=regularisation
    ).fit(train_df)
    _save_coefficients(model, Store(spark, output_dir))
    y_hat = F.coalesce(finite_or_null(F.col("prediction")), F.lit(model.intercept))
    return (
        model.transform(samples)
        .withColumn("y_hat", y_hat)
        .drop("features", "prediction")
    )
