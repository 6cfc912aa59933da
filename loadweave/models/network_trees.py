"""Boosted trees on network-level hourly samples, using either per-meter loads or 24-hour lag features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadweave.errors import DataError
from loadweave.functions.arrays import array_sum
from loadweave.models.tree_search import Tuning
from loadweave.models.trees import TrainingSet, TreeParams, Trees, feature_array
from loadweave.operators.calendar import WINDOW_HOURS
from loadweave.operators.parallel import repartition_by_keys
from loadweave.operators.series import MeterSeries
from loadweave.operators.splits import assign_folds, assign_forward_folds
from loadweave.operators.staging import checkpoint_df, create_small_df, staged
from loadweave.operators.windows import build_hour_windows
from loadweave.sources.store import Store


@dataclass(frozen=True)
class NetworkFit:
    """Hourly ``predictions``, feature ``importances`` by ``meter_id``, and the feature count (one per meter)."""

    predictions: DataFrame
    importances: DataFrame
    n_features: int


def fit_network_trees(
    scaled: MeterSeries,
    labels: DataFrame,
    params: TreeParams,
    store: Store,
    tuning: Tuning = Tuning(),
) -> NetworkFit:
    """Fit one model on the training split of ``labels``, save it with its meter order, and score all hours.

    Every meter is a feature, so each hourly row takes 8 bytes per meter. If ``tuning`` has trials, the best
    trial's parameters replace ``params``.
    """
    indexed_series = scaled.with_positions()
    if not indexed_series.n_meters:
        raise DataError("there are no train hours")
    features = F.sort_array(F.collect_list(F.struct("position", "scaled")))[
        "scaled"
    ].alias("features")
    vectors = (
        repartition_by_keys(
            indexed_series.rows("scaled", keep=["position"]), "hour_index"
        )
        .groupBy("hour_index")
        .agg(features)
    )
    hourly_df = staged(scaled.calendar.join(vectors, labels.drop("load_total_kw")))
    train_df = hourly_df.filter(F.col("split") == "train").select(
        "hour_index", "features", "label"
    )
    folds_df = assign_folds(train_df, "hour_index") if tuning.trials else train_df
    training_set = TrainingSet.of(
        folds_df, ["hour_index"], train_df.count(), indexed_series.n_meters
    )
    trees = tuning.fit(
        training_set, hourly_df.filter(F.col("split") == "val"), params, store
    )
    meter_order = indexed_series.meters().select("meter_id", "position")
    with store.bundle("tree_model") as bundle:
        bundle.write("meter_order", meter_order)
        trees.save(bundle)
    nonzero_importances = [
        {"position": position, "importance": importance}
        for position, importance in enumerate(trees.importances())
        if importance
    ]
    importances = meter_order.join(
        create_small_df(
            store.spark, nonzero_importances, "position bigint, importance double"
        ),
        "position",
        "left",
    )
    predictions = trees.score(hourly_df).withColumnRenamed("label", "y_true")
    return NetworkFit(
        predictions, importances.drop("position").fillna(0.0), indexed_series.n_meters
    )


def with_lag_features(
    hourly_df: DataFrame, extra_features: Sequence[Column] = ()
) -> DataFrame:
    """Add ``features`` built from the previous 24 hourly network totals, dropping hours without a full window.

    Besides the lags, the features include the window's sum and maximum, the latest hourly change, and the
    last total extrapolated by the window's first change, the closest available to the same hour a day earlier.
    """
    lags = [F.col("past")[position] for position in range(WINDOW_HOURS)]
    derived = [
        array_sum(F.col("past")),
        F.array_max("past"),
        lags[-1] - lags[-2],
        lags[-1] + lags[1] - lags[0],
    ]
    samples = hourly_df.join(
        build_hour_windows(hourly_df, "load_total_kw", "past"), "hour_index"
    )
    return checkpoint_df(
        samples.withColumn(
            "features", feature_array([*lags, *derived, *extra_features])
        ).drop("past")
    )


def fit_forecaster(
    train_df: DataFrame,
    params: TreeParams,
    store: Store,
    tuning: Tuning = Tuning(),
    val_df: DataFrame | None = None,
) -> Trees:
    """Fit and save trees on labelled rows from ``with_lag_features``. Raise ``DataError`` if a class is missing.

    Tuning trials require a later validation period, ``val_df``. They use forward-chaining cross-validation, which
    evaluates each fold with trees trained only on earlier hours, because adjacent samples share all but one hour
    and shuffled folds would reward overfitting.
    """
    samples = train_df.select("hour_index", "features", "label")
    n_rows, n_congested, n_features = samples.agg(
        F.count("*"), F.count_if(samples.label == 1), F.max(F.size("features"))
    ).first()
    if not 0 < n_congested < n_rows:
        raise DataError(
            f"training needs both classes, but {n_congested} of its {n_rows} hours are congested"
        )
    folds_df = assign_forward_folds(samples) if tuning.trials else samples
    trees = tuning.fit(
        TrainingSet.of(folds_df, ["hour_index"], n_rows, n_features),
        val_df,
        params,
        store,
        forward=True,
    )
    with store.bundle("tree_model") as bundle:
        trees.save(bundle)
    return trees
