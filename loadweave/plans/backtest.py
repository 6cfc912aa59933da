"""Walk-forward backtest: evaluate each year's congestion forecasts using a model trained on prior years."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadweave.functions.numbers import binarize
from loadweave.models.network_trees import fit_forecaster, with_lag_features
from loadweave.models.trees import TreeParams
from loadweave.operators.curves import all_metrics
from loadweave.operators.labels import CONGESTION_QUANTILE, NetworkHours
from loadweave.operators.parallel import run_concurrently
from loadweave.operators.splits import SEED
from loadweave.operators.staging import create_small_df
from loadweave.sources.store import Store
from loadweave.sources.tables import read_table

FORECASTS_SCHEMA = "target_ts timestamp_ntz, load_total_kw double, threshold_kw double, y_true int, y_pred int, y_proba double"


def _forecast_year(
    hours: DataFrame,
    samples: DataFrame,
    year: int,
    quantile: float,
    params: TreeParams,
    store: Store,
) -> DataFrame:
    """Calibrate and train on all hours before ``year``, then write the threshold, model and that year's forecasts."""
    is_history = F.col("year") < year
    threshold = (
        hours.filter(is_history).agg(F.percentile("load_total_kw", quantile)).first()[0]
    )
    threshold_row = {"percentile": quantile * 100, "threshold_kw": threshold}
    store.write_rows(
        "threshold", [threshold_row], "percentile double, threshold_kw double"
    )
    labelled = samples.withColumn("label", binarize(F.col("load_total_kw"), threshold))
    scored = fit_forecaster(labelled.filter(is_history), params, store).score(
        labelled.filter(F.col("year") == year)
    )
    forecasts = scored.select(
        F.col("hour_ts").alias("target_ts"),
        "load_total_kw",
        F.lit(threshold).alias("threshold_kw"),
        F.col("label").alias("y_true"),
        "y_pred",
        "y_proba",
    )
    return store.write("predictions", forecasts)


def yearly_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    quantile: float = CONGESTION_QUANTILE,
    seed: int = SEED,
) -> DataFrame:
    """Forecast every hour of each archive year except the first, training only on prior years.

    Each year gets its own threshold and tree model, using the target's time features and the previous 24 hourly totals.
    Writes a ``metrics`` table with one row per year and reports the years that are missing a class.
    """
    store = Store(spark, output_dir)
    day = F.col("hour_ts").cast("date")
    network = NetworkHours.from_readings(
        read_table(spark, data_dir, "archive_readings")
    )
    hours = network.frame.select(
        "hour_index", "hour_ts", "load_total_kw", F.year(day).alias("year")
    )
    samples = with_lag_features(
        hours, [F.hour("hour_ts"), F.weekday(day), F.dayofyear(day)]
    )
    years = sorted(row.year for row in hours.select("year").distinct().collect())[1:]
    params = TreeParams(seed=seed)
    tasks = [
        partial(
            _forecast_year,
            hours,
            samples,
            year,
            quantile,
            params,
            store.child(str(year)),
        )
        for year in years
    ]
    forecasts = reduce(
        DataFrame.union,
        run_concurrently(spark, tasks),
        create_small_df(spark, [], FORECASTS_SCHEMA),
    )
    with_year = forecasts.withColumn("year", F.year(F.col("target_ts").cast("date")))
    metrics = store.write("metrics", all_metrics(with_year, ["year"]))
    store.report(
        "years_lacking_a_class",
        sorted(row.year for row in metrics.filter("roc_auc IS NULL").collect()),
    )
    return forecasts
