"""End-to-end study pipelines: preprocessing, graph construction, model training and model comparison.

Each stage reads only the persisted outputs of upstream stages, writes to its own directory, and finishes by
writing a ``finished`` marker. A restart skips completed stages unless their options or inputs have changed.
The first stage fingerprints the raw files by path, size and modification time; if the files no longer
exist, the previous fingerprint is reused.
"""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadweave.errors import DataError
from loadweave.models.network_trees import fit_forecaster, with_lag_features
from loadweave.models.tree_search import Tuning
from loadweave.models.trees import TreeParams
from loadweave.operators.curves import all_metrics
from loadweave.operators.metrics import compare_models
from loadweave.operators.parallel import run_concurrently
from loadweave.operators.splits import SEED
from loadweave.plans import preparation
from loadweave.plans.gcn import train_gcn
from loadweave.plans.load_models import network_tree_classifier
from loadweave.plans.run_logs import curves_of
from loadweave.plans.similarity import write_similarity_graph
from loadweave.sources import files
from loadweave.sources.store import Store
from loadweave.sources.tables import find_table_paths
from loadweave.sources.text_files import read_documents

PREDICTIONS_SCHEMA = (
    "hour_ts timestamp_ntz, split string, y_true int, y_pred int, y_proba double"
)

log = logging.getLogger(__name__)

# A callable that takes the stage's output store, paired with its keyword arguments.
type Stage = tuple[Callable[..., None], dict]


@dataclass(frozen=True)
class Study:
    """A resumable study pipeline whose stage outputs are persisted in ``store``."""

    store: Store
    data_dir: str

    def run(
        self,
        prepare_options: dict,
        graph_options: dict,
        gcn_options: dict,
        trees: Stage,
    ) -> None:
        """Run incomplete or stale stages in order with the given options. The two models train concurrently."""
        stage_groups = [
            {"prepared": (self.prepare, prepare_options)},
            {"graph": (self.build_graph, graph_options)},
            {"gcn": (self.train_network, gcn_options), "tree": trees},
            {"comparison": (self.compare, {})},
        ]
        inputs = self._raw_files()
        for stages in stage_groups:
            tasks = [
                partial(self._run_stage, name, stage, inputs)
                for name, stage in stages.items()
            ]
            inputs = dict(zip(stages, run_concurrently(self.store.spark, tasks)))

    def _raw_files(self) -> str | None:
        paths = find_table_paths(self.store.spark, self.data_dir, "load_export_lines")
        if not paths and self.store.has("prepared/finished"):
            return self.store.read_json("prepared/finished")["basis"].get("inputs")
        return files.fingerprint(self.store.spark, paths)

    def _run_stage(self, name: str, stage: Stage, inputs: dict | str | None) -> str:
        """Run the stage unless it already completed with the same options and inputs, and return its version."""
        (stage_fn, options), output = stage, self.store.child(name)

        def run() -> None:
            log.info("running stage %s", name)
            stage_fn(output, **options)

        output.remembered("finished", {"options": options, "inputs": inputs}, run)
        return output.version("finished")

    def prepare(self, output: Store, **options) -> None:
        """Preprocess the raw files into labelled, split and scaled samples."""
        preparation.preprocess_load_exports(
            output.spark, self.data_dir, output.root, **options
        )

    def build_graph(self, output: Store, *, needs_edge: bool) -> None:
        """Build the meter similarity graph from the calibration loads."""
        write_similarity_graph(
            preparation.read_scaled_series(self.store.child("prepared")), output
        )
        if needs_edge and not output.read_json("reports/graph")["n_edges"]:
            raise DataError("no two meters are similar enough to be linked")

    def train_network(self, output: Store, **options) -> None:
        """Train the GCN and write its hourly forecasts and learning curves."""
        scored_df = train_gcn(output.spark, self.store.root, output.root, **options)
        output.write(
            "predictions",
            scored_df.withColumnsRenamed(
                {"target_ts": "hour_ts", "prob_congestion": "y_proba"}
            ),
        )
        history_df = read_documents(output.spark, output.path("history")).toDF(
            "run_id", "doc"
        )
        output.write("learning_curves", curves_of(history_df).drop("run_id"))

    def train_detecting_trees(self, output: Store, **options) -> None:
        """Train a tree classifier on same-hour loads and write its predictions."""
        output.write(
            "predictions",
            network_tree_classifier(
                output.spark, self.store.root, output.root, **options
            ),
        )

    def train_forecasting_trees(
        self, output: Store, *, seed: int, **tuning_options
    ) -> None:
        """Train a tree forecaster on lag features from the previous 24 hours and write its predictions."""
        samples_df = with_lag_features(
            preparation.stored(self.store.child("prepared"), "labels")
        )
        train_df, val_df = (
            samples_df.filter(F.col("split") == split) for split in ("train", "val")
        )
        model = fit_forecaster(
            train_df, TreeParams(seed=seed), output, Tuning(**tuning_options), val_df
        )
        output.write(
            "predictions", model.score(samples_df).withColumnRenamed("label", "y_true")
        )

    def compare(self, output: Store) -> None:
        """Write a comparison of both models' test metrics."""
        test_metrics_df = all_metrics(
            self.predictions().filter(F.col("split") == "test"), ["split", "model"]
        )
        output.write(
            "test_metrics", compare_models(test_metrics_df, ["split"]).drop("split")
        )

    def predictions(self) -> DataFrame:
        """Return the union of both models' predictions, with a ``model`` column and the node and edge counts."""
        tree_df, gcn_df = (
            self.store.child(model)
            .read("predictions", PREDICTIONS_SCHEMA)
            .select(F.lit(model).alias("model"), "*")
            for model in ("tree", "gcn")
        )
        graph_stats = self.store.read_json("graph/reports/graph")
        return tree_df.union(gcn_df).withColumns(
            {
                name: F.lit(graph_stats[name]).cast("long")
                for name in ("n_nodes", "n_edges")
            }
        )


def congestion_study_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    epochs: int = 5,
    tree_trials: int = 0,
    halving: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Run or resume the study from the wide load files, with random splits; return both models' predictions.

    Setting ``tree_trials`` above 0 enables hyperparameter search for the tree model, and
    ``halving`` prunes poorly performing trials early.
    """
    study = Study(Store(spark, output_dir), data_dir)
    tree_stage = study.train_detecting_trees, asdict(Tuning(tree_trials, halving)) | {
        "seed": seed
    }
    study.run(
        {"seed": seed},
        {"needs_edge": False},
        {"epochs": epochs, "seed": seed},
        tree_stage,
    )
    return study.predictions()


def time_ordered_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_end: str | None = None,
    val_end: str | None = None,
    epochs: int = 10,
    tree_trials: int = 0,
    halving: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Run or resume the study with chronological splits, and return both models' hourly forecasts.

    To avoid look-ahead bias, the threshold, scaler, graph and models are all fitted on the first 70% of
    hours, or on those up to ``train_end``. A single-class validation or test split is reported but not fatal.

    Setting ``tree_trials`` above 0 enables hyperparameter search with time-series cross-validation.
    ``halving`` prunes poorly performing trials early, and requires both classes in the validation split.
    """
    study = Study(Store(spark, output_dir), data_dir)
    prepare_options = {
        "in_time_order": True,
        "train_end": train_end,
        "val_end": val_end,
    }
    gcn_options = {"epochs": epochs, "seed": seed, "allow_one_class": True}
    tree_stage = study.train_forecasting_trees, asdict(Tuning(tree_trials, halving)) | {
        "seed": seed
    }
    study.run(prepare_options, {"needs_edge": True}, gcn_options, tree_stage)
    threshold = (
        preparation.stored(study.store.child("prepared"), "threshold")
        .first()
        .threshold_kw
    )
    grouped_by_hour = study.predictions().groupBy(
        F.col("hour_ts").alias("target_ts"),
        "split",
        F.lit(threshold).alias("threshold_kw"),
        *("y_true", "n_nodes", "n_edges"),
    )
    return grouped_by_hour.agg(
        *(
            F.max(F.when(F.col("model") == model, F.col(f"y_{name}"))).alias(
                f"{model}_{name}"
            )
            for model in ("tree", "gcn")
            for name in ("proba", "pred")
        )
    )
