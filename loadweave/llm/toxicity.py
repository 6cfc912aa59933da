"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadweave.llm import toxicity_features
from loadweave.llm.batches import apply_in_batches
from loadweave.llm.corpus import balanced_sample, sanitized_text
from loadweave.operators.joins import Lookup
from loadweave.operators.parallel import repartition_by_keys
from loadweave.operators.staging import create_small_df, staged
from loadweave.sources.store import Store

_EXAMPLES_PER_TASK = 100_000
# Isotonic calibration creates ties. Blending in this fraction of the raw score preserves the ranking.
_TIE_BREAK = 0.001
_COUNT_COLUMNS = ("toxic_words", "clean_words", "toxic_texts")


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the lexicon, the trees and the calibration."""

    # Maximum number of labelled documents to sample, balanced between the classes where possible.
    max_examples: int = 20_000
    n_folds: int = 5
    # Thresholds for adding a stem to the lexicon: the number of toxic texts that contain it, its
    # toxic-to-clean frequency ratio, and the likelihood-ratio statistic of that difference.
    min_toxic_texts: int = 3
    min_ratio: float = 5.0
    min_evidence: float = 20.0
    n_trees: int = 30
    max_depth: int = 3
    learning_rate: float = 0.2
    seed: int = 0


def _feature_vector(lexicon: Mapping[str, float]) -> Column:
    values = apply_in_batches(
        sanitized_text(),
        partial(toxicity_features.features, learned=lexicon),
        "array<double>",
    )
    return array_to_vector(values).alias("features")


def _sample_examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Return a deduplicated sample of texts with their ``label``, ``weight`` and ``fold``."""
    valid_labels = labels.select(
        "doc_id", F.col("toxic").try_cast("int").alias("label")
    ).filter("label in (0, 1)")
    sampled_labels = Lookup(
        balanced_sample(valid_labels, settings.max_examples, settings.seed).distinct(),
        "doc_id",
    )
    texts = (
        sampled_labels.attach(docs.select("doc_id", sanitized_text().alias("text")))
        .select("text", "label", "weight")
        .distinct()
    )
    return staged(
        repartition_by_keys(texts, "text").withColumn(
            "fold", F.pmod(F.xxhash64("text"), settings.n_folds)
        )
    )


def _learn_lexicons(
    examples: DataFrame, settings: ToxicitySettings
) -> list[dict[str, float]]:
    """Return lexicons mapping stems to log frequency ratios: one per held-out fold, then one from all folds."""
    is_toxic = F.col("label")
    n_words = F.col("n_words")
    stems = F.inline(
        apply_in_batches(
            F.col("text"),
            toxicity_features.stem_counts,
            toxicity_features.STEM_COUNTS_TYPE,
        )
    )
    sums = [F.sum(n_words * is_toxic), F.sum(n_words * (1 - is_toxic)), F.sum(is_toxic)]
    fold_counts = (
        examples.select("label", "fold", stems)
        .groupBy("stem", "fold")
        .agg(*sums)
        .toDF("stem", "fold", *_COUNT_COLUMNS)
    )
    with_totals = fold_counts.withColumns(
        {
            f"all_{name}": F.sum(name).over(Window.partitionBy("stem"))
            for name in _COUNT_COLUMNS
        }
    )
    counts = staged(
        with_totals.filter(F.col("all_toxic_texts") >= settings.min_toxic_texts)
    )
    fold_totals = counts.filter("stem = ''").collect()

    def build_lexicon(held_out: int | None) -> dict[str, float]:
        n_toxic, n_clean = (
            sum(row[name] for row in fold_totals if row.fold != held_out)
            for name in _COUNT_COLUMNS[:2]
        )
        if not (n_toxic and n_clean):
            return {}
        stem_counts = (
            counts if held_out is None else counts.filter(F.col("fold") == held_out)
        )
        toxic, clean, n_texts = (
            F.col(f"all_{name}") - (0 if held_out is None else F.col(name))
            for name in _COUNT_COLUMNS
        )
        toxic_fraction = n_toxic / (n_toxic + n_clean)
        ratio = (toxic / toxic_fraction + 1) / (clean / (1 - toxic_fraction) + 1)
        cells = [(toxic, toxic_fraction), (clean, 1 - toxic_fraction)]
        g_statistic = 2 * sum(
            F.coalesce(n * F.log(n / (toxic + clean) / expected), F.lit(0))
            for n, expected in cells
        )
        candidates = stem_counts.filter(
            (n_texts >= settings.min_toxic_texts) & (ratio >= settings.min_ratio)
        )
        return dict(
            candidates.filter(g_statistic >= settings.min_evidence)
            .select("stem", F.log(ratio))
            .collect()
        )

    return [build_lexicon(fold) for fold in [*range(settings.n_folds), None]]


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon, the trees and their calibration. Without trees every score is ``base_rate``."""

    lexicon: dict[str, float]
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityModel":
        """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

        Features use out-of-fold lexicons to prevent target leakage, which would make the trees overfit
        to the lexicon. The first fold is held out for calibration and reweighted to the true class
        distribution. Identical texts are deduplicated. If the training folds lack either class, no trees
        are trained, and the base rate is the weighted fraction of toxic examples, or 0 if there are none.
        """
        examples = _sample_examples(docs, labels, settings)
        is_training = F.col("fold") > 0
        base_rate, n_classes, n_examples = examples.agg(
            F.sum(F.col("label") * F.col("weight")) / F.sum("weight"),
            F.count_distinct(F.when(is_training, F.col("label"))),
            F.count("*"),
        ).first()
        if n_classes < 2:
            return cls({}, base_rate or 0.0)
        *out_of_fold_lexicons, lexicon = _learn_lexicons(examples, settings)
        folds = (
            examples.filter(F.col("fold") == fold).select(
                "*", _feature_vector(fold_lexicon), F.xxhash64("text").alias("order")
            )
            for fold, fold_lexicon in enumerate(out_of_fold_lexicons)
        )
        featurized = staged(reduce(DataFrame.union, folds).drop("text"))
        training = featurized.filter(is_training).repartition(
            1 + n_examples // _EXAMPLES_PER_TASK
        )
        trees = GBTClassifier(
            maxIter=settings.n_trees,
            maxDepth=settings.max_depth,
            stepSize=settings.learning_rate,
            maxBins=64,
            minInstancesPerNode=3,
            seed=settings.seed,
        ).fit(training.sortWithinPartitions("order"))
        return cls(
            lexicon,
            base_rate,
            trees,
            _fit_calibration(_with_raw_score(trees, featurized.filter(~is_training))),
        )

    def save(self, store: Store) -> None:
        """Save all model artifacts as a new version of ``toxicity_model``."""
        with store.bundle("toxicity_model") as bundle:
            bundle.write_json(
                "words", {"lexicon": self.lexicon, "base_rate": self.base_rate}
            )
            if self.trees is not None:
                bundle.write_model("trees", self.trees)
                bundle.write_model("calibration", self.calibration)

    @classmethod
    def load(cls, store: Store) -> "ToxicityModel":
        """Load a model written by ``save``."""
        bundle = Store(store.spark, store.path("toxicity_model"))
        model_classes = {
            "trees": GBTClassificationModel,
            "calibration": IsotonicRegressionModel,
        }
        models = {
            name: model_cls.load(bundle.path(name))
            for name, model_cls in model_classes.items()
            if bundle.has(name)
        }
        return cls(**bundle.read_json("words"), **models)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a ``score`` from 0 to 1, computed from its text alone without a shuffle.

        A null or empty text is scored normally, with all features set to 0.
        """
        if self.trees is None:
            return docs.select("doc_id", F.lit(self.base_rate).alias("score"))
        calibrated = self.calibration.transform(
            _with_raw_score(
                self.trees, docs.select("doc_id", _feature_vector(self.lexicon))
            )
        )
        score = (1 - _TIE_BREAK) * F.col("prediction") + _TIE_BREAK * F.col("raw")
        return calibrated.select("doc_id", score.alias("score"))


def _with_raw_score(trees: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return trees.transform(df).select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias("raw")
    )


def _fit_calibration(scored: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression from ``raw`` score to toxic rate.

    Most clean texts land in the same leaves, so equal scores are pre-aggregated before the shuffle.
    Anchor points at 0 and 1 keep the curve defined when the examples lack a class.
    """
    anchor_rows = [
        {"raw": float(label), "label": label, "weight": 1.0} for label in (0, 1)
    ]
    anchors = create_small_df(
        scored.sparkSession, anchor_rows, "raw double, label int, weight double"
    )
    toxic_rate = F.sum(F.col("label") * F.col("weight")) / F.sum("weight")
    by_score = scored.select(anchors.columns).union(anchors).groupBy("raw")
    points = by_score.agg(toxic_rate.alias("label"), F.sum("weight").alias("weight"))
    return IsotonicRegression(featuresCol="raw", weightCol="weight").fit(points)
