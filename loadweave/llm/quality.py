"""Quality filtering: two fixed rules, followed by robust outlier detection per language and source.

Text statistics vary across languages and sources, so their distribution is estimated for each cohort.
The minimum covariance determinant (MCD) estimator keeps the outliers being detected from skewing that
estimate. Everything runs in built-in DataFrame functions.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadweave.llm import robust_covariance
from loadweave.llm.corpus import document_key
from loadweave.llm.text_statistics import REPEAT_WINDOW_WORDS, text_statistics
from loadweave.operators.joins import Lookup
from loadweave.operators.staging import staged

# Entries are (numerator, denominator, increment). A feature is the square root of the ratio, to stabilize variance.
# The increment is what one more occurrence adds to the numerator; a repeat counts two windows.
OUTLIER_FEATURES = (
    ("word_chars", "n_words", 1),
    ("n_symbols", "word_chars", 1),
    ("n_capitals", "word_chars", 1),
    ("n_non_letters", "word_chars", 1),
    ("n_dup_lines", "n_lines", 1),
    ("n_repeat_words", "n_words", 2 * REPEAT_WINDOW_WORDS),
)

# Grouping columns for each cohort level, from coarsest to finest.
_COHORT_COLUMNS = {"corpus": (), "language": ("lang",), "own": ("lang", "source")}


@dataclass(frozen=True)
class QualityConfig:
    """Thresholds for the fixed rules and settings for outlier detection."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # Fraction of a cohort used to fit its estimate. The rest can be outliers without skewing it.
    support: float = 0.75
    # Upper bound on the fraction rejected from any population with the estimated mean and covariance.
    false_alarm_rate: float = 0.025
    # Number of distinct documents at which a cohort's estimate has the same weight as its parent cohort's.
    # Tiny cohorts, which may be all outliers, get almost no weight; at twice this size the weight is close to 1.
    half_weight_size: int = 40

    @property
    def max_distance(self) -> float:
        """The Chebyshev distance threshold.

        A chi-square threshold assumes normal tails, and a single phone number in a text violates that assumption.
        """
        return math.sqrt(len(OUTLIER_FEATURES) / self.false_alarm_rate)


def _cohort_key(level: str) -> Column:
    return F.to_json(F.array(*_COHORT_COLUMNS[level]).cast("array<string>"))


def _position() -> dict[str, Column]:
    """Build the feature vector ``point`` and its ``resolution``, each feature's change from one more occurrence."""

    def sqrt_ratio(numerator: str, denominator: str, increment: int = 0) -> Column:
        return F.sqrt(
            (F.col(numerator) + increment) / F.greatest(denominator, F.lit(1))
        )

    return {
        "point": F.array(
            *(sqrt_ratio(num, denom) for num, denom, _ in OUTLIER_FEATURES)
        ),
        "resolution": F.array(
            *(
                sqrt_ratio(num, denom, increment) - sqrt_ratio(num, denom)
                for num, denom, increment in OUTLIER_FEATURES
            )
        ),
    }


def _fit_cohort_estimates(stats: DataFrame, config: QualityConfig) -> Lookup:
    """Fit an ``estimate`` per language and source ``cohort``, shrinking small cohorts toward their parents."""
    count_columns = {
        name for num, denom, _ in OUTLIER_FEATURES for name in (num, denom)
    }
    grouped = stats.filter("NOT base_failed").groupBy(
        "lang", "source", *sorted(count_columns)
    )
    points = staged(
        grouped.agg(F.count_distinct("text_hash").alias("n_texts"))
        .withColumns(_position())
        .drop(*count_columns)
    )
    cohort_points = points.withColumn(
        "cohort", F.explode(F.array(*map(_cohort_key, _COHORT_COLUMNS)))
    )
    cohort_sizes = (
        cohort_points.groupBy("cohort")
        .agg(F.sum("n_texts").alias("n_texts"))
        .hint("merge")
    )
    fits = Lookup(
        robust_covariance.fit(
            cohort_points, len(OUTLIER_FEATURES), config.support
        ).join(cohort_sizes, "cohort"),
        "cohort",
    )

    def shrink_to_parent(parent_moments: Column, fit: Column) -> Column:
        weight = 1 - 0.5 ** (fit["n_texts"] / config.half_weight_size) ** 3
        return F.when(
            weight.isNotNull(),
            robust_covariance.mixture_moments(fit["shape"], parent_moments, weight),
        ).otherwise(parent_moments)

    cohort_keys = stats.select(
        *(_cohort_key(level).alias(level) for level in _COHORT_COLUMNS)
    ).distinct()
    with_fits = fits.attach(
        cohort_keys, {level: f"{level}_" for level in _COHORT_COLUMNS}, how="left"
    )
    _, *child_fits = (
        F.struct(
            F.col(f"{level}_n_texts").alias("n_texts"),
            F.col(f"{level}_shape").alias("shape"),
        )
        for level in _COHORT_COLUMNS
    )
    moments = with_fits.withColumn(
        "shape",
        F.aggregate(F.array(*child_fits), F.col("corpus_shape"), shrink_to_parent),
    )
    estimate = robust_covariance.estimate_from_moments(
        F.col("shape"), len(OUTLIER_FEATURES)
    )
    return Lookup(
        moments.select(F.col("own").alias("cohort"), estimate.alias("estimate")),
        "cohort",
    )


def _evaluate_rules(
    docs: DataFrame, passthrough: Column, config: QualityConfig
) -> DataFrame:
    """Return each row's ``passthrough`` column, text statistics and rule results. Statistics are computed only once."""
    cohort_columns = [
        F.col(name).cast("string").alias(name) for name in ("lang", "source")
    ]
    stats = staged(
        text_statistics(
            docs, passthrough, *cohort_columns, F.xxhash64("text").alias("text_hash")
        )
    )
    too_repetitive = 100 * F.col("n_repeat_words") > config.max_repeat_percent * F.col(
        "n_words"
    )
    flagged = stats.withColumn(
        "base_failed", (F.col("n_words") < config.min_words) | too_repetitive
    )
    with_estimates = _fit_cohort_estimates(flagged, config).attach(
        flagged.withColumns(_position() | {"cohort": _cohort_key("own")}), how="left"
    )
    squared_distance = robust_covariance.squared_mahalanobis(
        F.col("point"), F.col("estimate"), len(OUTLIER_FEATURES)
    )
    is_outlier = F.coalesce(F.col("distance") > config.max_distance, F.lit(False))
    return with_estimates.withColumn(
        "distance", F.sqrt(F.abs(squared_distance))
    ).select(
        *stats.drop("lang", "source", "text_hash").columns,
        "base_failed",
        "cohort",
        "distance",
        (~F.col("base_failed") & ~is_outlier).alias("kept"),
    )


def assess_quality(
    docs: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return each row's ``doc_key``, ``doc_id``, ``text_statistics`` columns and quality rule results.

    ``base_failed`` flags texts with too few words (including null and empty texts) or too many words in
    repeated windows. The remaining rows are used to fit the estimates, deduplicated by their statistics so
    that copies cannot dominate a cohort. A null ``lang`` or ``source`` is treated as a separate value.

    ``distance`` is the Mahalanobis distance from the ``cohort`` of the row's language and source. Each cohort's
    estimate is shrunk toward its language's, which is in turn shrunk toward the corpus estimate. A cohort's own
    weight grows smoothly with its document count. ``kept`` is false if a fixed rule fails or the distance is
    strictly greater than ``config.max_distance``. The distance is null only if no document passes the fixed rules.
    """
    results = _evaluate_rules(docs, document_key(), config)
    return results.select("doc_key", "doc_key.doc_id", *results.drop("doc_key").columns)


def drop_low_quality(
    docs: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return the rows that ``assess_quality`` keeps, with all their columns. Each is evaluated in its own cohort.

    Rows are materialized with their statistics, which avoids joining the results back. Fitting reads
    only the statistics, and no text is shuffled unless the estimates are too large to broadcast.
    """
    return (
        _evaluate_rules(docs, F.struct("*").alias("row"), config)
        .filter("kept")
        .select("row.*")
    )
