"""Test text statistics against plain Python, robust estimates against NumPy, and quality flags against labels."""

import math
import unicodedata
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadweave.llm import queries, robust_covariance
from loadweave.llm.corpus import read_corpus_table
from loadweave.llm.quality import OUTLIER_FEATURES, QualityConfig, assess_quality
from loadweave.llm.text_statistics import text_statistics
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    split_ascii_words,
    documents,
    in_order,
    get_physical_plan,
    generate_text,
    table,
    words,
)


def reference_statistics(text):
    tokens = split_ascii_words(text)
    lines = [line for line in (text or "").split("\n") if split_ascii_words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    categories = [unicodedata.category(char) for char in "".join(tokens)]
    return (
        len(tokens),
        len(categories),
        sum(char in "#*$%&|<>" for char in text or ""),
        categories.count("Lu"),
        sum(category[0] not in "LM" for category in categories),
        len(lines),
        len(lines) - len(set(lines)),
        len(
            {
                start + n
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for n in range(3)
            }
        ),
    )


def test_statistics_are_exact_despite_trigram_hash_collisions(spark):
    rng = Random(0)
    random_texts = [
        "".join(rng.choices("ab A#  \n\r", k=rng.randrange(80))) for _ in range(200)
    ]
    # The last text has enough distinct trigrams to cause dozens of 32-bit hash collisions.
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "ab c d a bc d",
        *random_texts,
        " ".join(map(str, range(500_000))),
    ]
    stats_df = text_statistics(documents(spark, texts).repartition(2), F.col("doc_id"))
    assert [row[1:] for row in in_order(stats_df)] == [
        reference_statistics(text) for text in texts
    ]
    assert "Python" not in get_physical_plan(stats_df)
    assert (
        "sort_array"
        not in get_physical_plan(stats_df.where("n_repeat_words > 0"))
        .partition("Filter")[2]
        .splitlines()[0]
    )


def test_chi_square_quantiles_match_published_values():
    actual = [
        robust_covariance.chi_square_quantile(*case)
        for case in [(0.95, 1), (0.5, 2), (0.975, 6)]
    ]
    assert actual == pytest.approx([3.841459, 1.386294, 14.449375])


def test_robust_estimates_exclude_outliers_per_cohort(cramped):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.8, 0.0], [0.8, 1.0, -0.3], [0.0, -0.3, 2.0]])
    inliers = rng.multivariate_normal([5, 0, -5], covariance, 1600)
    points = np.vstack([inliers, rng.normal([9, -4, -5], 0.5, (400, 3))])
    rows = (
        [("hot", point) for point in points.tolist()]
        + [("tiny", [0.0] * 3)] * 5
        + [("flat", [1.0] * 3)] * 30
    )
    points_df = table(cramped, rows, "cohort string, point array<double>").withColumn(
        "resolution", F.lit([1e-3] * 3)
    )
    fits_df = robust_covariance.fit(points_df, 3, support=0.75)
    estimates = dict(
        fits_df.select(
            "cohort", robust_covariance.estimate_from_moments(F.col("shape"), 3)
        ).collect()
    )
    assert (estimates["tiny"].centre, estimates["flat"].centre) == (
        [0.0] * 3,
        [1.0] * 3,
    )

    centre = np.array(estimates["hot"].centre)
    precision = np.reshape(estimates["hot"].precision, (3, 3))
    np.testing.assert_allclose(
        np.linalg.inv(precision), covariance, atol=0.15, rtol=0.6
    )
    assert estimates["hot"].log_determinant == pytest.approx(
        -np.linalg.slogdet(precision)[1]
    )
    support_indices = np.argsort(
        np.einsum("pi,ij,pj->p", points - centre, precision, points - centre)
    )[:1500]
    assert support_indices.max() < len(inliers)
    np.testing.assert_allclose(points[support_indices].mean(axis=0), centre, atol=0.02)


def test_outlier_detection_is_per_source_and_unaffected_by_duplicates(spark):
    rng = Random(1)

    def make_tabular_text():
        return generate_text(rng, 120).replace(" ", "| ")

    rows = [(generate_text(rng, 120), "news") for _ in range(300)] + [
        (make_tabular_text(), "tables") for _ in range(70)
    ]
    rows += [(make_tabular_text(), "news")] * 400 + [
        (generate_text(rng, 120), "rare"),
        (generate_text(rng, 120).upper(), None),
    ]
    results = in_order(
        assess_quality(
            table(
                spark,
                [(n, text, "aa", source) for n, (text, source) in enumerate(rows)],
            )
        )
    )
    assert [row.kept for row in results] == [True] * 370 + [False] * 400 + [True, False]
    assert not any(row.base_failed for row in results)
    assert (results[0].cohort, results[-1].cohort) == ('["aa","news"]', '["aa",null]')


def test_base_rules_apply_at_threshold_boundaries_in_small_corpus(spark):
    distinct_words = [f"{word}{n}" for n, word in enumerate(words(Random(2), 50))]
    word_lists = [
        distinct_words[:49],
        distinct_words,
        distinct_words + ["a"] * 50,
        distinct_words + ["a"] * 51,
    ]
    results = in_order(assess_quality(documents(spark, map(" ".join, word_lists))))
    assert (
        [row.kept for row in results]
        == [not row.base_failed for row in results]
        == [False, True, True, False]
    )


def mahalanobis_distances(points, centre, covariance):
    return np.sqrt(
        np.einsum(
            "pi,ij,pj->p", points - centre, np.linalg.inv(covariance), points - centre
        )
    )


def reference_mcd(stats_rows):
    """Return the feature vectors and their minimum covariance determinant (MCD) fit, using C-steps from 20 random starts."""
    points, shifted_points = (
        np.sqrt(
            [
                [
                    (row[numerator] + n_steps * step) / row[denominator]
                    for numerator, denominator, step in OUTLIER_FEATURES
                ]
                for row in stats_rows
            ]
        )
        for n_steps in (0, 1)
    )
    regularization = np.diag((shifted_points - points).mean(axis=0) ** 2)
    rng = np.random.default_rng(0)
    estimates = []
    # Consistency correction: the central 75% of a six-dimensional normal distribution has this fraction of its variance.
    variance_ratio = 0.7344
    for _ in range(20):
        support = rng.permutation(points)[:12]
        for _ in range(30):
            estimate = (
                support.mean(axis=0),
                np.cov(support.T, bias=True) / variance_ratio + regularization,
            )
            support = points[
                np.argsort(mahalanobis_distances(points, *estimate))[
                    : math.ceil(0.75 * len(points))
                ]
            ]
        estimates.append(estimate)
    return points, *min(estimates, key=lambda estimate: np.linalg.det(estimate[1]))


def test_distances_match_numpy_and_detect_multivariate_outliers(spark):
    rng = Random(3)

    def make_text(n_capitals, n_periods):
        indexed_words = enumerate(words(rng, 2000))
        return " ".join(
            (word.title() if n < n_capitals else word) + "." * (n < n_periods)
            for n, word in indexed_words
        )

    # Capital and period counts vary widely but are strongly correlated.
    inliers = [
        make_text(n, n + rng.randint(-5, 5))
        for n in (rng.randint(100, 500) for _ in range(300))
    ]
    results = in_order(
        assess_quality(
            documents(spark, [*inliers, make_text(150, 450), make_text(450, 150)])
        )
    )
    points, centre, covariance = reference_mcd(results)
    expected = mahalanobis_distances(points, centre, covariance)
    np.testing.assert_allclose(
        [row.distance for row in results], expected, rtol=0.2, atol=0.5
    )
    max_distance = QualityConfig().max_distance
    assert (
        [row.kept for row in results]
        == (expected <= max_distance).tolist()
        == [True] * 300 + [False] * 2
    )
    assert (
        mahalanobis_distances(points, centre, np.diag(np.diag(covariance)))[-2:].max()
        < max_distance / 3
    )


def test_distances_are_stable_when_cohort_grows_by_one_document(spark):
    rng = Random(4)
    title_cased = [generate_text(rng, 100).title() for _ in range(60)]
    rows = [(text, "a") for text in title_cased[:59]] + [
        (text, "b") for text in title_cased
    ]
    rows += [(generate_text(rng, 100), "c") for _ in range(500)]
    results = in_order(
        assess_quality(
            table(
                spark,
                [(n, text, "aa", source) for n, (text, source) in enumerate(rows)],
            )
        )
    )
    small_cohort_distances, large_cohort_distances = (
        [row.distance for row in cohort] for cohort in (results[:59], results[59:118])
    )
    np.testing.assert_allclose(small_cohort_distances, large_cohort_distances, rtol=0.2)
    assert all(row.kept for row in results)


def test_quality_flags_match_provided_labels(spark, medium_dir):
    quality_df = queries.apply_quality_rules(spark, medium_dir).where("n_words >= 50")
    kept_by_label = (
        quality_df.join(read_corpus_table(spark, medium_dir, "labels"), "doc_id")
        .toPandas()
        .groupby("quality")
        .kept
    )
    assert kept_by_label.mean()[1] >= 0.99 and kept_by_label.mean()[0] <= 0.02
