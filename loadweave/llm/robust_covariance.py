"""Minimum covariance determinant (MCD) estimation for any number of cohorts, using DataFrame operations.

The MCD is the mean and covariance of the most tightly clustered fraction of the points. A concentration
step (C-step) selects the points closest to the current estimate and refits on them, which lowers the
determinant (Rousseeuw and Van Driessen, 1999). Each step runs for all cohorts at once using partial
aggregation, so large cohorts do not cause task skew.

A ``shape`` struct holds the moments: ``centre`` and a row-major ``covariance``. An ``estimate`` struct is
derived from it for computing distances, and holds ``centre``, ``precision`` and ``log_determinant``.
"""

import math
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadweave.functions.numbers import sum_columns
from loadweave.operators.joins import Lookup
from loadweave.operators.staging import staged

# Accuracy for percentile_approx: a C-step's subset is off by at most 1 / _RANK_ACCURACY of the cohort's points.
_RANK_ACCURACY = 1000
# The quartiles are only used for initialization, so lower accuracy is enough.
_QUARTILES = [0.25, 0.5, 0.75]
_QUARTILE_ACCURACY = 50
_NORMAL_IQR = 1.349
_LOG_DETERMINANT_TOLERANCE = 0.02


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    powers = (dof / 2 + n for n in range(200 + int(value)))
    return sum(
        math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def squared_mahalanobis(point: Column, estimate: Column, n_dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of an array column from an estimate."""
    deviations = [point[i] - estimate["centre"][i] for i in range(n_dimensions)]
    precision = estimate["precision"]
    return sum_columns(
        deviations[i]
        * deviations[j]
        * precision[i * n_dimensions + j]
        * (1 if i == j else 2)
        for i, j in combinations_with_replacement(range(n_dimensions), 2)
    )


def _shape(
    center: list[Column], upper_triangle: dict[tuple[int, int], Column]
) -> Column:
    """Build a moments struct, adding the cohort's squared ``resolution`` to the diagonal to keep it invertible."""
    dims = range(len(center))
    regularized = upper_triangle | {
        (i, i): upper_triangle[i, i] + F.col("resolution")[i] ** 2 for i in dims
    }
    covariance = F.array(
        *(
            regularized.get((min(i, j), max(i, j)), F.lit(0.0))
            for i in dims
            for j in dims
        )
    )
    return F.struct(F.array(*center).alias("centre"), covariance.alias("covariance"))


def mixture_moments(first: Column, second: Column, weight: Column) -> Column:
    """Return the moments of a mixture of ``first`` and ``second``, weighted by ``weight`` and ``1 - weight``."""

    def weighted_average(field: str) -> Column:
        return F.zip_with(
            first[field], second[field], lambda a, b: weight * a + (1 - weight) * b
        )

    mean_diff = F.zip_with(first["centre"], second["centre"], lambda a, b: a - b)
    between_covariance = F.flatten(
        F.transform(
            mean_diff,
            lambda a: F.transform(mean_diff, lambda b: weight * (1 - weight) * a * b),
        )
    )
    covariance = F.zip_with(
        weighted_average("covariance"), between_covariance, lambda a, b: a + b
    )
    return F.struct(
        weighted_average("centre").alias("centre"), covariance.alias("covariance")
    )


def estimate_from_moments(moments: Column, n: int) -> Column:
    """Convert ``n``-dimensional moments to an estimate with a precision matrix and log determinant.

    Applying the sweep operator to each diagonal element of a symmetric matrix yields its negated
    inverse, and the product of the pivots is its determinant (Goodnight, 1979).
    """

    def make_state(matrix: Column, log_determinant: Column) -> Column:
        return F.struct(matrix, log_determinant).cast(
            "struct<matrix: array<double>, log_determinant: double>"
        )

    def sweep(state: Column, k: Column) -> Column:
        matrix = state["matrix"]
        pivot = matrix[k * n + k]

        def sweep_element(element: Column, index: Column) -> Column:
            i, j = (index / n).cast("int"), index % n
            pivot_cases = F.when((i == k) & (j == k), -1 / pivot).when(
                (i == k) | (j == k), element / pivot
            )
            return pivot_cases.otherwise(
                element - matrix[i * n + k] * matrix[k * n + j] / pivot
            )

        return make_state(
            F.transform(matrix, sweep_element), state["log_determinant"] + F.log(pivot)
        )

    def to_estimate(state: Column) -> Column:
        precision = F.transform(state["matrix"], lambda element: -element).alias(
            "precision"
        )
        return F.struct(
            moments["centre"].alias("centre"),
            precision,
            state["log_determinant"].alias("log_determinant"),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(n - 1)),
        make_state(moments["covariance"], F.lit(0.0)),
        sweep,
        to_estimate,
    )


def _starts(points: DataFrame, n: int) -> DataFrame:
    """Return two initial estimates per cohort: one from means and variances, and one from medians and IQRs."""
    dims = range(n)
    summary = points.groupBy("cohort").agg(
        F.array(*(F.avg(F.col("resolution")[i]) for i in dims)).alias("resolution"),
        F.array(*(F.avg(F.col("point")[i]) for i in dims)).alias("means"),
        F.array(*(F.var_pop(F.col("point")[i]) for i in dims)).alias("variances"),
        F.array(
            *(
                F.percentile_approx(F.col("point")[i], _QUARTILES, _QUARTILE_ACCURACY)
                for i in dims
            )
        ).alias("q"),
    )
    robust_stddevs = [(F.col("q")[i][2] - F.col("q")[i][0]) / _NORMAL_IQR for i in dims]
    classical = _shape(
        [F.col("means")[i] for i in dims], {(i, i): F.col("variances")[i] for i in dims}
    )
    robust = _shape(
        [F.col("q")[i][1] for i in dims], {(i, i): robust_stddevs[i] ** 2 for i in dims}
    )
    initial_moments = summary.select(
        "cohort",
        "resolution",
        F.posexplode(F.array(classical, robust)).alias("start", "shape"),
    )
    return initial_moments.withColumn(
        "estimate", estimate_from_moments(F.col("shape"), n)
    )


class _ConcentrationStep:
    """A C-step whose column expressions are built once and reused across iterations."""

    def __init__(self, n: int, support: float):
        index_pairs = list(combinations_with_replacement(range(n), 2))
        point = F.col("point")
        self._support = support
        self._distance = squared_mahalanobis(point, F.col("estimate"), n)
        weight = F.col("inside")
        self._moments = [
            (F.sum(weight * point[i]) / F.sum(weight)).alias(f"mean_{i}")
            for i in range(n)
        ]
        for i, j in index_pairs:
            self._moments.append(
                (F.sum(weight * point[i] * point[j]) / F.sum(weight)).alias(
                    f"product_{i}_{j}"
                )
            )
        # These are constant within a fit. Passing them through the aggregation avoids joining back to the fits.
        self._carried = (
            F.array(*(F.max(F.col("resolution")[i]) for i in range(n))).alias(
                "resolution"
            ),
            F.max("estimate.log_determinant").alias("before"),
        )
        # Correct for the central subset of a normal distribution having less variance than the full distribution.
        consistency_factor = support / chi_square_cdf(
            chi_square_quantile(support, n), n + 2
        )
        means = [F.col(f"mean_{i}") for i in range(n)]
        covariance = {
            (i, j): consistency_factor
            * (F.col(f"product_{i}_{j}") - means[i] * means[j])
            for i, j in index_pairs
        }
        self._shape = _shape(means, covariance)
        self._estimate = estimate_from_moments(F.col("shape"), n)

    def step(self, points: DataFrame, fits: Lookup, *, is_first: bool) -> DataFrame:
        """Run one C-step and return the updated fits.

        A fit has converged (``settled``) once a step after the first lowers its log determinant by less
        than the tolerance.
        """
        scored = fits.attach(points).withColumn("distance", self._distance)
        radius = F.percentile_approx("distance", self._support, _RANK_ACCURACY).alias(
            "radius"
        )
        radii = fits.alike(
            scored.groupBy("cohort", F.col("start").alias("radius_start")).agg(radius)
        )
        # Use a 0/1 weight. A filter would push the distance into the join, making its generated code too large to compile.
        weight = (F.col("distance") <= F.col("radius")).cast("double")
        weighted = (
            radii.attach(scored)
            .filter("start = radius_start")
            .withColumn("inside", weight)
        )
        moments = weighted.groupBy("cohort", "start").agg(
            *self._moments, *self._carried
        )
        updated = moments.withColumn("shape", self._shape)
        improvement = F.col("before") - F.col("estimate.log_determinant")
        has_converged = F.coalesce(
            improvement < _LOG_DETERMINANT_TOLERANCE, F.lit(True)
        ) & F.lit(not is_first)
        return updated.withColumn("estimate", self._estimate).select(
            "cohort",
            "start",
            "resolution",
            "shape",
            "estimate",
            has_converged.alias("settled"),
        )


def fit(points: DataFrame, n_dimensions: int, support: float) -> DataFrame:
    """Fit the MCD moments (``shape``) of every ``cohort``, regardless of size. ``point`` values must be finite.

    ``support`` is the fraction of points used for each fit. A row's ``resolution`` is the smallest possible increment
    of each feature. Its cohort mean regularizes the covariance: it becomes the standard deviation of a constant
    feature and is negligible for a feature with real variance.

    Every fit iterates until it converges, which is guaranteed because each further step lowers a determinant that the
    resolution bounds from below. Converged fits are excluded from later iterations. Of a cohort's two
    initializations, the one that reaches the lower determinant is returned.
    """
    c_step = _ConcentrationStep(n_dimensions, support)
    converged = []
    fits = Lookup(staged(_starts(points, n_dimensions)), "cohort", stored=True)
    while not converged or not fits.table.isEmpty():
        updated = staged(
            c_step.step(points.drop("resolution"), fits, is_first=not converged)
        )
        converged.append(updated.filter("settled"))
        unconverged = updated.filter("NOT settled")
        fits = (
            fits.alike(unconverged)
            if fits.is_small
            else Lookup(unconverged, "cohort", stored=True)
        )
    best_moments = F.min_by("shape", F.struct("estimate.log_determinant", "start"))
    return (
        reduce(DataFrame.union, converged)
        .groupBy("cohort")
        .agg(best_moments.alias("shape"))
    )
