"""Column expressions for arrays with one value per hour."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadweave.functions.numbers import quantile_position


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    The optimizer inlines a derived column into any lambda that references it, so it would be
    recomputed for every element. A lambda variable cannot be inlined.
    """
    return F.transform(F.array(value), body)[0]


def long_array(values: Iterable[int]) -> Column:
    """Build an ``array<bigint>`` literal from a single SQL expression, regardless of its length."""
    return F.expr(f"array({', '.join(str(int(value)) for value in values)})").cast(
        "array<bigint>"
    )


def array_sum(values: Column) -> Column:
    """Sum the elements of an array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def sum_squared_deviations(values: Column, centre: Column) -> Column:
    """Sum the squared deviations of the elements from ``centre``."""
    return let_bind(
        centre,
        lambda mean: F.aggregate(
            values, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
        ),
    )


def array_quantile(values: Column, count: int, fraction: float) -> Column:
    """Compute the exact, linearly interpolated quantile of ``count`` values. The array may omit zeros."""
    if count == 0:
        return F.lit(None).cast("double")
    *ranks, weight = quantile_position(fraction, count)

    def interpolate(ordered: Column) -> Column:
        # Negative values keep their rank; positive values shift up by the number of omitted zeros.
        n_zeros = count - F.size(ordered)
        zero = F.lit(0.0)
        low, high = (
            F.least(F.get(ordered, n), zero)
            + F.greatest(F.get(ordered, n - n_zeros), zero)
            for n in ranks
        )
        return low + (high - low) * weight

    return let_bind(F.sort_array(values), interpolate)
