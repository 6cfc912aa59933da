"""Numeric expressions that are robust to dirty data."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Adding and then subtracting one of these rounds a double to a multiple of 2^-10 or 2^-38.
_ROUNDING_CONSTANTS = (1.5 * 2.0**42, 1.5 * 2.0**14)


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN and infinities (Spark orders NaN above infinity)."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), value)


def is_binary(label: Column) -> Column:
    """Return true if the class label is 0 or 1."""
    return label.isin(0, 1)


def binarize(value: Column, threshold: Column | float) -> Column:
    """Return 1 if the value is strictly above the threshold, otherwise 0 (including when either is null)."""
    return F.when(value > threshold, 1).otherwise(0)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_columns(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, terms)


def reproducible_sum(value: Column) -> Column:
    """Compute a deterministic sum that does not depend on row order or partitioning.

    A plain floating-point sum varies in its last bits between runs, which can flip the label of
    an hour that falls exactly on a threshold. Each value is split into high, low and residual
    parts. For realistic load magnitudes, each of the three parts sums without rounding error.
    """
    parts = []
    for constant in _ROUNDING_CONSTANTS:
        parts.append((value + constant) - constant)
        value = value - parts[-1]
    return sum_columns(F.sum(part) for part in [value, *reversed(parts)])


def checksum(columns: Iterable[str], where: Column | None = None) -> Column:
    """Aggregate rows into an order-independent checksum string that detects inserts, deletes and updates."""
    row_hash = F.when(F.lit(True) if where is None else where, F.xxhash64(*columns))
    return F.concat_ws(
        ":", F.count(row_hash), F.bit_xor(row_hash), F.sum(F.shiftright(row_hash, 44))
    )


def checksum_row_count(digest: Column) -> Column:
    """Extract the row count from a ``checksum`` string."""
    return F.substring_index(digest, ":", 1).cast("long")


def merge_checksums(first: str, second: str) -> str:
    """Combine two ``checksum`` strings into the checksum of the union of their rows."""
    if "0" in (first, second):
        return first if second == "0" else second
    counts, xors, sums = zip(
        *(map(int, digest.split(":")) for digest in (first, second))
    )
    return f"{sum(counts)}:{operator.xor(*xors)}:{sum(sums)}"


def quantile_position(fraction: float, count: int) -> tuple[int, int, float]:
    """Return the zero-based lower and upper ranks of a quantile and the interpolation weight."""
    position = fraction * (count - 1)
    return math.floor(position), math.ceil(position), position - math.floor(position)
