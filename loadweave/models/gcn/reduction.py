"""Tree aggregation of per-task results, so that no single task or the driver has to receive them all."""

import math
from collections.abc import Iterable
from operator import itemgetter

from pyspark import RDD

# Maximum number of partial results sent to a single task or to the driver.
FAN_IN = 32


def sum_elementwise[T](lists: Iterable[list[T]]) -> list[T]:
    """Return the element-wise sum of equal-length lists."""
    return [sum(rest, first) for first, *rest in zip(*lists)]


def tree_sum(partials: RDD, fan_in: int = FAN_IN) -> list:
    """Apply ``sum_elementwise`` to an RDD with one list per partition, in a single job.

    The summation order is fixed, so floating-point rounding is reproducible.
    """

    def sum_in_order(indexed_sums: Iterable[tuple[int, list]]) -> list:
        return sum_elementwise(
            sums for _, sums in sorted(indexed_sums, key=itemgetter(0))
        )

    level = partials.mapPartitionsWithIndex(
        lambda index, lists: [(index, sums) for sums in lists]
    )
    while (n_partitions := level.getNumPartitions()) > fan_in:
        shuffled = level.partitionBy(
            math.ceil(n_partitions / fan_in), lambda index: index // fan_in
        )
        level = shuffled.mapPartitionsWithIndex(
            lambda index, indexed_sums: [(index, sum_in_order(indexed_sums))]
        )
    return sum_in_order(level.collect())
