"""Row numbers, running sums and exact quantiles over sorted data too large for one task.

A window function processes each window partition in a single task. This module splits the sorted rows
into ranges instead. Each range is processed independently and offset by the totals of the preceding ranges.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadweave.functions.arrays import long_array
from loadweave.functions.numbers import quantile_position
from loadweave.limits import limit
from loadweave.operators.staging import checkpoint_df

_MONOTONIC_ID_COL = "_serial"
_RANGE_COL = "_range"
# Ranges are hash-partitioned, so several per task are needed to balance the partitions.
_RANGES_PER_TASK = 64

# monotonically_increasing_id() is the partition id followed by this many bits of row number.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its row count."""

    rows: DataFrame
    n_rows: int


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> NumberedRows:
    """Add a zero-based global row number. ``order_by`` must have no ties."""
    sorted_df = checkpoint_df(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)), initial=0
        )
    )
    row_number = long_array(offsets)[partition_id] + F.col(output_col) % 2**_ROW_BITS
    return NumberedRows(sorted_df.withColumn(output_col, row_number), offsets[-1])


@dataclass(frozen=True)
class SortedGroups:
    """Rows sorted within groups of any size and split into short contiguous ranges."""

    rows: DataFrame
    keys: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: str | Column
    ) -> "SortedGroups":
        """Sort each group by ``order_by``, which must be unique within a group."""
        range_size = max(2, limit(df.sparkSession, "taskRows") // _RANGES_PER_TASK)
        sorted_df = checkpoint_df(
            df.orderBy(*keys, order_by).withColumn(
                _MONOTONIC_ID_COL, F.monotonically_increasing_id()
            )
        )
        return cls(
            sorted_df.withColumn(
                _RANGE_COL, F.expr(f"{_MONOTONIC_ID_COL} div {range_size}")
            ),
            keys,
        )

    def running(
        self, sums: dict[str, Column], following: Sequence[str] = ()
    ) -> DataFrame:
        """Add an inclusive running sum and a group total for each expression in ``sums``.

        These are named ``<name>`` and ``<name>_total``. For each non-null column in ``following``,
        ``next_<name>`` holds its value in the group's next row.
        """
        range_keys = [_RANGE_COL, *self.keys]
        group_window = Window.partitionBy(*self.keys).orderBy(_RANGE_COL)
        total_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        subtotals_df = self.rows.groupBy(range_keys).agg(
            *(F.sum(expr).alias(name) for name, expr in sums.items()),
            *(F.min_by(name, _MONOTONIC_ID_COL).alias(name) for name in following),
        )
        offsets_df = subtotals_df.select(
            *range_keys,
            *(
                (F.sum(name).over(group_window) - F.col(name)).alias(name)
                for name in sums
            ),
            *(F.sum(name).over(total_window).alias(f"{name}_total") for name in sums),
            *(
                F.lead(name).over(group_window).alias(f"next_{name}")
                for name in following
            ),
        )
        range_window = Window.partitionBy(*range_keys).orderBy(_MONOTONIC_ID_COL)
        running_window = range_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        columns = {
            name: F.col(name) + F.sum(expr).over(running_window)
            for name, expr in sums.items()
        }
        columns |= {
            f"next_{name}": F.coalesce(F.lead(name).over(range_window), f"next_{name}")
            for name in following
        }
        return self.rows.join(offsets_df.hint("merge"), range_keys).withColumns(columns)


def exact_quantiles(
    counts_df: DataFrame, quantiles: Sequence[float], *, interpolate: bool = True
) -> list[float | None]:
    """Compute exact quantiles of ``value`` weighted by the count ``n``. Each is None if there are no observations.

    Without interpolation, a quantile is the smallest value whose cumulative frequency reaches it.
    """
    distinct_df = (
        counts_df.groupBy("value")
        .agg(F.sum("n").alias("n"))
        .withColumn("group", F.lit(0))
    )
    cumulative_df = SortedGroups.of(distinct_df, ["group"], "value").running(
        {"seen": F.col("n")}
    )

    def borders_quantile(q: Column) -> Column:
        position = q * (F.col("seen_total") - 1)
        return (F.floor(position) < F.col("seen")) & (
            F.ceil(position) >= F.col("seen") - F.col("n")
        )

    boundary_df = cumulative_df.filter(
        F.exists(F.lit([float(q) for q in quantiles]), borders_quantile)
    )
    boundary_rows = boundary_df.orderBy("value").take(2 * len(quantiles))

    def compute_quantile(q: float) -> float:
        if not interpolate:
            return next(
                row.value for row in boundary_rows if row.seen >= q * row.seen_total
            )
        *positions, weight = quantile_position(q, boundary_rows[0].seen_total)
        low, high = (
            next(row.value for row in boundary_rows if position < row.seen)
            for position in positions
        )
        return low + (high - low) * weight

    return [compute_quantile(q) if boundary_rows else None for q in quantiles]
