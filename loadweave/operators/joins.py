"""Lookup joins that handle skewed join keys."""

import copy
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from loadweave.functions.numbers import sum_columns
from loadweave.limits import limit
from loadweave.operators.staging import checkpoint_df

# Any key outside this many most frequent keys has under 0.1% of the rows and needs no salting.
_MAX_SALTED_KEYS = 1024
_SAMPLE_ROWS_PER_TASK = 100
# Salts are hash-partitioned, so several per task are needed to balance the partitions.
_SALTS_PER_TASK = 16
_MAX_SALTS = 16_384
_SALT_COL = "_salt"


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    base_bytes = F.lit(16).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        return base_bytes + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(data_type, StructType):
        return sum_columns(
            [
                base_bytes,
                *(
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return base_bytes * (1 + F.coalesce(F.array_size(value), F.lit(0)))
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            base_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return F.coalesce(array_bytes, base_bytes)
    return base_bytes


class Lookup:
    """A lookup table with one row per key, checkpointed unless it is already ``stored``.

    The table is broadcast if its estimated size allows. Otherwise both sides are shuffled, and hot
    keys (a hub node, a giant component, a huge file) are salted to spread their rows across tasks.
    """

    def __init__(self, table: DataFrame, key: str, *, stored: bool = False):
        self.table = table if stored else checkpoint_df(table)
        self.key = key
        row_bytes = sum_columns(
            _estimate_value_bytes(F.col(field.name), field.dataType)
            for field in table.schema
        )
        self.n_rows, n_bytes = self.table.agg(F.count("*"), F.sum(row_bytes)).first()
        self.is_small = (n_bytes or 0) <= limit(table.sparkSession, "broadcastBytes")

    def alike(self, table: DataFrame) -> "Lookup":
        """Return a lookup for ``table`` that reuses this size estimate. It must be no larger than this table."""
        lookup = copy.copy(self)
        lookup.table = table
        return lookup

    def attach(
        self,
        df: DataFrame,
        prefixes: dict[str, str] | None = None,
        *,
        how: str = "inner",
    ) -> DataFrame:
        """Add the lookup table's non-key columns to ``df`` with an inner or left join.

        ``prefixes`` maps each join key in ``df`` to a prefix for the columns that its join adds.
        The default is a single join on the lookup's own key, with no prefix.
        """
        prefixes = prefixes or {self.key: ""}
        hot_keys = (
            {}
            if self.is_small
            else _find_hot_keys(df.select(F.explode(F.array(*prefixes))))
        )
        for on, prefix in prefixes.items():
            lookup_df = self.table.toDF(
                *(
                    on if name == self.key else prefix + name
                    for name in self.table.columns
                )
            )
            df = (
                df.join(F.broadcast(lookup_df), on, how)
                if self.is_small
                else _salted_join(df, lookup_df, on, how, hot_keys)
            )
        return df


def _find_hot_keys(keys_df: DataFrame) -> dict:
    """Sample for keys that exceed the per-task row limit, and map each to the number of tasks it needs."""
    task_rows = max(limit(keys_df.sparkSession, "taskRows"), 1)
    samples_per_task = min(task_rows, _SAMPLE_ROWS_PER_TASK)
    counts_df = (
        keys_df.toDF("key")
        .sample(samples_per_task / task_rows, seed=0)
        .groupBy("key")
        .count()
    )
    top_keys = (
        counts_df.filter(F.col("count") > samples_per_task)
        .orderBy(F.desc("count"))
        .take(_MAX_SALTED_KEYS)
    )
    return {key: math.ceil(count / samples_per_task) for key, count in top_keys}


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: str, how: str, hot_keys: dict
) -> DataFrame:
    if not hot_keys:
        return df.join(lookup_df.hint("merge"), on, how)
    n_salts = min(max(hot_keys.values()) * _SALTS_PER_TASK, _MAX_SALTS)
    is_hot = F.col(on).isNull() | F.col(on).isin(
        [key for key in hot_keys if key is not None]
    )
    salted_df = df.withColumn(
        _SALT_COL, F.when(is_hot, F.pmod(F.hash(*df.columns), n_salts)).otherwise(0)
    )
    replicated_df = lookup_df.withColumn(
        _SALT_COL,
        F.explode(F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))),
    )
    return salted_df.join(replicated_df.hint("merge"), [on, _SALT_COL], how).drop(
        _SALT_COL
    )
