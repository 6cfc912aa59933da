"""Helpers for increasing parallelism where Spark's size-based defaults would leave cores idle."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from loadweave.limits import parallelism

_MIN_SPLIT_BYTES = 4 * 2**20
_MAX_THREADS = 16


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it is too small to split. Useful when parsing is expensive."""
    n_cores = parallelism(df.sparkSession)
    return (
        df.repartition(n_cores)
        if _estimate_size_bytes(df) < n_cores * _MIN_SPLIT_BYTES
        else df
    )


def estimate_task_count(df: DataFrame) -> int:
    """Return a task count of one per core, or more for large inputs, up to the session's shuffle partition count."""
    spark = df.sparkSession
    max_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    max_partitions = int(
        max_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(
        parallelism(spark),
        min(_estimate_size_bytes(df) // _MIN_SPLIT_BYTES, max_partitions),
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``estimate_task_count`` partitions.

    Adaptive query execution coalesces partitions by size, which leaves cores idle when the data is
    small but expensive to process, such as series that are about to be split into windows.
    """
    return df.repartition(estimate_task_count(df), *keys)


def run_concurrently(spark: SparkSession, tasks: Sequence[Callable]) -> list:
    """Run independent chains of Spark jobs concurrently and return their results in order."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(min(parallelism(spark), _MAX_THREADS)) as pool:
        return list(
            pool.map(lambda task: task(), [make_inheritable(task) for task in tasks])
        )
