"""Size thresholds used to choose between execution strategies.

Each can be overridden with the Spark config ``spark.loadweave.<name>``. Exceeding a limit never
changes the result: the job only switches to a more distributed plan.
"""

from pyspark.sql import SparkSession

CONF_PREFIX = "spark.loadweave."

DEFAULTS = {
    # Maximum measured size of a table that is broadcast to executors.
    "broadcastBytes": 32 * 2**20,
    # Maximum size of a single in-memory matrix in a task.
    "taskBytes": 64 * 2**20,
    # Maximum rows per key, or per contracted graph, processed by a single task.
    "taskRows": 1_000_000,
    # Maximum size of a graph that is replicated to every task, so each can evaluate full samples locally.
    # A task then needs 4 bytes per node for each channel of each graph layer: 0.3 GB in total for the default network.
    "replicatedNodes": 400_000,
    "replicatedBytes": 128 * 2**20,
    # With many independent graphs, the maximum size of a graph that a single task scores for all hours.
    "taskNodes": 65_536,
    # Maximum hours of a meter's time series stored in one row.
    "periodHours": 4096,
}


def limit(spark: SparkSession, name: str) -> int:
    """Return the named limit from the session config, falling back to its default."""
    return int(spark.conf.get(CONF_PREFIX + name, str(DEFAULTS[name])))


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism
