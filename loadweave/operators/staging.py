"""Checkpointing and staging of intermediate results on shared storage, so they survive executor loss."""

import tempfile
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from loadweave.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Staged rows hold long arrays; small row groups keep the reader's column batches small.
_ROW_GROUP_BYTES = 16 * 2**20
_PER_VALUE_OPTIONS = (
    "parquet.enable.dictionary",
    "parquet.column.statistics.enabled",
    "parquet.size.statistics.enabled",
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory if none is set."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="loadweave-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory on shared storage that exists for the lifetime of the application."""
    return files.make_scratch_folder(
        spark, get_checkpoint_dir(spark), f"loadweave-{purpose}"
    )


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Materialise the DataFrame and truncate its lineage, preserving partitioning and row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def get_parquet_options(df: DataFrame) -> dict[str, str]:
    """Return Parquet write options. Arrays use plain encoding, which is faster and lets overlapping windows compress."""
    array_cols = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    array_options = {
        f"{option}#{name}.list.element": "false"
        for name in array_cols
        for option in _PER_VALUE_OPTIONS
    }
    return {"compression": "zstd"} | array_options


def staged(df: DataFrame) -> DataFrame:
    """Materialise the DataFrame as a scratch Parquet table, which is compact and supports column pruning."""
    spark = df.sparkSession
    path = files.join(create_scratch_dir(spark, "staged"), "table")
    df.write.options(**get_parquet_options(df)).option(
        "parquet.block.size", _ROW_GROUP_BYTES
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def to_arrow_table(rows: Sequence[dict], schema: str) -> pa.Table:
    """Convert a few result or parameter rows to an Arrow table with the given Spark DDL schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def create_small_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a few result or parameter rows via Arrow, so reading it needs no Python worker."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)
