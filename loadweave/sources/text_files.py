"""Read folders of text files as numbered lines or as whole documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadweave.limits import parallelism
from loadweave.operators.joins import Lookup
from loadweave.operators.parallel import estimate_task_count
from loadweave.operators.staging import checkpoint_df

# Split lines on line feeds only; the parsers strip carriage returns as whitespace.
LINE_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def derive_file_id(path: Column) -> Column:
    """Extract the file id from a ``file_id=<n>`` folder in the path, falling back to a hash of the path."""
    explicit_id = F.nullif(
        F.regexp_extract(path, r"/file_id=(-?[0-9]+)/", 1), F.lit("")
    )
    return F.coalesce(explicit_id.try_cast("long"), F.xxhash64(path))


def origin() -> list[Column]:
    """Return the ``path`` and ``block_start`` metadata columns of a file scan."""
    return [
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"),
    ]


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select ``line``, ``path`` and ``block_start`` from a batch or streaming scan of text files."""
    return text_df.select(F.col("value").alias("line"), *origin())


def number_in_scan_order(
    df: DataFrame, group_key: Column, output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group of files that share a ``group_key``.

    ``df`` must have the ``origin`` columns and still be in scan order. A large file is read in blocks
    by many tasks. Each task numbers its own rows, and each block is offset by the row count of the
    preceding blocks, with files ordered by path.
    """
    block_id = F.concat_ws("@", "path", "block_start")
    position_cols = {
        "serial": F.monotonically_increasing_id(),
        "block": block_id,
        "whole": group_key,
    }
    # Spark's per-file open cost is several megabytes, so thousands of tiny files would create thousands of tasks.
    tagged_df = checkpoint_df(
        df.coalesce(estimate_task_count(df)).withColumns(position_cols)
    )
    blocks_df = tagged_df.groupBy("block", "whole", "path", "block_start").agg(
        F.min("serial").alias("first"), F.count("*").alias("n")
    )
    group_window = Window.partitionBy("whole").orderBy("path", "block_start")
    offset = F.sum("n").over(group_window) - F.col("n") - F.col("first")
    offset_lookup = Lookup(
        blocks_df.select("block", "n", offset.alias("shift")), "block"
    )
    numbered_df = offset_lookup.attach(tagged_df).withColumn(
        output_col, F.col("serial") + F.col("shift")
    )
    numbered_df = numbered_df.drop(
        "block", "whole", "block_start", "serial", "n", "shift"
    )
    # Repartition skewed input; otherwise one large file among small ones would be parsed by a single core.
    n_cores = parallelism(df.sparkSession)
    is_skewed = offset_lookup.table.agg(F.max("n") * n_cores > 2 * F.sum("n")).first()[
        0
    ]
    return numbered_df.repartition(n_cores) if is_skewed else numbered_df


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Convert ``with_file_metadata`` rows, still in scan order, to ``file_id``, ``line_no`` and ``line``."""
    path = F.col("path")
    return number_in_scan_order(lines_df, path, "line_no").select(
        derive_file_id(path).alias("file_id"), "line_no", "line"
    )


def scan_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read lines with file metadata from plain or compressed text files, searching folders recursively."""
    return with_file_metadata(
        spark.read.format("text")
        .options(**LINE_READ_OPTIONS)
        .load([str(path) for path in paths])
    )


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read text files with ``scan_lines`` and number the lines within each file."""
    return number_lines(scan_lines(spark, *paths))


def read_joined_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_no`` and ``line`` from one or more part files, concatenated in name order."""
    return number_in_scan_order(scan_lines(spark, path), F.lit(0), "line_no").select(
        "line_no", "line"
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under a folder as one row of ``file_id`` and ``doc``."""
    text_df = spark.read.text(str(path), wholetext=True, recursiveFileLookup=True)
    return text_df.select(
        derive_file_id(F.col("_metadata.file_path")).alias("file_id"),
        F.col("value").alias("doc"),
    )
