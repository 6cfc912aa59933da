"""Jobs that parse raw text files: wide-format load exports and dense adjacency matrices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadweave.operators.parallel import repartition_small_scan
from loadweave.operators.staging import checkpoint_df
from loadweave.sources import adjacency, exports
from loadweave.sources.store import Store
from loadweave.sources.tables import read_table


def parse_load_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot wide load exports into long-format readings using each file's header, and quarantine invalid lines."""
    store = Store(spark, output_dir)
    lines = exports.classify_lines(read_table(spark, data_dir, "load_export_lines"))
    store.write("quarantine", exports.get_rejected_lines(lines))
    return store.write("readings", exports.readings(lines))


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line-level and cell-level data quality counts for each wide load export."""
    return exports.audit(
        exports.classify_lines(read_table(spark, data_dir, "load_export_lines"))
    )


def adjacency_to_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert valid adjacency matrices to edge lists, and quarantine invalid ones with a rejection reason."""
    lines = repartition_small_scan(read_table(spark, data_dir, "adjacency_lines"))
    validation_df = checkpoint_df(adjacency.validate_matrices(lines))
    Store(spark, output_dir).write(
        "quarantine", validation_df.filter(F.col("reason").isNotNull())
    )
    return adjacency.extract_edges(lines, validation_df)
