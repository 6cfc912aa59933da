"""Read the input tables in a data folder.

A table is read from ``<name>.parquet`` if that exists. Otherwise the folder ``<name>`` holds either a job's
stored output or raw files: text files for the line tables, JSON files for the run logs and CSV for the rest.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadweave.errors import DataError
from loadweave.operators.staging import create_small_df
from loadweave.sources import exports, files
from loadweave.sources.store import Store
from loadweave.sources.text_files import read_documents, read_joined_lines, read_lines

# Case-insensitive prefix of the feature columns in the tabular extracts.
FEATURE_PREFIX = "mt_"

SCHEMAS = {
    "meter_readings": "meter_id string, ts timestamp_ntz, kw double, received_at timestamp_ntz",
    "archive_readings": "meter_id string, ts timestamp_ntz, kw double",
    "load_export_lines": "file_id bigint, line_no bigint, line string",
    "node_list_lines": "line_no bigint, line string",
    "meter_links": "src string, dst string",
    "adjacency_lines": "matrix_id bigint, row_no bigint, line string",
    "matrix_node_lines": "matrix_id bigint, line_no bigint, line string",
    "tabular_rows": "sample_id bigint, file_id bigint, row_no bigint, split string, label int",
    "label_rows": "file_id bigint, row_no bigint, label int",
    "tree_predictions": "run_id bigint, split string, sample_index bigint, y_true int, y_pred int, y_proba double",
    "gcn_logits": (
        "run_id bigint, split string, sample_index bigint, y_true int, logit_normal double, logit_congestion double"
    ),
    "tree_reports": "run_id bigint, doc string",
    "gcn_histories": "run_id bigint, doc string",
    "gcn_checkpoints": (
        "checkpoint_id bigint, epoch int, val_f1 double, "
        "model_config struct<in_channels:int, hidden_channels:int, num_gcn_layers:int, "
        "dropout:double, num_classes:int>, "
        "layers array<struct<weight:array<array<float>>, bias:array<float>>>"
    ),
}


def require_columns(
    df: DataFrame, required_cols: Iterable[str], source_name: str
) -> None:
    """Raise ``DataError`` if any required column is missing."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise DataError(f"{source_name} lacks the columns {missing_cols}")


def get_feature_names(df: DataFrame) -> list[str]:
    """Return the feature column names of a tabular extract, in schema order."""
    return [name for name in df.columns if name.lower().startswith(FEATURE_PREFIX)]


def _read_raw(spark: SparkSession, path: str, name: str) -> DataFrame:
    if name in ("load_export_lines", "adjacency_lines", "matrix_node_lines"):
        return read_lines(spark, path).toDF(*StructType.fromDDL(SCHEMAS[name]).names)
    if name == "node_list_lines":
        return read_joined_lines(spark, path)
    if name in ("tree_reports", "gcn_histories"):
        return read_documents(spark, path).toDF("run_id", "doc")
    raw_df = spark.read.csv(path, header=True, enforceSchema=False, escape='"')
    if name != "tabular_rows":
        return raw_df
    inferred_df = spark.read.csv(path, header=True, inferSchema=True, escape='"')
    numeric_cols = {
        column
        for column, dtype in inferred_df.dtypes
        if dtype in ("int", "bigint", "double")
    }
    return raw_df.withColumns(
        {
            column: F.col(column).try_cast("double")
            for column in numeric_cols & set(get_feature_names(raw_df))
        }
    )


def find_table_paths(spark: SparkSession, data_dir: str, *names: str) -> list[str]:
    """Return the paths of the named tables in any supported format, skipping tables that do not exist."""
    candidate_paths = (
        [files.join(data_dir, entry) for entry in (f"{name}.parquet", name)]
        for name in names
    )
    resolved_paths = (
        next((path for path in paths if files.exists(spark, path)), None)
        for paths in candidate_paths
    )
    return [path for path in resolved_paths if path]


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in any supported format."""
    return bool(find_table_paths(spark, data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and cast it to its schema in ``SCHEMAS``. Raise if a required column is missing."""
    path = files.join(data_dir, name)
    if files.exists(spark, f"{path}.parquet"):
        df = spark.read.parquet(f"{path}.parquet")
    elif Store(spark, data_dir).has(name):
        df = spark.read.parquet(Store(spark, data_dir).path(name))
    elif files.exists(spark, path):
        df = _read_raw(spark, path, name)
    else:
        raise FileNotFoundError(
            f"{data_dir} holds neither {name}.parquet nor a folder {name}"
        )
    feature_cols = []
    if name == "tabular_rows":
        feature_cols = get_feature_names(df)
        df = df if "label" in df.columns else df.withColumn("label", F.lit(None))
    schema = StructType.fromDDL(SCHEMAS[name])
    require_columns(df, schema.names, name)
    return df.select(
        *(F.col(field.name).try_cast(field.dataType) for field in schema), *feature_cols
    )


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but return an empty DataFrame if the table does not exist."""
    if has_table(spark, data_dir, name):
        return read_table(spark, data_dir, name)
    return create_small_df(spark, [], SCHEMAS[name])


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``meter_readings``, falling back to the wide load exports if that table does not exist."""
    if has_table(spark, data_dir, "meter_readings") or not has_table(
        spark, data_dir, "load_export_lines"
    ):
        return read_table(spark, data_dir, "meter_readings")
    parsed_df = exports.readings(
        exports.classify_lines(read_table(spark, data_dir, "load_export_lines"))
    )
    return parsed_df.select("meter_id", "ts", "kw", F.col("ts").alias("received_at"))
