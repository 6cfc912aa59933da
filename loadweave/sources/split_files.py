"""Read plain CSV files that each hold one dataset split. Rows have no ids and are identified by position.

A file is ``<name>.csv``, ``<name>.csv.gz``, or a folder ``<name>`` of part files, ordered by name, each with a header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loadweave.errors import DataError
from loadweave.functions.text import clean_field
from loadweave.operators.staging import staged
from loadweave.sources import files, quoted_records, text_files

_CSV_OPTIONS = {"escape": '"', "maxColumns": str(2**20)}


def locate(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the path of the named file in the first supported layout that exists, or None."""
    paths = (files.join(folder, name + suffix) for suffix in (".csv", ".csv.gz", ""))
    return next((path for path in paths if files.exists(spark, path)), None)


def scan_csv(spark: SparkSession, path: str, *, by_line: bool = False) -> DataFrame:
    """Read all columns as strings. Files are splittable only with ``by_line``, which assumes one record per line."""
    df = spark.read.csv(
        path, header=True, enforceSchema=False, multiLine=not by_line, **_CSV_OPTIONS
    )
    # Spark infers the line separator from the first line break, even if that is inside a column name.
    return df.withColumnsRenamed(
        {name: name.removesuffix("\r") for name in df.columns[-1:]}
    )


def _parse_records(
    records_df: DataFrame, column_names: Sequence[str], path: str
) -> DataFrame:
    """Parse the data records into ``fields`` and ``row_no``. Raise if the part files have different headers."""
    schema = StructType(
        [StructField(name, StringType()) for name in column_names]
    ).toDDL()
    parsed_df = records_df.select(
        F.from_csv("record", schema, _CSV_OPTIONS).alias("fields"), "row_no"
    )
    if parsed_df.filter("row_no IS NULL").distinct().count() > 1:
        raise DataError(f"the parts of {path} have different headers")
    return parsed_df.filter("row_no IS NOT NULL")


def read_numbered_rows(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read the given columns with a zero-based ``row_no``. Missing columns and empty strings become null.

    A file is read in parallel even if quoted fields contain line breaks. If its quoting is also
    malformed, it falls back to a sequential read by a single task.
    """
    lines_df = text_files.scan_lines(spark, path)
    by_line = lines_df.filter(quoted_records.quote_parity(lines_df.line) == 1).isEmpty()
    csv_df = scan_csv(spark, path, by_line=by_line)

    def build_projection(prefix: str) -> list[Column]:
        values = (
            F.col(f"{prefix}`{name}`") if name in csv_df.columns else F.lit(None)
            for name in columns
        )
        return [
            F.nullif(value.cast("string"), F.lit("")).alias(name)
            for name, value in zip(columns, values)
        ]

    if (
        not by_line
        and (records_df := quoted_records.assemble_records(lines_df)) is not None
    ):
        return staged(
            _parse_records(records_df, csv_df.columns, path).select(
                *build_projection("fields."), "row_no"
            )
        )
    projected_df = csv_df.select(*build_projection(""), *text_files.origin())
    return text_files.number_in_scan_order(projected_df, F.lit(0), "row_no").drop(
        "path"
    )


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read a single-column label file as ``label`` and ``row_no``. Blank lines count as rows."""
    labels_df = (
        text_files.scan_lines(spark, path)
        .withColumn("label", clean_field(F.col("line")))
        .drop("line")
    )
    return text_files.number_in_scan_order(
        labels_df.filter("label != 'label'"), F.lit(0), "row_no"
    ).drop("path")
