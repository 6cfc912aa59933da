"""Parse wide load exports: semicolon-separated text with a timestamp column and one column per meter.

Every file has its own header, and numbers use a decimal comma. The input is numbered lines
(``file_id``, ``line_no``, ``line``), so a large file can be parsed in parallel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadweave.functions.numbers import checksum
from loadweave.functions.text import clean_field, decimal_comma_number, is_blank
from loadweave.functions.times import parse_timestamp_strict
from loadweave.operators.joins import Lookup
from loadweave.operators.parallel import repartition_small_scan

READINGS_SCHEMA = "file_id bigint, line_no bigint, column_no int, meter_id string, ts timestamp_ntz, kw double"
REJECTS_SCHEMA = "file_id bigint, line_no bigint, line string, reason string"
FILES_SCHEMA = "file_id bigint, checksum string"

REJECT_REASONS = ("blank", "no_header", "too_wide", "bad_time")
STATUS_GOOD = "good"
STATUS_HEADER = "header"


def _split_cells() -> Column:
    """Split ``line`` into raw fields, excluding the leading timestamp."""
    return F.slice(F.split("line", ";"), 2, F.octet_length("line"))


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's ``status``, its timestamp ``ts``, its raw ``cells`` and its file's ``meter_ids``."""
    line = F.col("line")
    headers_df = lines_df.filter((F.col("line_no") == 0) & ~is_blank(line))
    header_lookup = Lookup(
        headers_df.select(
            "file_id", F.transform(_split_cells(), clean_field).alias("meter_ids")
        ),
        "file_id",
    )
    parsed_cols = {
        "cells": _split_cells(),
        "ts": parse_timestamp_strict(clean_field(F.substring_index(line, ";", 1))),
    }
    n_cells = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(";")))
    status = (
        F.when(is_blank(line), "blank")
        .when(F.col("line_no") == 0, STATUS_HEADER)
        .when(F.col("meter_ids").isNull(), "no_header")
        .when(n_cells > F.size("meter_ids"), "too_wide")
        .when(F.col("ts").isNull(), "bad_time")
        .otherwise(STATUS_GOOD)
    )
    return (
        header_lookup.attach(repartition_small_scan(lines_df), how="left")
        .withColumns(parsed_cols)
        .withColumn("status", status)
    )


def readings(classified_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot valid lines into one row per named meter column; ``kw`` is null for non-numeric cells."""
    meter_cell_pairs = F.when(
        F.col("status") == STATUS_GOOD, F.arrays_zip("meter_ids", "cells")
    )
    cells_df = classified_df.select(
        "file_id",
        "line_no",
        "ts",
        *extra_cols,
        F.posexplode(meter_cell_pairs).alias("position", "cell"),
    )
    meter_cells_df = cells_df.filter(F.col("cell.meter_ids") != "").withColumn(
        "text", clean_field(F.col("cell.cells"))
    )
    return meter_cells_df.select(
        "file_id",
        "line_no",
        (F.col("position") + 1).alias("column_no"),
        F.col("cell.meter_ids").alias("meter_id"),
        "ts",
        decimal_comma_number(F.col("text")).alias("kw"),
        *extra_cols,
    )


def get_rejected_lines(classified_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the lines that failed validation, each with its rejection ``reason``."""
    rejected_df = classified_df.filter(F.col("status").isin(*REJECT_REASONS))
    return rejected_df.select(
        "file_id", "line_no", "line", F.col("status").alias("reason"), *extra_cols
    )


def compute_file_checksums(lines_df: DataFrame) -> DataFrame:
    """Compute a content ``checksum`` for each ``file_id``."""
    return lines_df.groupBy("file_id").agg(
        checksum(["line_no", "line"]).alias("checksum")
    )


def audit(classified_df: DataFrame) -> DataFrame:
    """Compute per-file quality metrics: line counts by status, invalid cells, duplicate timestamps and time range."""
    is_valid = F.col("status") == STATUS_GOOD
    meter_cells = F.filter(
        F.arrays_zip("meter_ids", "cells"), lambda cell: cell["meter_ids"] != ""
    )
    cleaned_values = F.when(
        is_valid,
        F.transform(
            meter_cells, lambda cell: F.coalesce(clean_field(cell["cells"]), F.lit(""))
        ),
    )
    lines_df = classified_df.withColumn(
        "unusable",
        F.filter(cleaned_values, lambda text: decimal_comma_number(text).isNull()),
    )
    n_malformed = F.array_size(F.array_remove("unusable", ""))
    per_line_counts = {
        f"n_{status}": (F.col("status") == status).cast("int")
        for status in (*REJECT_REASONS, STATUS_GOOD)
    }
    per_line_counts |= {
        "n_empty_cells": F.array_size("unusable") - n_malformed,
        "n_junk_cells": n_malformed,
    }
    n_meters = F.when(
        F.col("status") == STATUS_HEADER, F.size(F.array_remove("meter_ids", ""))
    )
    valid_ts = F.when(is_valid, F.col("ts"))
    return lines_df.groupBy("file_id").agg(
        F.max(n_meters).cast("long").alias("n_meters"),
        *(
            F.sum(F.coalesce(count, F.lit(0))).alias(name)
            for name, count in per_line_counts.items()
        ),
        (F.count(valid_ts) - F.count_distinct(valid_ts)).alias("n_repeated_times"),
        F.min(valid_ts).alias("first_ts"),
        F.max(valid_ts).alias("last_ts"),
    )
