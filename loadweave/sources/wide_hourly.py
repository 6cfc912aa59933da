"""Read and write hourly loads as wide gzip CSV: ``datetime``, one column per meter, ``load_total_kw``.

Each file holds one block of meters for one period and has its own header, so lines and files stay
small regardless of the number of meters. Spark's CSV source does not support this: it requires the same
columns in all files and treats column names as case-insensitive. Meter ids are URL-encoded in the header,
which leaves ordinary ids unchanged and escapes commas, quotes and whitespace.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadweave.operators.joins import Lookup
from loadweave.operators.labels import total_load
from loadweave.operators.series import MeterSeries
from loadweave.operators.staging import checkpoint_df
from loadweave.operators.windows import build_text_blocks
from loadweave.sources.store import Store

METERS_PER_FILE = 128
HOURS_PER_FILE = 24 * 366

TIME_COLUMN = "datetime"
TOTAL_COLUMN = "load_total_kw"


def write_wide(
    store: Store,
    name: str,
    series: MeterSeries,
    meters_per_file: int = METERS_PER_FILE,
    hours_per_file: int = HOURS_PER_FILE,
) -> str:
    """Write the loads in time order, with the network-wide total, and return the output path."""
    calendar = series.calendar
    load_strings = F.col("load_kw").cast("array<string>")
    blocks = series.with_frame(
        checkpoint_df(build_text_blocks(series, load_strings, meters_per_file))
    )
    totals_df = series.rows("load_kw").groupBy("hour_index").agg(total_load())
    cells_df = calendar.join(blocks.rows("cells", key="block_no"), totals_df)
    hour_index = F.col("hour_index")
    body_df = cells_df.select(
        "block_no",
        F.floor(hour_index / hours_per_file).alias("period"),
        "hour_index",
        F.concat_ws(
            ",", calendar.time_of(hour_index).cast("string"), "cells", TOTAL_COLUMN
        ).alias("line"),
    )
    headers_df = blocks.meters().select(
        "block_no",
        F.explode(
            F.sequence(F.lit(0), F.lit((calendar.n_hours - 1) // hours_per_file))
        ).alias("period"),
        F.lit(-1).alias("hour_index"),
        F.concat_ws(
            ",",
            F.lit(TIME_COLUMN),
            F.transform("meter_ids", F.url_encode),
            F.lit(TOTAL_COLUMN),
        ).alias("line"),
    )
    partition_cols = ["block_no", "period"]
    lines_df = (
        headers_df.unionByName(body_df)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "hour_index")
    )
    return store.export(
        name,
        lines_df.drop("hour_index"),
        "text",
        partition_by=partition_cols,
        compression="gzip",
        maxRecordsPerFile="0",
    )


def read_wide_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the files' headers (``path``, ``meter_ids``) and data rows (``path``, ``hour_ts``, ``loads``, total)."""
    text_df = spark.read.text(path, recursiveFileLookup=True)
    lines_df = text_df.select(
        F.col("_metadata.file_path").alias("path"),
        "value",
        F.split("value", ",").alias("fields"),
    )
    is_header = F.col("value").startswith(f"{TIME_COLUMN},")
    meter_fields = F.slice("fields", 2, F.size("fields") - 2)
    headers_df = lines_df.filter(is_header).select(
        "path", F.transform(meter_fields, F.url_decode).alias("meter_ids")
    )
    body_df = lines_df.filter(~is_header).select(
        "path",
        F.col("fields")[0].cast("timestamp_ntz").alias("hour_ts"),
        meter_fields.cast("array<double>").alias("loads"),
        F.element_at("fields", -1).cast("double").alias(TOTAL_COLUMN),
    )
    return headers_df, body_df


def read_wide(spark: SparkSession, path: str) -> DataFrame:
    """Read the files in long format, with one row per meter and hour."""
    headers_df, body_df = read_wide_lines(spark, path)
    exploded_loads = F.inline(
        F.arrays_zip(
            F.col("meter_ids").alias("meter_id"), F.col("loads").alias("load_kw")
        )
    )
    return (
        Lookup(headers_df, "path")
        .attach(body_df)
        .select("hour_ts", exploded_loads)
        .select("meter_id", "hour_ts", "load_kw")
    )


def read_wide_by_hour(spark: SparkSession, path: str) -> DataFrame:
    """Read the files as one row per hour with all loads in meter order.

    Row size grows with the number of meters, so prefer ``read_wide`` for further processing.
    """
    headers_df, body_df = read_wide_lines(spark, path)
    first_meter_lookup = Lookup(
        headers_df.select("path", F.col("meter_ids")[0].alias("first_meter")), "path"
    )
    sorted_blocks = F.sort_array(F.collect_list(F.struct("first_meter", "loads")))
    hourly_df = (
        first_meter_lookup.attach(body_df)
        .groupBy("hour_ts", TOTAL_COLUMN)
        .agg(F.flatten(sorted_blocks["loads"]).alias("loads"))
    )
    return hourly_df.select(
        "hour_ts", F.size("loads").cast("long").alias("n_meters"), "loads", TOTAL_COLUMN
    )
