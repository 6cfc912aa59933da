"""Find record boundaries in parallel in CSV files whose quoted fields contain line breaks.

A line starts a record if an even number of quotes precedes it. A file block cannot determine that
locally, so it counts its records for both cases: starting outside quotes and starting inside. A prefix
scan over the blocks' quote parities then selects the right count for each block and numbers every record.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadweave.operators.joins import Lookup
from loadweave.operators.parallel import repartition_by_keys
from loadweave.operators.staging import staged

# RFC 4180: a field is either fully quoted, with embedded quotes doubled, or contains no quotes.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"


def quote_parity(line: Column) -> Column:
    """Return 1 if the line has an odd number of quotes, meaning it opens or closes a multiline field, else 0."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2


def _with_record_positions(lines_df: DataFrame) -> DataFrame:
    """Add ``starts_inside`` (line starts in quotes), ``record_no`` and ``before`` (data records in earlier files)."""
    position_cols = {
        "serial": F.monotonically_increasing_id(),
        "block": F.concat_ws("@", "path", "block_start"),
    }
    tagged_df = lines_df.withColumns(
        position_cols | {"flips": quote_parity(F.col("line"))}
    )
    block_window = (
        Window.partitionBy("block")
        .orderBy("serial")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    parity_df = repartition_by_keys(tagged_df, "block").withColumn(
        "parity", (F.sum("flips").over(block_window) - F.col("flips")) % 2
    )
    start_counts = (
        F.count_if((F.col("parity") == parity) & ~F.col("line").isin("", "\r")).over(
            block_window
        )
        for parity in (0, 1)
    )
    counted_df = staged(
        parity_df.withColumns(dict(zip(("if_outside", "if_inside"), start_counts)))
    )

    blocks_df = counted_df.groupBy("block", "path", "block_start").agg(
        F.sum("flips").alias("flips"),
        F.max("if_outside").alias("if_outside"),
        F.max("if_inside").alias("if_inside"),
    )
    file_window = Window.partitionBy("path").orderBy("block_start")
    n_record_starts = F.when(F.col("carry") == 0, F.col("if_outside")).otherwise(
        F.col("if_inside")
    )
    carry_df = blocks_df.withColumn(
        "carry", (F.sum("flips").over(file_window) - F.col("flips")) % 2
    ).withColumn("n", n_record_starts)
    offsets_df = carry_df.withColumn("shift", F.sum("n").over(file_window) - F.col("n"))
    n_data_records = F.col("n") - ((F.col("shift") == 0) & (F.col("n") > 0)).cast("int")
    file_offset = F.sum(n_data_records).over(Window.orderBy("path")) - F.sum(
        n_data_records
    ).over(Window.partitionBy("path"))
    offset_lookup = Lookup(
        offsets_df.select("block", "carry", "shift", file_offset.alias("before")),
        "block",
    )
    record_cols = {
        "starts_inside": F.col("parity") != F.col("carry"),
        "record_no": F.col("shift") + n_record_starts - 1,
    }
    return offset_lookup.attach(counted_df).withColumns(record_cols)


def assemble_records(lines_df: DataFrame) -> DataFrame | None:
    """Assemble ``scan_lines`` output into ``record`` rows with a ``row_no`` across all files (null for headers).

    Blank lines between records are skipped. Return None if malformed quoting makes quote parity unreliable.
    """
    positioned_df = _with_record_positions(lines_df)
    line = F.col("line")
    starts_inside = F.col("starts_inside")
    ends_inside = starts_inside != (F.col("flips") == 1)
    balanced_line = F.concat(
        F.when(starts_inside, '"').otherwise(""),
        line,
        F.when(ends_inside, '"').otherwise(""),
    )
    if not positioned_df.filter(
        line.contains('"') & ~balanced_line.rlike(_RECORD_PATTERN)
    ).isEmpty():
        return None
    record_key = ["path", "record_no", "before"]
    single_line_df = positioned_df.filter(
        ~starts_inside & ~ends_inside & ~line.isin("", "\r")
    ).select(*record_key, line)
    sorted_lines = F.sort_array(F.collect_list(F.struct("block_start", "serial", line)))
    multiline_df = (
        positioned_df.filter(starts_inside | ends_inside)
        .groupBy(record_key)
        .agg(F.array_join(sorted_lines["line"], "\n"))
    )
    row_no = F.when(F.col("record_no") > 0, F.col("before") + F.col("record_no") - 1)
    return single_line_df.union(multiline_df).select(
        F.regexp_replace(line, r"\r\z", "").alias("record"), row_no.alias("row_no")
    )
