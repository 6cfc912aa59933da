"""Parse dense adjacency matrices from comma-separated lines (``matrix_id``, ``row_no``, ``line``)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadweave.functions.text import PADDING_CHARS, strip
from loadweave.operators.joins import Lookup

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_CELL_PATTERN = r"[ \t\r]*+[0-9]++[ \t\r]*+"
_ROW_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"


def validate_matrices(lines_df: DataFrame) -> DataFrame:
    """Return each matrix's ``n_nodes`` and rejection ``reason``, which is null if it is well-formed and has an edge."""
    line = F.col("line")
    n_cells = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","))) + 1
    n_nodes = F.count("*")
    reason = (
        F.when(
            (F.min("row_no") != 0)
            | (F.max("row_no") != n_nodes - 1)
            | (F.count(line) < n_nodes),
            "missing_row",
        )
        .when((F.min(n_cells) != n_nodes) | (F.max(n_cells) != n_nodes), "not_square")
        .when(~F.every(line.rlike(_ROW_PATTERN)), "bad_cell")
        .when(~F.some(line.rlike("[1-9]")), "no_edge")
    )
    return lines_df.groupBy("matrix_id").agg(
        n_nodes.alias("n_nodes"), reason.alias("reason")
    )


def extract_edges(lines_df: DataFrame, validation_df: DataFrame) -> DataFrame:
    """Return one edge per non-zero cell of each matrix marked valid in the materialised ``validation_df``."""
    valid_lookup = Lookup(
        validation_df.filter(F.col("reason").isNull()).drop("reason"),
        "matrix_id",
        stored=True,
    )
    cells_df = valid_lookup.attach(lines_df).select(
        "matrix_id",
        "row_no",
        "n_nodes",
        F.posexplode(F.split("line", ",")).alias("position", "cell"),
    )
    return cells_df.filter(strip(F.col("cell"), PADDING_CHARS + "0") != "").select(
        "matrix_id",
        F.col("row_no").alias("src"),
        F.col("position").cast("long").alias("dst"),
        "n_nodes",
    )
