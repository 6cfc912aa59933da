"""Parse and write the node list, a text file with one meter id per line that defines the graph's node order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadweave.errors import DataError
from loadweave.functions.text import UNICODE_WHITE_SPACE, strip
from loadweave.operators.ordering import number_rows
from loadweave.sources.store import Store

_MAX_EXAMPLES = 5


def parse_node_list(lines_df: DataFrame) -> DataFrame:
    """Return each distinct, trimmed ``meter_id`` with the ``line_no`` of its first occurrence."""
    ids_df = lines_df.select(
        strip(F.col("line"), UNICODE_WHITE_SPACE).alias("meter_id"), "line_no"
    )
    return (
        ids_df.filter(F.col("meter_id") != "")
        .groupBy("meter_id")
        .agg(F.min("line_no").alias("line_no"))
    )


def assign_node_indices(node_list_df: DataFrame, meters_df: DataFrame) -> DataFrame:
    """Filter the node list to the meters in ``meters_df`` and assign ``node_index`` in list order."""
    nodes = number_rows(
        node_list_df.join(meters_df, "meter_id", "semi"),
        ["line_no", "meter_id"],
        "node_index",
    )
    return nodes.rows.drop("line_no")


def positions(node_list_df: DataFrame, meters_df: DataFrame) -> DataFrame:
    """Return each listed id's index in the node list, among the distinct ids of ``meters_df`` and among the nodes."""
    indexed_list = number_rows(node_list_df, ["line_no", "meter_id"], "list_index")
    if not indexed_list.n_rows:
        raise DataError("the node list is empty")
    indexed_meters_df = number_rows(meters_df, ["meter_id"], "column_index").rows
    has_readings = F.col("column_index").isNotNull()
    ranked_df = number_rows(
        indexed_list.rows.join(indexed_meters_df, "meter_id", "left"),
        [~has_readings, "list_index"],
        "rank",
    ).rows
    return ranked_df.select(
        "meter_id",
        "list_index",
        "column_index",
        F.when(has_readings, F.col("rank")).alias("node_index"),
    )


def build_unmeasured_report(unmeasured_df: DataFrame, order_col: str) -> dict:
    """Return the number of listed meters without readings and the first few of their ids."""
    examples = unmeasured_df.orderBy(order_col).take(_MAX_EXAMPLES)
    count = len(examples) if len(examples) < _MAX_EXAMPLES else unmeasured_df.count()
    return {"count": count, "first": [row.meter_id for row in examples]}


def write_node_list(store: Store, name: str, meters_df: DataFrame) -> str:
    """Write the meter ids as text, one per line in ascending order, and return the output path."""
    return store.export(name, meters_df.select("meter_id").orderBy("meter_id"), "text")
