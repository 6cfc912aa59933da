"""Message passing: multiplying one vector per node by a distributed sparse matrix."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadweave.functions.matrices import SparseMatrix, to_lists, to_matrix
from loadweave.operators.calendar import WINDOW_HOURS, Calendar
from loadweave.operators.edge_tiles import EdgeTiles


def _multiply_tile(entries: pa.Table, senders: pa.Table) -> pa.Table:
    senders = senders.sort_by("node")
    receivers = entries["dst"].combine_chunks().dictionary_encode()
    col_indices = pc.index_in(
        entries["src"], senders["node"].combine_chunks()
    ).to_numpy()
    shape = (len(receivers.dictionary), len(senders))
    tile = SparseMatrix.of(
        receivers.indices.to_numpy(), col_indices, entries["weight"].to_numpy(), shape
    )
    sums = to_lists(tile @ to_matrix(senders["vector"]))
    return pa.table(
        {
            "part": pa.repeat(senders["part"][0], len(sums)),
            "node": receivers.dictionary,
            "vector": sums,
        }
    )


class Propagator(EdgeTiles):
    """A sparse matrix stored as tiles of edges with a ``weight``. Each tile is multiplied in one task."""

    @classmethod
    def for_series(
        cls, matrix: DataFrame, n_nodes: int, calendar: Calendar
    ) -> "Propagator":
        """Create a propagator sized for ``MeterSeries`` arrays, with one ``part`` per calendar period."""
        return cls(
            matrix, n_nodes, min(calendar.n_hours, calendar.period_hours + WINDOW_HOURS)
        )

    def apply(self, vectors: DataFrame, parts: Sequence[int] = ()) -> DataFrame:
        """Compute the weighted sum of the senders' ``vector`` arrays per ``part`` and receiving ``node``."""
        vectors = vectors.select("part", "node", "vector")
        tile_sums = self.map(
            vectors, _multiply_tile, vectors.schema.toNullable(), parts
        )
        if not self.splits_receivers:
            return tile_sums
        total = vector_to_array(Summarizer.sum(array_to_vector(F.col("vector"))))
        return tile_sums.groupBy("part", "node").agg(
            total.cast(tile_sums.schema["vector"].dataType).alias("vector")
        )
