"""Cogroup a graph's edges with wide per-node vectors in tiles of bounded size.

Edges are partitioned into blocks by the hash of ``dst``. A node's vector is shuffled once per tile
that needs it instead of once per edge. A skewed block with too many ``src`` nodes for one task,
such as one containing a hub, is further sharded by ``src``.
"""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadweave.functions.arrays import long_array
from loadweave.limits import limit, parallelism
from loadweave.operators.joins import Lookup
from loadweave.operators.staging import checkpoint_df

# With this many senders (src) and an eighth as many receivers (dst), even a dense tile has only a few million edges.
_MAX_SENDERS = 8192
_SENDERS_PER_RECEIVER = 8
_TILE_KEYS = ("block", "shard")


class EdgeTiles:
    """Distinct edges (``src``, ``dst``), tiled once for vectors of up to ``width`` values at the ``ends`` columns."""

    def __init__(
        self, edges: DataFrame, n_nodes: int, width: int, ends: Sequence[str] = ("src",)
    ):
        spark = edges.sparkSession
        max_senders = max(
            _SENDERS_PER_RECEIVER,
            min(limit(spark, "taskBytes") // (8 * max(width, 1)), _MAX_SENDERS),
        )
        n_blocks = max(
            parallelism(spark), math.ceil(n_nodes * _SENDERS_PER_RECEIVER / max_senders)
        )
        tiles = checkpoint_df(
            edges.withColumns(
                {"block": F.pmod(F.xxhash64("dst"), n_blocks), "shard": F.lit(0)}
            )
        )
        self.splits_receivers = False
        if n_nodes > max_senders:
            shard_counts = tiles.groupBy("block").agg(
                F.ceil(F.count_distinct("src") / max_senders).alias("n_shards")
            )
            skewed_blocks = Lookup(shard_counts.filter(F.col("n_shards") > 1), "block")
            self.splits_receivers = skewed_blocks.n_rows > 0
            if self.splits_receivers:
                shard = F.coalesce(F.pmod(F.hash("src"), F.col("n_shards")), F.lit(0))
                tiles = checkpoint_df(
                    skewed_blocks.attach(tiles, how="left")
                    .withColumn("shard", shard)
                    .drop("n_shards")
                )
        self.tiles = tiles
        self.routes = (
            tiles.select(*_TILE_KEYS, F.explode(F.array(*ends)))
            .toDF("to_block", "to_shard", "node")
            .distinct()
        )

    def pin(self) -> None:
        """Repartition, sort and persist tiles and routes so that repeated ``map`` calls shuffle only the vectors."""
        n_partitions = int(
            self.tiles.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self.tiles = (
            self.tiles.repartition(n_partitions, *_TILE_KEYS)
            .sortWithinPartitions(*_TILE_KEYS)
            .persist()
        )
        self.routes = (
            self.routes.repartition(n_partitions, "node")
            .sortWithinPartitions("node")
            .persist()
        )

    def release(self) -> None:
        """Unpersist the DataFrames cached by ``pin``."""
        self.tiles.unpersist()
        self.routes.unpersist()

    def map(
        self,
        vectors: DataFrame,
        compute: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
        parts: Sequence[int] = (),
    ) -> DataFrame:
        """Apply ``compute`` to each tile's edges and the ``node`` and ``vector`` rows of their endpoints.

        With multiple ``parts``, every node has one row per ``part``, and ``compute`` runs once per tile and part.
        """
        tiles = self.tiles
        routed_vectors = self.routes.join(vectors.hint("merge"), "node")
        tile_keys = list(_TILE_KEYS)
        vector_keys = ["to_block", "to_shard"]
        if len(parts) > 1:
            tiles = tiles.withColumn(
                "for_part", F.explode(long_array(parts).cast("array<int>"))
            )
            tile_keys = [*tile_keys, "for_part"]
            vector_keys = [*vector_keys, "part"]
        return (
            tiles.groupBy(tile_keys)
            .cogroup(routed_vectors.groupBy(vector_keys))
            .applyInArrow(compute, schema)
        )
