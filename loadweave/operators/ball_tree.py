"""A distributed ball tree over unit vectors, built bottom-up, that selects candidate block pairs to compare.

Angular distance satisfies the triangle inequality. If the centres of two balls are further apart than a
threshold plus both radii, no pair of their vectors is within that threshold. Each level is built in three steps:

1. Sort the vectors by the signs of random projections, and merge similar vectors among the consecutive
   rows of each task. Repeat on the cluster sums, with new projections each round, until convergence
   (locally ordered clustering; Meister and Bittner, 2018). The number of clusters is unbounded.
2. Order the vectors by cluster and split them into blocks.
3. Within each block, bound each cluster by the smallest ball centred on its mean; large clusters get several balls.

These balls are the input to the next level, which clusters with a wider angle. Search proceeds top-down:
each level compares only the block pairs whose balls matched on the level above. The top level, which would not
shrink any further, compares all of its blocks. Clustering affects only how much is pruned, never the results.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadweave.functions.matrices import (
    in_slices,
    rebatch,
    take_rows,
    to_lists,
    to_matrix,
)
from loadweave.limits import parallelism
from loadweave.operators.joins import Lookup
from loadweave.operators.ordering import number_rows
from loadweave.operators.pair_tiles import map_tiles, get_pairs_per_strip, iter_strips
from loadweave.operators.staging import staged

# Allows for rounding error in angles, and for dot products that reach a threshold only in single precision.
ANGLE_TOLERANCE = 1e-3

_ORDER_BITS = 64
# Merging stops once a round leaves more than this fraction of the clusters.
_CONVERGED_FRACTION = 0.95
# A level is only worth building if it has at most this fraction of the rows of the level below.
_LEVEL_FRACTION = 0.75
# The clustering angle grows with each level, capped where the balls become too wide to prune any pairs.
_WIDENING, _WIDEST_ANGLE = 1.5, math.pi / 3


def normalised(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def safe_arccos(cosines: np.ndarray) -> np.ndarray:
    """Convert cosines to angles, clipping values that rounding has pushed outside [-1, 1]."""
    return np.arccos(np.clip(cosines, -1.0, 1.0))


def _assign_leaders(
    vectors: pa.ChunkedArray, angle: float, pairs_per_strip: int
) -> np.ndarray:
    """Return each row's leader index. Each unassigned row in turn leads all unassigned rows within ``angle``."""
    norms = np.concatenate(
        [np.linalg.norm(to_matrix(chunk), axis=1) for chunk in in_slices(vectors)]
    )
    leaders = np.full(len(vectors), -1)
    while len(unassigned := np.flatnonzero(leaders < 0)):
        strip = unassigned[: max(1, pairs_per_strip // len(unassigned))]
        unit_vectors = normalised(take_rows(vectors, strip))
        similarity_masks = [
            unit_vectors @ take_rows(vectors, chunk).T >= math.cos(angle) * norms[chunk]
            for chunk in in_slices(unassigned)
        ]
        for row, is_similar in zip(strip, np.hstack(similarity_masks)):
            if leaders[row] < 0:
                leaders[unassigned[is_similar & (leaders[unassigned] < 0)]] = row
                leaders[row] = row
    return leaders


def enclosing_balls(centres: np.ndarray, radii: np.ndarray, starts: np.ndarray) -> dict:
    """Return the ``centre`` and ``radius`` of a bounding ball for each contiguous group beginning at ``starts``."""
    sums = np.add.reduceat(centres, starts)
    centroids = normalised(
        np.where(sums.any(axis=1, keepdims=True), sums, centres[starts])
    )
    row_centroids = np.repeat(centroids, np.diff(starts, append=len(centres)), axis=0)
    required_radii = safe_arccos(np.vecdot(centres, row_centroids)) + radii
    return {
        "centre": to_lists(centroids),
        "radius": np.maximum.reduceat(required_radii, starts),
    }


def _merged(table: pa.Table, leaders: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sum the rows by leader, in batches of leaders, since there may be as many leaders as rows."""
    totals = table["total"]
    cluster_ids = table["cluster"].to_numpy()
    leader_order = np.argsort(leaders, kind="stable")
    for batch_leaders in in_slices(np.unique(leaders)):
        order = leader_order[np.isin(leaders[leader_order], batch_leaders)]
        offsets = np.append(np.searchsorted(leaders[order], batch_leaders), len(order))
        child_ids = pa.ListArray.from_arrays(
            offsets.astype(np.int32), cluster_ids[order]
        )
        sums = np.zeros((len(batch_leaders), len(totals[0])))
        for indices in in_slices(order):
            slice_leaders, group_starts = np.unique(leaders[indices], return_index=True)
            sums[np.searchsorted(batch_leaders, slice_leaders)] += np.add.reduceat(
                take_rows(totals, indices), group_starts
            )
        yield pa.record_batch(
            {
                "cluster": cluster_ids[batch_leaders],
                "total": to_lists(sums),
                "parts": child_ids,
            }
        )


def _merge_neighbours(
    clusters: DataFrame, n_clusters: int, block_rows: int, angle: float, seed: int
) -> DataFrame:
    """Run one merge round, returning each new ``cluster`` with its ``total`` and up to ``block_rows`` ``parts``."""
    spark = clusters.sparkSession
    pairs_per_strip = get_pairs_per_strip(spark)

    @F.arrow_udf("bigint")
    def projection_hash(totals: pa.Array) -> pa.Array:
        vectors = to_matrix(totals)
        hyperplanes = np.random.default_rng(seed).normal(
            size=(vectors.shape[1], _ORDER_BITS)
        )
        return pa.array(
            np.packbits(vectors @ hyperplanes > 0, axis=1)
            .view(">i8")[:, 0]
            .astype(np.int64)
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch(batches, block_rows):
            yield from _merged(
                table, _assign_leaders(table["total"], angle, pairs_per_strip)
            )

    n_blocks = math.ceil(n_clusters / block_rows)
    n_partitions = max(min(n_blocks, parallelism(spark)), math.isqrt(n_blocks))
    ordered = clusters.select(
        "cluster", "total", projection_hash("total").alias("code")
    )
    ordered = ordered.repartitionByRange(
        n_partitions, "code", "cluster"
    ).sortWithinPartitions("code", "cluster")
    return staged(
        ordered.mapInArrow(
            merge_partition, "cluster bigint, total array<double>, parts array<bigint>"
        )
    )


def _cluster_balls(
    balls: DataFrame, n_balls: int, block_rows: int, angle: float
) -> tuple[DataFrame, int]:
    """Return each ``ball`` with its ``path`` down the merge hierarchy from its cluster, and the cluster count."""
    clusters = balls.select("ball", "centre").toDF("cluster", "total")
    n_clusters = n_balls
    merges = []
    for round_index in count():
        clusters = _merge_neighbours(
            clusters, n_clusters, block_rows, angle, round_index
        )
        merges.append(clusters.select("cluster", F.explode("parts").alias("ball")))
        n_before = n_clusters
        n_clusters = clusters.count()
        if n_before <= block_rows or n_clusters > _CONVERGED_FRACTION * n_before:
            break
    paths = clusters.select(
        F.col("cluster").alias("ball"), F.array("cluster").alias("path")
    )
    for merge in reversed(merges):
        parent_paths = paths.withColumnRenamed("ball", "cluster").hint("merge")
        paths = merge.join(parent_paths, "cluster").select(
            "ball", F.array_append("path", F.col("ball")).alias("path")
        )
    return paths, n_clusters


def _build_block_balls(block: pa.Table) -> pa.Table:
    cluster_ids = block["cluster"].to_numpy()
    radii = block["radius"].to_numpy()
    tables = []
    for indices in in_slices(np.argsort(cluster_ids, kind="stable")):
        starts = np.unique(cluster_ids[indices], return_index=True)[1]
        balls = enclosing_balls(
            take_rows(block["centre"], indices), radii[indices], starts
        )
        tables.append(pa.table(balls | {"below": block["block"].take(starts)}))
    return pa.concat_tables(tables)


@dataclass(frozen=True)
class Tiling:
    """``members`` with their ``block``, and the ``tiles`` to compare as symmetric (``block``, ``partner``) pairs."""

    members: DataFrame
    tiles: DataFrame

    def placed(self) -> tuple[DataFrame, int]:
        """Return the members in the input format of ``pair_tiles``, and the number of tiles."""
        partners = Lookup(
            self.tiles.groupBy("block").agg(F.collect_set("partner").alias("partners")),
            "block",
        )
        tiles_per_block = F.size(
            F.filter("partners", lambda partner: partner >= F.col("block"))
        )
        n_tiles = partners.table.agg(F.sum(tiles_per_block)).first()[0] or 0
        return partners.attach(self.members).withColumn("group", F.lit(0)), n_tiles

    def map(
        self, func: Callable[[pa.Table, int, int], Iterator[dict]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each tile, passing its members and its two block ids."""
        return map_tiles(*self.placed(), func, schema)


@dataclass(frozen=True)
class BallTree:
    """One tree level: its ``members`` split into blocks, and the parent level of bounding balls (None at the top)."""

    members: DataFrame
    n_blocks: int
    above: "BallTree | None"

    @classmethod
    def build(cls, points: DataFrame, block_rows: int, angle: float) -> "BallTree":
        """Index rows whose ``centre`` is a unit vector. Rows within ``angle`` of a leader form a cluster."""
        return cls._level(
            points.withColumn("radius", F.lit(0.0)),
            block_rows,
            min(angle, _WIDEST_ANGLE),
        )

    @classmethod
    def _level(cls, df: DataFrame, block_rows: int, angle: float) -> "BallTree":
        balls = staged(df.withColumn("ball", F.monotonically_increasing_id()))
        n_balls = balls.count()
        n_blocks = max(1, math.ceil(n_balls / block_rows))
        top_level = cls(
            balls.select(
                *df.columns, F.pmod(F.xxhash64("ball"), n_blocks).alias("block")
            ),
            n_blocks,
            None,
        )
        if n_blocks <= 2:
            return top_level
        paths, n_clusters = _cluster_balls(balls, n_balls, block_rows, angle)
        if n_clusters + n_blocks > _LEVEL_FRACTION * n_balls:
            return top_level
        assignments = number_rows(paths, ["path"], "position").rows.select(
            "ball",
            F.col("path")[0].alias("cluster"),
            F.expr(f"position div {block_rows}").alias("block"),
        )
        members = staged(balls.join(assignments.hint("merge"), "ball"))
        blocks = members.select("block", "cluster", "centre", "radius").groupBy("block")
        parents = blocks.applyInArrow(
            _build_block_balls, "centre array<double>, radius double, below bigint"
        )
        parent_level = cls._level(
            parents, block_rows, min(angle * _WIDENING, _WIDEST_ANGLE)
        )
        return cls(members.select(*df.columns, "block"), n_blocks, parent_level)

    def tiling(self, within: float, beyond: float = math.inf) -> Tiling:
        """Return tiles that cover every pair whose angle is at most ``within`` or at least ``beyond``."""
        spark = self.members.sparkSession
        if self.above is None:
            partners = F.explode(
                F.sequence(F.lit(0).cast("long"), F.lit(self.n_blocks - 1).cast("long"))
            )
            return Tiling(
                self.members,
                spark.range(self.n_blocks)
                .select("id", partners)
                .toDF("block", "partner"),
            )
        pairs_per_strip = get_pairs_per_strip(spark)

        def find_candidate_pairs(
            tile: pa.Table, low_block: int, high_block: int
        ) -> Iterator[dict]:
            centres = to_matrix(tile["centre"])
            radii = tile["radius"].to_numpy()
            child_blocks = tile["below"].to_numpy()
            for rows, columns, cosines in iter_strips(
                centres,
                tile["block"].to_numpy(),
                low_block,
                high_block,
                pairs_per_strip,
            ):
                angles = safe_arccos(cosines)
                margin = radii[rows, None] + radii[columns] + ANGLE_TOLERANCE
                row, column = np.nonzero(
                    (angles - margin <= within) | (angles + margin >= beyond)
                )
                left, right = np.divmod(
                    np.unique(
                        child_blocks[rows[row]] * 2**32 + child_blocks[columns[column]]
                    ),
                    2**32,
                )
                yield {
                    "block": np.append(left, right),
                    "partner": np.append(right, left),
                }

        candidate_pairs = self.above.tiling(within, beyond).map(
            find_candidate_pairs, "block bigint, partner bigint"
        )
        return Tiling(self.members, candidate_pairs.distinct())
