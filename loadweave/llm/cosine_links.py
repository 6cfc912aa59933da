"""Exact cosine similarity links between stored vectors (columns ``node``, ``scope``, ``vector``, ``n_copies``).

Both searches return link counts instead of a full edge list. Summing ``n_links`` per node gives the total
``n_copies`` of its neighbours, and the ``node`` to ``leader`` edges preserve the connected components.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadweave.functions.matrices import to_lists, to_matrix
from loadweave.limits import limit
from loadweave.llm.forests import union_link_matrix
from loadweave.llm.vectors import to_padded_matrix
from loadweave.operators.ball_tree import (
    ANGLE_TOLERANCE,
    BallTree,
    Tiling,
    enclosing_balls,
    normalised,
)
from loadweave.operators.joins import Lookup
from loadweave.operators.pair_tiles import get_pairs_per_strip, iter_strips
from loadweave.operators.staging import staged

_TALLY = "node bigint, n_links bigint, leader bigint"
_LARGEST_BLOCK = 4096


def verify_pairs(pairs: DataFrame, vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Verify candidate (``src``, ``dst``) pairs and return link counts. Each node's pairs must fit in one task."""

    @F.arrow_udf("double")
    def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        a = to_padded_matrix(left)
        b = to_padded_matrix(right)
        return pa.array(np.vecdot(a, b) / np.sqrt(np.vecdot(a, a) * np.vecdot(b, b)))

    for side in ("src", "dst"):
        attrs = vectors.select(
            F.col("node").alias(side),
            F.struct("scope", "vector", "n_copies").alias(f"of_{side}"),
        )
        pairs = pairs.join(attrs.hint("merge"), side)
    links = pairs.filter("of_src.scope = of_dst.scope").filter(
        cosine("of_src.vector", "of_dst.vector") >= min_cosine
    )
    return links.selectExpr(
        "stack(2, src, of_dst.n_copies, dst, of_src.n_copies) AS (node, n_links)",
        "src AS leader",
    )


def _tally_tiles(tiling: Tiling, min_cosine: float) -> DataFrame:
    n_pairs = get_pairs_per_strip(tiling.members.sparkSession)

    def count_links(tile: pa.Table, low: int, high: int) -> Iterator[dict]:
        node = tile["node"].to_numpy()
        n_copies = tile["n_copies"].to_numpy()
        vectors = to_padded_matrix(tile["vector"])
        scope = tile["scope"].combine_chunks().dictionary_encode().indices.to_numpy()
        sq_norms = np.vecdot(vectors, vectors)
        n_links = np.zeros(len(node), np.int64)
        leader = np.arange(len(node))
        for rows, columns, dot_products in iter_strips(
            vectors, tile["block"].to_numpy(), low, high, n_pairs
        ):
            is_link = (
                dot_products / np.sqrt(sq_norms[rows, None] * sq_norms[columns])
                >= min_cosine
            )
            is_link &= (scope[rows, None] == scope[columns]) & (
                (rows[:, None] < columns) | (low != high)
            )
            n_links[rows] += is_link @ n_copies[columns]
            n_links[columns] += n_copies[rows] @ is_link
            leader = union_link_matrix(leader, rows, columns, is_link)
        yield {
            "node": node[n_links > 0],
            "n_links": n_links[n_links > 0],
            "leader": node[leader[n_links > 0]],
        }

    return Tiling(tiling.members.drop("centre", "radius"), tiling.tiles).map(
        count_links, _TALLY
    )


def _summarize_block(block: pa.Table) -> pa.Table:
    """Return a block's bounding ball, ``scope`` (null if mixed), total ``n_copies`` and a representative node."""
    scopes = block["scope"].unique()
    summary = {
        "scope": scopes if len(scopes) == 1 else pa.nulls(1, pa.string()),
        "n_copies": [block["n_copies"].to_numpy().sum()],
        "leader": block["node"][:1],
        "block": block["block"][:1],
    }
    return pa.table(
        enclosing_balls(
            to_matrix(block["centre"]), block["radius"].to_numpy(), np.array([0])
        )
        | summary
    )


def _count_fully_linked_tiles(tiling: Tiling, angle: float) -> tuple[DataFrame, Tiling]:
    """Return link counts for tiles whose bounding balls guarantee every pair is linked, and the remaining tiles."""
    schema = "centre array<double>, radius double, scope string, n_copies bigint, leader bigint, block bigint"
    summaries = (
        tiling.members.drop("vector")
        .groupBy("block")
        .applyInArrow(_summarize_block, schema)
    )
    joined = Lookup(staged(summaries), "block", stored=True).attach(
        tiling.tiles, {"block": "own_", "partner": ""}
    )
    cosine = F.aggregate(
        F.zip_with("own_centre", "centre", lambda a, b: a * b),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    max_angle = F.acos(F.least(cosine, F.lit(1.0))) + (
        F.col("own_radius") + F.col("radius")
    )
    all_linked = (
        (max_angle < angle - ANGLE_TOLERANCE)
        & (F.col("own_scope") == F.col("scope"))
        & (F.col("block") != F.col("partner"))
    )
    tiles = staged(
        joined.select(
            "block",
            "partner",
            "n_copies",
            "leader",
            all_linked.eqNullSafe(True).alias("is_whole"),
        )
    )
    block_counts = (
        tiles.filter("is_whole")
        .groupBy("block")
        .agg(F.sum("n_copies"), F.min("leader"))
    )
    members = tiling.members.join(
        block_counts.toDF("block", "n_links", "leader").hint("merge"), "block"
    )
    block_leaders = tiles.filter("block = partner").select(
        "block", F.col("leader").alias("node")
    )
    leader_edges = (
        tiles.filter("is_whole")
        .join(block_leaders.hint("merge"), "block")
        .select("node", F.lit(0), "leader")
    )
    remaining_tiles = Tiling(
        tiling.members, tiles.filter("NOT is_whole").select("block", "partner")
    )
    return (
        members.select("node", "n_links", "leader").union(leader_edges),
        remaining_tiles,
    )


def count_all_links(vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Return link counts over all pairs of vectors.

    A ball tree prunes tiles that cannot contain a link, and fully linked tiles are counted without pairwise
    comparison. The remaining tiles are compared in tasks of bounded size, each emitting one row per node.
    """
    n_dims = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    angle = math.acos(min_cosine)

    @F.arrow_udf("array<double>")
    def to_unit_vectors(lists: pa.Array) -> pa.Array:
        return to_lists(normalised(to_padded_matrix(lists, n_dims)))

    block_rows = max(
        2, min(limit(vectors.sparkSession, "taskBytes") // (8 * n_dims), _LARGEST_BLOCK)
    )
    tree = BallTree.build(
        vectors.withColumn("centre", to_unit_vectors("vector")), block_rows, angle
    )
    if tree.above is None:
        return _tally_tiles(tree.tiling(angle), min_cosine)
    fully_linked_counts, remaining_tiles = _count_fully_linked_tiles(
        tree.tiling(angle), angle
    )
    return fully_linked_counts.union(_tally_tiles(remaining_tiles, min_cosine))
