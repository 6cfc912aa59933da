"""Exact Jaccard similarity joins over a stored table of ``node`` and its distinct ``shingles``."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadweave.llm.batches import balanced_slices, expand_group_indices, offsets_of
from loadweave.llm.forests import union_link_matrix
from loadweave.operators.graph import join_node_attributes
from loadweave.operators.joins import Lookup
from loadweave.operators.ordering import SortedGroups
from loadweave.operators.parallel import estimate_task_count
from loadweave.operators.staging import staged

# Target number of shingles per block. A fixed overhead per set also caps a block at 1,024 sets.
BLOCK_SHINGLES = 2**19
_SET_OVERHEAD = 512
# A shingle is counted by dense matrix multiplication if more than this fraction of a tile's pairs share it.
_MIN_DENSE_FRACTION = 1 / 512
_CELLS_PER_BATCH = 2**20


def _meets_jaccard_threshold(
    overlap: Column, left_size: Column, right_size: Column, min_percent: int
) -> Column:
    return 100 * overlap.cast("bigint") >= min_percent * (
        left_size.cast("bigint") + right_size - overlap
    )


def verify_pairs(pairs: DataFrame, sets: Lookup, min_percent: int) -> DataFrame:
    """Return the pairs (``src``, ``dst``) whose full sets have a Jaccard similarity of at least ``min_percent``."""
    overlap = F.size(F.array_intersect("src_shingles", "dst_shingles"))
    # The inequality is solved for the overlap so that the intersection is computed only once.
    total_size = F.size("src_shingles").cast("bigint") + F.size("dst_shingles")
    is_link = (100 + min_percent) * overlap.cast("bigint") >= min_percent * total_size
    return join_node_attributes(pairs, sets).filter(is_link).select("src", "dst")


def _build_prefixes(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each set's prefix: its rarest cross-group shingles, enough that any link must share one.

    ``rest`` counts the set's cross-group shingles from the current one onward. If the current shingle is
    the rarest that two sets share, the smaller of their ``rest`` values is an upper bound on their overlap.
    """
    exploded = sets.select(
        "node",
        "group",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shingle_stats = exploded.groupBy("shingle").agg(
        F.count("*").alias("n_holders"),
        (F.min("group.id") != F.max("group.id")).alias("crosses"),
    )
    cross_group = Lookup(
        staged(shingle_stats.filter("crosses").drop("crosses")), "shingle", stored=True
    ).attach(exploded)
    n_remaining = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("n_holders"), "shingle")
    )
    ranked = cross_group.select(
        "shingle", "node", "group", "size", n_remaining.alias("rest")
    )
    return staged(
        ranked.filter(
            _meets_jaccard_threshold(
                F.col("rest"), F.col("size"), F.col("rest"), min_percent
            )
        )
    )


def _filter_candidate_prefixes(sets: DataFrame, min_percent: int) -> DataFrame:
    """Keep prefix shingles that could link two groups. ``is_guest`` marks rows outside the shingle's largest group."""
    prefixes = _build_prefixes(sets, min_percent)
    min_sizes = Lookup(
        prefixes.groupBy("shingle").agg(F.min("size").alias("least_size")), "shingle"
    )
    can_meet_threshold = _meets_jaccard_threshold(
        F.col("rest"), F.col("size"), F.col("least_size"), min_percent
    )
    candidates = min_sizes.attach(prefixes).filter(can_meet_threshold)
    group_ranges = candidates.groupBy("shingle").agg(
        F.min("group").alias("least_group"), F.max("group").alias("host_group")
    )
    cross_group = Lookup(
        group_ranges.filter("least_group != host_group").drop("least_group"), "shingle"
    )
    return staged(
        cross_group.attach(candidates).withColumn(
            "is_guest", F.col("group") != F.col("host_group")
        )
    )


def build_cross_group_tiles(
    sets: DataFrame, min_percent: int, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return rows of ``node``, ``block`` and ``partner`` block whose tiles (block pairs) cover all cross-group links.

    Applies lossless prefix and position filtering (Xiao, Wang, Lin and Yu, 2008) to node-block pairs instead of
    node pairs. A ``group`` has a ``size`` and an ``id``. Nodes outside a shingle's largest group (``is_guest``)
    are paired with every block containing the shingle, and the other nodes only with blocks containing such
    nodes. This avoids a self-join of a very large group.
    """
    prefixes = _filter_candidate_prefixes(sets, min_percent)
    # Similar sets tend to share their first shingle, so sorting by it co-locates them in the same blocks.
    nodes = prefixes.groupBy("node", "group", "size").agg(
        F.min("shingle").alias("first"), F.lit(0).alias("all")
    )
    sorted_nodes = SortedGroups.of(
        nodes, ["all"], F.struct(F.floor(F.log2("group.size")), "first", "node")
    )
    running_sizes = sorted_nodes.running({"filled": F.col("size") + _SET_OVERHEAD})
    blocks = Lookup(
        running_sizes.select(
            "node", F.floor(F.col("filled") / block_shingles).alias("block")
        ),
        "node",
    )
    with_block = staged(
        blocks.attach(prefixes).select("shingle", "node", "is_guest", "block")
    )
    shingle_blocks = with_block.groupBy("shingle", F.col("block").alias("partner")).agg(
        F.bool_or("is_guest").alias("has_guests")
    )
    node_block_pairs = (
        Lookup(shingle_blocks, "shingle")
        .attach(with_block)
        .filter("is_guest OR has_guests")
    )
    return staged(node_block_pairs.select("node", "block", "partner").distinct())


def intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of intersection sizes between each set in ``left`` and each set in ``right``.

    Frequent shingles are counted by matrix multiplication, and rare ones by enumerating the pairs that share them.
    """
    encoded = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    codes = np.split(encoded.indices.to_numpy(), [len(left.flatten())])
    counts = [np.bincount(side, minlength=len(encoded.dictionary)) for side in codes]
    set_ids = [
        expand_group_indices(pc.list_value_length(sets).to_numpy())[0]
        for sets in (left, right)
    ]
    postings = [ids[side.argsort()] for ids, side in zip(set_ids, codes)]
    starts = list(map(offsets_of, counts))
    overlaps, n_pairs = (
        np.zeros((len(left), len(right)), np.int64),
        counts[0] * counts[1],
    )

    def build_incidence_matrix(side: int, shingles: np.ndarray) -> np.ndarray:
        matrix = np.zeros((overlaps.shape[side], len(shingles)), np.float32)
        column, offset = expand_group_indices(counts[side][shingles])
        matrix[postings[side][starts[side][shingles][column] + offset], column] = 1
        return matrix

    is_frequent = n_pairs > max(overlaps.size * _MIN_DENSE_FRACTION, 1)
    frequent = np.flatnonzero(is_frequent)
    rare = np.flatnonzero(~is_frequent & (n_pairs > 0))
    for shingles in np.array_split(
        frequent, 1 + len(frequent) * max(overlaps.shape) // _CELLS_PER_BATCH
    ):
        overlaps += (
            build_incidence_matrix(0, shingles) @ build_incidence_matrix(1, shingles).T
        ).astype(np.int64)
    for batch in balanced_slices(n_pairs[rare], _CELLS_PER_BATCH):
        shingle_index, pair_index = expand_group_indices(n_pairs[rare[batch]])
        shingle = rare[batch][shingle_index]
        row, column = np.divmod(pair_index, counts[1][shingle])
        flat_indices = (
            postings[0][starts[0][shingle] + row] * len(right)
            + postings[1][starts[1][shingle] + column]
        )
        overlaps += np.bincount(flat_indices, minlength=overlaps.size).reshape(
            overlaps.shape
        )
    return overlaps


def find_links_in_tiles(tiles: DataFrame, sets: Lookup, min_percent: int) -> DataFrame:
    """Return a spanning forest (``src``, ``dst``) of each tile's links, with at most one edge per node and tile.

    Each set is shuffled once to each of its tiles and compared there in full. Candidate pairs are never shuffled.
    """

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        block = tile["block"].to_numpy()
        node = tile["node"].to_numpy()
        shingles = tile["shingles"].combine_chunks()
        rows = np.flatnonzero(block == block.min())
        columns = np.flatnonzero(block == block.max())
        sizes = pc.list_value_length(shingles).to_numpy().astype(np.int64)
        overlaps = intersection_sizes(shingles.take(rows), shingles.take(columns))
        is_link = (100 + min_percent) * overlaps >= min_percent * (
            sizes[rows, None] + sizes[columns]
        )
        root = node[union_link_matrix(np.arange(len(node)), rows, columns, is_link)]
        return pa.table({"src": node[node != root], "dst": root[node != root]})

    tile_keys = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    members = (
        sets.attach(tiles)
        .withColumns(tile_keys)
        .repartition(estimate_task_count(sets.table), *tile_keys)
    )
    return members.groupBy(*tile_keys).applyInArrow(
        build_spanning_forest, "src bigint, dst bigint"
    )
