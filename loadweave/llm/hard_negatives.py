"""Hard negative mining for contrastive training: find rows with a different label that score just below each positive.

Each positive defines a score window, and an anchor's windows overlap. Their upper bounds split the scores
into disjoint buckets (slots), so a row is evaluated once per anchor rather than once per window. Each task
keeps the top k rows per anchor and slot, and these partial results are merged. A window's negatives are the
top rows from its own slot and the slots below it, down to its lower bound.

Scores are computed in tiles, each a single matrix product of an anchor block and a candidate block. A task
emits only the top k scores per slot. All arithmetic is on integers, so ties and bounds are exact.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadweave.functions.matrices import to_matrix
from loadweave.limits import limit
from loadweave.llm.vectors import is_valid_embedding
from loadweave.operators.joins import Lookup
from loadweave.operators.pair_tiles import get_pairs_per_strip
from loadweave.operators.parallel import estimate_task_count
from loadweave.operators.staging import staged

_TOP_K_SCHEMA = "anchor_id bigint, slot bigint, vec_id bigint, score bigint"
_MAX_BLOCK_ROWS = 8192
# Squared-norm bounds below which scores fit exactly in a long and in a double, respectively.
_LONG_SQUARES, _DOUBLE_SQUARES = 2.0**62, 2.0**52
_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining.

    Vector elements are quantised to ``floor(scale * x)``. A negative must score between ``min_percent``
    and ``max_percent`` of its positive's score.
    """

    n_positives: int = 5
    n_negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: int = 256

    def __post_init__(self):
        if min(self.n_positives, self.n_negatives, self.scale) < 1:
            raise ValueError("counts and scale must be positive")
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError("the percentages must ascend from 0 to 100")


class _ScoreBatch(NamedTuple):
    """The score matrix for a batch of a tile's anchors against all of its candidates, which are sorted by id."""

    anchors: pa.Table
    ids: np.ndarray
    scores: np.ndarray
    has_same_label: np.ndarray

    def best(
        self, is_eligible: np.ndarray, bounds: np.ndarray, count: int
    ) -> pa.RecordBatch:
        """Return the top ``count`` eligible candidates per anchor and slot, ranked by descending score, then by id.

        Each anchor's ``bounds`` are in descending order, and slot j covers ``bounds[j + 1] < score <= bounds[j]``.
        Only scores inside a slot are ranked, so extra slots do not add passes over the matrix.
        """
        flat_idx = np.flatnonzero(
            is_eligible
            & (self.scores <= bounds[:, :1])
            & (self.scores > bounds[:, -1:])
        )
        (anchor_idx, candidate_idx), score = np.divmod(
            flat_idx, len(self.ids)
        ), self.scores.take(flat_idx)
        slot = sum(
            (score <= inner_bound[anchor_idx] for inner_bound in bounds.T[1:-1]),
            np.zeros_like(anchor_idx),
        )
        group = anchor_idx * bounds.shape[1] + slot
        remaining = score.copy()
        for _ in range(count):
            group_max = np.full(bounds.size, _LOWEST + 1)
            np.maximum.at(group_max, group, remaining)
            tied_idx = np.flatnonzero(remaining == group_max[group])
            remaining[tied_idx[np.unique(group[tied_idx], return_index=True)[1]]] = (
                _LOWEST
            )
        top_idx = np.flatnonzero(remaining == _LOWEST)
        columns = {
            "slot": slot[top_idx],
            "vec_id": self.ids[candidate_idx[top_idx]],
            "score": score[top_idx],
        }
        return pa.record_batch(
            {"anchor_id": self.anchors["vec_id"].to_numpy()[anchor_idx[top_idx]]}
            | columns
        )

    def floors(self, is_eligible: np.ndarray, count: int) -> np.ndarray:
        """Return a strict lower bound on each anchor's top ``count`` eligible scores, from ``count`` chunk maxima."""
        chunks = np.array_split(
            np.where(is_eligible, self.scores, _LOWEST + 1), count, axis=1
        )
        return (
            np.min([chunk.max(axis=1, initial=_LOWEST + 1) for chunk in chunks], axis=0)
            - 1
        )


type _Combiner = Callable[[_ScoreBatch], pa.RecordBatch]


def _iter_score_batches(tile: pa.Table, pairs_per_batch: int) -> Iterator[_ScoreBatch]:
    tile = tile.sort_by([("is_anchor", "ascending"), ("vec_id", "ascending")])
    n_candidates = np.count_nonzero(~tile["is_anchor"].to_numpy())
    if not n_candidates:
        return
    ids = tile["vec_id"].to_numpy()
    labels = tile["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    int_vectors = (
        tile["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(tile), tile["width"][0].as_py())
    )
    # Matrix multiplication is much faster on doubles, and stays exact as long as every sum is small enough.
    vectors = (
        int_vectors.astype(float)
        if np.square(int_vectors, dtype=float).sum(axis=1).max() < _DOUBLE_SQUARES
        else int_vectors
    )
    batch_size = max(1, pairs_per_batch // n_candidates)
    for start in range(n_candidates, len(tile), batch_size):
        anchor_slice = slice(start, start + batch_size)
        scores = (vectors[anchor_slice] @ vectors[:n_candidates].T).astype(np.int64)
        yield _ScoreBatch(
            tile[anchor_slice],
            ids[:n_candidates],
            scores,
            labels[anchor_slice, None] == labels[:n_candidates],
        )


def _top_k_per_slot(
    anchors: DataFrame,
    candidates: DataFrame,
    scope: Column,
    count: int,
    combine: _Combiner,
) -> DataFrame:
    """Score each anchor against all candidates in its scope and merge the per-tile results of ``combine``."""
    spark = candidates.sparkSession
    pairs_per_batch = get_pairs_per_strip(spark)
    tagged_dfs = [
        df.withColumn("is_anchor", F.lit(df is anchors)) for df in (anchors, candidates)
    ]
    union_df = (
        tagged_dfs[0]
        .unionByName(tagged_dfs[1], allowMissingColumns=True)
        .withColumn("scope", scope)
    )
    max_rows_per_task = limit(spark, "taskBytes") / (8 * (F.max("width") + 1))
    block_rows = F.greatest(
        F.least(max_rows_per_task, F.lit(_MAX_BLOCK_ROWS)), F.lit(1)
    )
    n_blocks = (
        F.ceil(F.count_if(F.col("is_anchor") == side) / block_rows)
        for side in (True, False)
    )
    block_counts = (
        union_df.groupBy("scope")
        .agg(*n_blocks)
        .toDF("scope", "n_anchor_blocks", "n_row_blocks")
    )
    scope_lookup = Lookup(block_counts.filter("n_anchor_blocks > 0"), "scope")

    def assign_blocks(is_hashed_side: Column, block_count_col: str) -> Column:
        hashed_block = F.array(F.pmod(F.xxhash64("vec_id"), block_count_col))
        return F.explode(
            F.when(is_hashed_side, hashed_block).otherwise(
                F.sequence(F.lit(0), F.col(block_count_col) - 1)
            )
        )

    def combine_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(
            combine,
            _iter_score_batches(pa.Table.from_batches(batches), pairs_per_batch),
        )

    replicated_df = scope_lookup.attach(union_df).withColumn(
        "anchor_block", assign_blocks(F.col("is_anchor"), "n_anchor_blocks")
    )
    replicated_df = replicated_df.withColumn(
        "row_block", assign_blocks(~F.col("is_anchor"), "n_row_blocks")
    )
    n_tiles = (
        scope_lookup.table.agg(
            F.sum(F.col("n_anchor_blocks") * F.col("n_row_blocks"))
        ).first()[0]
        or 0
    )
    tile_keys = ["scope", "anchor_block", "row_block"]
    n_partitions = max(estimate_task_count(candidates), math.isqrt(n_tiles))
    tiles = replicated_df.drop("n_anchor_blocks", "n_row_blocks").repartition(
        n_partitions, *tile_keys
    )
    partial_top_k = tiles.groupBy(tile_keys).applyInArrow(combine_tile, _TOP_K_SCHEMA)
    rank = F.row_number().over(
        Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    )
    entry = F.struct((-F.col("score")).alias("order"), "vec_id", "score", "slot")
    top_k = partial_top_k.withColumn("place", rank).filter(F.col("place") <= count)
    return top_k.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(entry)).alias("best")
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return one row per valid id, with its ``label``, integer ``vector``, ``width`` and anchor flag (``chosen``)."""
    doubles = F.col("embedding").cast("array<double>")
    squared_norm_bound = F.aggregate(
        doubles, F.lit(0.0), lambda acc, x: acc + (F.abs(x) * scale + 1) ** 2
    )
    is_valid = F.when(is_valid_embedding(), squared_norm_bound < _LONG_SQUARES)
    row = F.struct(
        F.col("label").cast("string"),
        F.col("embedding"),
        is_anchor.eqNullSafe(True).alias("chosen"),
    )
    deduped_df = (
        embeddings.filter(is_valid)
        .groupBy(F.col("vec_id").cast("long"))
        .agg(F.min(row))
        .toDF("vec_id", "row")
    )
    flattened_df = deduped_df.select("vec_id", "row.*").toDF(
        "vec_id", "label", "embedding", "chosen"
    )
    vector = F.transform(doubles, lambda x: F.floor(x * scale))
    return staged(
        flattened_df.withColumns({"vector": vector, "width": F.size("embedding")}).drop(
            "embedding"
        )
    )


def _with_score_windows(candidates: DataFrame, config: MiningConfig) -> DataFrame:
    """Return the anchors that have a positive, with their score ``windows``.

    Each window holds a positive's ``vec_id`` and ``score`` and the ``low`` and ``high`` bounds for its
    negatives. Windows are ordered by descending score.
    """

    def select_top_positives(batch: _ScoreBatch) -> pa.RecordBatch:
        is_eligible = batch.has_same_label & (
            batch.anchors["vec_id"].to_numpy()[:, None] != batch.ids
        )
        lower_bounds = batch.floors(is_eligible, config.n_positives)
        return batch.best(
            is_eligible,
            np.column_stack([np.full_like(lower_bounds, _HIGHEST), lower_bounds]),
            config.n_positives,
        )

    def to_score_window(positive: Column) -> Column:
        score = positive.score.cast("decimal(19)")
        low = score * config.min_percent / 100
        high = score * config.max_percent / 100
        bounds = F.ceil(low).cast("long").alias("low"), F.floor(high).cast(
            "long"
        ).alias("high")
        return F.struct(
            positive.vec_id.alias("vec_id"), positive.score.alias("score"), *bounds
        )

    anchors = candidates.filter("chosen")
    positives = _top_k_per_slot(
        anchors,
        candidates,
        F.concat_ws(":", "width", "label"),
        config.n_positives,
        select_top_positives,
    )
    windows = positives.select("anchor_id", F.transform("best", to_score_window)).toDF(
        "vec_id", "windows"
    )
    return staged(anchors.join(windows.hint("merge"), "vec_id"))


def _top_negatives_per_slot(
    anchors: DataFrame, candidates: DataFrame, config: MiningConfig
) -> DataFrame:
    """Return each anchor's top negatives per slot. Slot j lies between the upper bounds of windows j and j + 1."""

    def select_top_negatives(batch: _ScoreBatch) -> pa.RecordBatch:
        bounds = to_matrix(batch.anchors["limits"])
        is_eligible = ~batch.has_same_label
        # The last slot is by far the widest, so prune it with a lower bound that its top k are guaranteed to exceed.
        lower_bounds = batch.floors(
            is_eligible & (batch.scores <= bounds[:, -2:-1]), config.n_negatives
        )
        return batch.best(
            is_eligible, np.maximum(bounds, lower_bounds[:, None]), config.n_negatives
        )

    lower_bounds = F.array_repeat(
        F.array_min("windows.low") - 1, config.n_positives + 1 - F.size("windows")
    )
    anchors_with_bounds = anchors.withColumn(
        "limits", F.concat("windows.high", lower_bounds)
    ).drop("windows")
    return _top_k_per_slot(
        anchors_with_bounds,
        candidates,
        F.col("width").cast("string"),
        config.n_negatives,
        select_top_negatives,
    )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    A row's score is its inner product with the anchor. Rows are ranked by descending score, with ties broken
    by the smaller id. An anchor's positives are the top-ranked other rows with the same label. Each positive
    gets up to ``n_negatives`` top-ranked rows with a different label from within its score window; a positive
    that scores below zero gets none.

    A row is excluded if its id or label is null, if its vector is null or has a null or non-finite element,
    or if the vector's norm is so large (2^31 after scaling) that scores could overflow. Vectors of different
    dimensions are never compared. Rows are deduplicated by id, keeping the first by label and vector. Other
    columns are ignored, except by ``is_anchor``. Empty input gives empty output.
    """
    candidates = _quantise_embeddings(embeddings, is_anchor, config.scale)
    anchors = _with_score_windows(candidates, config)
    slot_negatives = _top_negatives_per_slot(anchors, candidates, config)
    joined_df = slot_negatives.join(
        anchors.select(F.col("vec_id").alias("anchor_id"), "windows").hint("merge"),
        "anchor_id",
    )
    windows = joined_df.select(
        "anchor_id", "best", F.posexplode("windows").alias("own_slot", "positive")
    )
    # Slots are disjoint and in descending order, so merging a window's slot with those below it is just taking a suffix.
    suffix = F.filter(
        "best",
        lambda row: (row.slot >= F.col("own_slot"))
        & (row.score >= F.col("positive.low")),
    )
    ranked_negatives = F.posexplode(F.slice(suffix, 1, config.n_negatives)).alias(
        "place", "negative"
    )
    return windows.select("anchor_id", "positive", ranked_negatives).select(
        "anchor_id",
        F.col("positive.vec_id").alias("positive_id"),
        (F.col("place") + 1).alias("rank"),
        F.col("negative.vec_id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"),
        F.col("negative.score").alias("negative_score"),
    )
