"""Pairwise dot products of the meters in a group, without joining or shuffling individual pairs.

Meters are partitioned into blocks of bounded size. A tile is a pair of blocks: one task receives both and
computes their dot products by matrix multiplication, one strip (a slice of the product matrix) at a time.
Each job immediately reduces a strip to the output it needs, such as edges, extremes or a histogram.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadweave.functions.matrices import take_rows, to_lists, to_matrix
from loadweave.limits import limit, parallelism

# Covers a strip's products and their two index arrays, with headroom for temporaries.
_BYTES_PER_PAIR = 64
# Chunk size at which the products and their temporaries fit in the CPU cache.
_PART_PAIRS = 2**16


def unit_rows(profiles: pa.Array | pa.ChunkedArray, n_zeros: int = 0) -> np.ndarray:
    """Centre and L2-normalise non-constant profiles so that their dot products are their correlations.

    The profiles omit ``n_zeros`` hours in which every profile is 0. One extra column accounts for those hours.
    """
    rows = np.pad(
        to_matrix(profiles), ((0, 0), (0, 1)), "constant" if n_zeros else "edge"
    )
    weights = np.append(np.ones(rows.shape[1] - 1), n_zeros)
    rows -= rows[:, :1].copy()
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    rows -= (rows @ weights / weights.sum())[:, None]
    rows[:, -1] *= math.sqrt(n_zeros)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def meets_threshold(r: np.ndarray, threshold: float) -> np.ndarray:
    """Return a mask of the correlations at or above the threshold, compared in single precision."""
    return r.astype(np.float32) >= np.float32(threshold)


class PairStrip(NamedTuple):
    """A strip of a tile: the dot ``products`` of its rows and columns, with a ``wanted`` mask selecting its pairs."""

    meter_ids: pa.Array
    rows: np.ndarray
    columns: np.ndarray
    wanted: np.ndarray
    products: np.ndarray

    @property
    def r(self) -> np.ndarray:
        """A copy of the selected pairs' dot products."""
        return self.products[self.wanted]

    def r_in_parts(self) -> Iterator[np.ndarray]:
        """Yield ``r`` in chunks of a few rows."""
        step = max(1, _PART_PAIRS // len(self.columns))
        for start in range(0, len(self.rows), step):
            yield self.products[start : start + step][self.wanted[start : start + step]]

    def masked(self) -> np.ndarray:
        """Return the products in single precision, with unselected cells set to ``-inf``."""
        return np.where(self.wanted, self.products.astype(np.float32), -np.inf)

    def ends(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's two indices into ``meter_ids``, with the smaller id first."""
        axes = self.rows.astype(np.int32)[:, None], self.columns.astype(np.int32)
        row_idx, col_idx = (
            np.broadcast_to(indices, self.wanted.shape)[self.wanted] for indices in axes
        )
        return np.minimum(row_idx, col_idx), np.maximum(row_idx, col_idx, out=col_idx)

    def named(self) -> dict:
        """Return the pairs as the columns ``src``, ``dst`` and ``r``."""
        src_idx, dst_idx = self.ends()
        return {
            "src": self.meter_ids.take(src_idx),
            "dst": self.meter_ids.take(dst_idx),
            "r": self.r,
        }

    def strongest(self, count: int) -> dict:
        """Return the top ``count`` neighbours of each row's meter, ranked by single-precision ``r``, then by id."""
        remaining = self.masked()
        all_rows = np.arange(len(self.rows))
        top_cells = []
        for _ in range(min(count, len(self.columns))):
            best_cols = remaining.argmax(axis=1)
            top_cells.append(
                np.column_stack([all_rows, best_cols])[
                    remaining[all_rows, best_cols] > -np.inf
                ]
            )
            remaining[all_rows, best_cols] = -np.inf
        row_idx, col_idx = np.concatenate(top_cells).T
        endpoints = self.meter_ids.take(self.rows[row_idx]), self.meter_ids.take(
            self.columns[col_idx]
        )
        return {
            "meter_id": endpoints[0],
            "neighbour_id": endpoints[1],
            "r": self.products[row_idx, col_idx],
        }


class StripReducer(NamedTuple):
    """Reduces each strip to columns matching ``schema``. Pairs with a product below ``at_least`` are masked out.

    With ``both_ways``, every pair appears twice, once with each of its meters as the row.
    """

    reduce: Callable[[PairStrip], dict]
    schema: str
    at_least: float = -1.0
    to_unit_rows: Callable[[pa.Array], np.ndarray] = unit_rows
    both_ways: bool = False


def get_pairs_per_strip(spark: SparkSession) -> int:
    """Return the number of pairs that fit in a task's memory budget."""
    return limit(spark, "taskBytes") // _BYTES_PER_PAIR


def iter_strips(
    vectors: np.ndarray,
    block: np.ndarray,
    low: int,
    high: int,
    n_pairs: int,
    both_ways: bool = False,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each strip's row indices (from the low block), column indices (from the high block) and dot products.

    In a diagonal tile, a strip's columns start at its first row. ``both_ways`` adds the transposed products.
    """
    for row_block, col_block in (
        sorted({(low, high), (high, low)}) if both_ways else [(low, high)]
    ):
        rows = np.flatnonzero(block == row_block)
        columns = np.flatnonzero(block == col_block)
        col_vectors = vectors[columns]
        height = max(1, n_pairs // max(len(columns), 1))
        for start in range(0, len(rows) if len(columns) else 0, height):
            strip_rows = rows[start : start + height]
            offset = start if low == high and not both_ways else 0
            yield strip_rows, columns[offset:], vectors[strip_rows] @ col_vectors[
                offset:
            ].T


def _iter_narrow_strips(
    get_vectors: Callable[[np.ndarray], np.ndarray],
    block: np.ndarray,
    low: int,
    high: int,
    n_pairs: int,
    both_ways: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Like ``iter_strips``, but also chunk the columns so that only one strip's vectors are in memory at a time."""
    width = 2 * math.isqrt(n_pairs) or 1
    for row_block, col_block in (
        sorted({(low, high), (high, low)}) if both_ways else [(low, high)]
    ):
        rows, columns = np.flatnonzero(block == row_block), np.flatnonzero(
            block == col_block
        )
        for strip_cols in (
            columns[start : start + width] for start in range(0, len(columns), width)
        ):
            col_vectors, height = get_vectors(strip_cols), max(
                1, n_pairs // len(strip_cols)
            )
            for strip_rows in (
                rows[start : start + height] for start in range(0, len(rows), height)
            ):
                offset = (
                    np.searchsorted(strip_cols, strip_rows[0])
                    if low == high and not both_ways
                    else 0
                )
                if offset < len(strip_cols):
                    yield strip_rows, strip_cols[offset:], get_vectors(
                        strip_rows
                    ) @ col_vectors[offset:].T


def reduce_group_pairs(df: DataFrame, n_tiles: int, reducer: StripReducer) -> DataFrame:
    """Hash the ``meter_id`` and ``profile`` rows of each ``group`` into ``n_blocks`` and reduce all of its pairs."""
    n_blocks = F.col("n_blocks")
    block_cols = {
        "block": F.pmod(F.xxhash64("meter_id"), n_blocks),
        "partners": F.sequence(F.lit(0), n_blocks - 1),
    }
    return scan_blocks(df.withColumns(block_cols), n_tiles, reducer)


def scan_blocks(placed: DataFrame, n_tiles: int, reducer: StripReducer) -> DataFrame:
    """Apply ``reducer`` to the meter pairs in each tile built by ``map_tiles``."""
    n_pairs = get_pairs_per_strip(placed.sparkSession)

    def reduce_tile(tile: pa.Table, low: int, high: int) -> Iterator[dict]:
        order = pc.sort_indices(tile["meter_id"]).to_numpy().astype(np.intp)
        ids = tile["meter_id"].combine_chunks().take(order)
        block = tile["block"].to_numpy()[order]

        def get_vectors(indices: np.ndarray) -> np.ndarray:
            return reducer.to_unit_rows(
                to_lists(take_rows(tile["profile"], order[indices]))
            )

        for rows, columns, products in _iter_narrow_strips(
            get_vectors, block, low, high, n_pairs, reducer.both_ways
        ):
            r = np.clip(products, -1.0, 1.0, out=products)
            mask = meets_threshold(r, reducer.at_least)
            if low == high:
                mask &= (
                    rows[:, None] != columns
                    if reducer.both_ways
                    else rows[:, None] < columns
                )
            if mask.any():
                yield reducer.reduce(PairStrip(ids, rows, columns, mask, r))

    meters_df = placed.select("group", "meter_id", "profile", "block", "partners")
    return map_tiles(meters_df, n_tiles, reduce_tile, reducer.schema)


def map_tiles(
    placed: DataFrame,
    n_tiles: int,
    func: Callable[[pa.Table, int, int], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each tile formed by a ``block`` of a ``group`` and one of its ``partners`` (must be mutual).

    ``func`` takes the tile's rows and its low and high block ids, and yields dicts of output columns.
    """

    def map_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from map(
            pa.record_batch,
            func(pa.Table.from_batches(batches), key[1].as_py(), key[2].as_py()),
        )

    replicated_df = placed.withColumn("partner", F.explode("partners")).drop("partners")
    low = F.least("block", "partner")
    high = F.greatest("block", "partner")
    # Tiles are cheap to shuffle but expensive to compute, so assign them round-robin rather than by size.
    n_tasks = max(
        min(n_tiles, 2 * parallelism(placed.sparkSession)), math.isqrt(n_tiles), 1
    )
    task_id = F.pmod(F.col("group") + high * (high + 1) / 2 + low, n_tasks).cast("int")
    tiles_df = replicated_df.withColumns(
        {"low": low, "high": high, "task": task_id}
    ).repartitionById(n_tasks, "task")
    return tiles_df.groupBy("group", "low", "high", "task").applyInArrow(
        map_tile, schema
    )
