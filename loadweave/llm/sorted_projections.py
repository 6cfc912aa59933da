"""Candidate pairs of similar vectors from sorted passes over random projections (Charikar, 2002).

Each hash bit records a vector's side of a random hyperplane, and differs between two vectors with probability
angle / pi. Each pass sorts the vectors by its own key of such bits and compares them within a sliding window.
Only an id, the pass's key and a short sketch are shuffled, never the vector.

The number of passes is chosen so that a similar pair shares a key prefix in at least one with high probability,
and the window extends to the end of each run of equal prefixes. Rows in oversized runs, and rows whose window
is full of near-duplicates, are flagged as overflow so that they can fall back to an exact search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadweave.functions.matrices import to_lists, to_matrix
from loadweave.llm.batches import apply_in_batches, to_struct_array
from loadweave.llm.vectors import to_padded_matrix

_KEY_BITS = 32
_SKETCH_BITS = 128
# The prefix length is chosen so that random collisions fill at most this fraction of a window, on average.
_WINDOW_LOAD_FACTOR = 0.25
# Prefixes are skewed, so a window may extend over a run of up to this many times its length.
_MAX_STRETCH_FACTOR = 32


@dataclass(frozen=True)
class Passes:
    """Hashing and comparison parameters. Pairs whose sketches differ in more than ``max_flips`` bits are dropped."""

    n_passes: int
    prefix_bits: int
    window: int
    max_flips: int
    seed: int

    @classmethod
    def plan(
        cls, n_vectors: int, min_cosine: float, window: int, miss_rate: float, seed: int
    ) -> "Passes":
        """Choose parameters that miss a pair at ``min_cosine`` with probability at most ``miss_rate``, at any scale."""
        flip_prob = max(math.acos(min_cosine) / math.pi, 1e-9)
        prefix_bits = min(
            math.ceil(math.log2(max(n_vectors / window / _WINDOW_LOAD_FACTOR, 2))),
            _KEY_BITS,
        )
        n_passes = math.ceil(
            math.log(miss_rate / 2) / math.log1p(-((1 - flip_prob) ** prefix_bits))
        )
        pmf = (
            math.comb(_SKETCH_BITS, n)
            * flip_prob**n
            * (1 - flip_prob) ** (_SKETCH_BITS - n)
            for n in range(_SKETCH_BITS)
        )
        max_flips = sum(cdf < 1 - miss_rate / 2 for cdf in accumulate(pmf))
        return cls(n_passes, prefix_bits, window, max_flips, seed)

    def _hash(self, vectors: pa.Array) -> pa.StructArray:
        matrix = to_padded_matrix(vectors)
        # Sampled one dimension at a time, so padding does not change any vector's hyperplanes.
        planes = np.random.default_rng(self.seed).normal(
            size=(matrix.shape[1], _SKETCH_BITS + self.n_passes * _KEY_BITS)
        )
        sketch, keys = np.hsplit(
            np.packbits(matrix @ planes > 0, axis=1), [_SKETCH_BITS // 8]
        )
        return to_struct_array(
            keys=to_lists(keys.copy().view(">i4").astype(np.int32)),
            sketch=to_lists(sketch.copy().view(np.int64)),
        )

    def hashes(self, vector: Column) -> Column:
        """Return a struct of the vector's ``keys``, one per pass, and its ``sketch``."""
        return apply_in_batches(
            vector, self._hash, "struct<keys: array<int>, sketch: array<bigint>>"
        )

    def _close_pairs(
        self, sketches: np.ndarray, lane: np.ndarray, run_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs of sorted rows with similar sketches within a window, and a mask of overflow rows."""
        words = sketches.T.astype(np.uint64, "C")
        pairs = []
        for offset in range(1, self.window + 1):
            is_close = (
                np.bitwise_count(words[:, offset:] ^ words[:, :-offset]).sum(axis=0)
                <= self.max_flips
            )
            pairs.append(
                np.flatnonzero(is_close & (lane[offset:] == lane[:-offset]))
                + [[0], [offset]]
            )
        run_sizes = np.bincount(run_ids)
        is_oversized = run_sizes[run_ids] > self.window * _MAX_STRETCH_FACTOR
        is_overflow = is_oversized | (
            np.bincount(np.hstack(pairs).ravel(), minlength=len(run_ids)) >= self.window
        )
        n_remaining = run_sizes.cumsum()[run_ids] - np.arange(len(run_ids)) - 1
        offset = self.window + 1
        rows = np.flatnonzero(~is_oversized)
        while len(rows := rows[n_remaining[rows] >= offset]):
            active_rows = rows[~(is_overflow[rows] & is_overflow[rows + offset])]
            distances = np.bitwise_count(
                words[:, active_rows] ^ words[:, active_rows + offset]
            ).sum(axis=0)
            pairs.append(active_rows[distances <= self.max_flips] + [[0], [offset]])
            offset += 1
        return np.hstack(pairs), is_overflow

    def _scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Slide the window over a sorted partition.

        The first and last runs may cross a partition boundary, so they are flagged as overflow.
        """
        carryover = []
        first_run = None
        last_run = np.empty(0, np.int64)
        for batch in batches:
            rows = pa.Table.from_batches([*carryover, batch])
            node = rows["node"].to_numpy()
            lane = rows["lane"].to_numpy()
            prefix = rows["key"].to_numpy() >> (_KEY_BITS - self.prefix_bits)
            run_ids = np.cumulative_sum(
                (lane[1:] != lane[:-1]) | (prefix[1:] != prefix[:-1]),
                include_initial=True,
            )
            pairs, is_overflow = self._close_pairs(
                to_matrix(rows["sketch"]), lane, run_ids
            )
            first_run = first_run or (lane[0], prefix[0])
            is_overflow |= (lane == first_run[0]) & (prefix == first_run[1])
            src, dst = np.sort(node[pairs[:, ~is_overflow[pairs].all(axis=0)]], axis=0)
            yield pa.record_batch(
                {
                    "src": np.append(src, node[is_overflow]),
                    "dst": np.append(dst, node[is_overflow]),
                }
            )
            last_run = node[run_ids == run_ids[-1]][
                -self.window * _MAX_STRETCH_FACTOR - 1 :
            ]
            carryover = rows[-max(self.window, len(last_run)) :].to_batches()
        yield pa.record_batch({"src": last_run, "dst": last_run})

    def candidates(self, hashed: DataFrame) -> DataFrame:
        """Return the distinct pairs ``src`` < ``dst`` from all passes, plus a self-pair for each overflow node.

        ``hashed`` has ``node``, ``keys``, ``sketch`` and ``scope``; only nodes in the same scope are paired.
        All passes share one sort, whose range partitioning keeps tasks balanced even when keys are skewed.
        """
        entries = hashed.select(
            "node", "scope", "sketch", F.posexplode("keys").alias("pass_no", "key")
        )
        keyed = entries.select(
            F.xxhash64("pass_no", "scope").alias("lane"), "key", "node", "sketch"
        )
        sorted_entries = keyed.repartitionByRange(
            "lane", "key", "node"
        ).sortWithinPartitions("lane", "key", "node")
        return sorted_entries.mapInArrow(
            self._scan, "src bigint, dst bigint"
        ).distinct()
