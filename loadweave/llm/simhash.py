"""SimHash fingerprints of word windows (Charikar, 2002) and exact Hamming searches over them.

Both searches use multi-index hashing (Norouzi, Punjani and Fleet, 2012). A fingerprint is split into four
blocks, and block b may differ in ``(radius - b) // 4`` bits. Two fingerprints that exceed this limit in all four
differ in at least ``radius + 1`` bits, so a neighbour is always within the limit in at least one block.
"""

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadweave.functions.arrays import long_array
from loadweave.llm.batches import balanced_slices, offsets_of
from loadweave.operators.joins import Lookup
from loadweave.operators.staging import staged

_BITS = 64
_BLOCKS = 4
_BLOCK_BITS = _BITS // _BLOCKS
_BLOCK_VALUES = 2**_BLOCK_BITS
_COMPARISONS_PER_BATCH = 2**15
_MAX_INDEX_ENTRIES = 2**22


def hamming_radius(cosine: float, recall: float) -> int:
    """Return the Hamming radius that matches two windows at this cosine similarity with probability ``recall``."""
    flip_prob = math.acos(cosine) / math.pi
    pmf = (
        math.comb(_BITS, n) * flip_prob**n * (1 - flip_prob) ** (_BITS - n)
        for n in range(_BITS)
    )
    return sum(cdf < recall for cdf in accumulate(pmf))


class SimHashPrefixSums:
    """Prefix sums of the weighted per-bit votes of a sequence of hashes.

    The fingerprint of a window of any size is the sign of the difference of two prefix sums. The sums
    may safely overflow, so their dtype only has to hold the votes of the longest window.
    """

    def __init__(self, hashes: np.ndarray, weights: np.ndarray, max_window_size: int):
        bits = np.unpackbits(hashes.view(np.uint8)).view(np.int8).reshape(-1, _BITS)
        dtype = (
            np.int16
            if max_window_size * int(weights.max(initial=0)) < 2**15
            else np.int32
        )
        votes = (bits + bits - 1) * weights.astype(np.int8)[:, None]
        self._totals = np.cumulative_sum(
            votes, axis=0, dtype=dtype, include_initial=True
        )

    def fingerprints(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Return the fingerprints of the windows of length ``size`` that begin at ``starts``."""
        votes = self._totals.take(starts + size, axis=0)
        votes -= self._totals.take(starts, axis=0)
        return np.packbits(votes > 0).view(np.uint64)


def _block_flip_masks(radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of block indices and the bit-flip masks allowed for each block."""
    max_flips = (radius - np.arange(_BLOCKS)) // _BLOCKS
    return np.nonzero(np.bitwise_count(np.arange(_BLOCK_VALUES)) <= max_flips[:, None])


_EXACT_MATCH_MASKS = _block_flip_masks(_BLOCKS - 1)


def _bucket_keys(
    fingerprints: np.ndarray, blocks: np.ndarray, flip_masks: np.ndarray
) -> np.ndarray:
    """Return the bucket keys of the given block variants, flattened in fingerprint order."""
    xor_masks = (flip_masks + blocks * _BLOCK_VALUES).astype(np.int32)
    return (
        fingerprints.view(np.uint16).reshape(-1, _BLOCKS).take(blocks, axis=1)
        ^ xor_masks
    ).ravel()


class HammingIndex:
    """In-memory index for finding all fingerprints within a Hamming radius.

    A small input is indexed under all block variants, and a search probes four buckets. A large input is
    indexed only under its exact blocks, and a search probes the variants. Both modes compare the same pairs.
    """

    def __init__(
        self,
        fingerprints: np.ndarray,
        radius: int,
        max_entries: int = _MAX_INDEX_ENTRIES,
    ):
        self._radius = radius
        variants = _block_flip_masks(radius)
        is_small = len(fingerprints) * len(variants[0]) <= max_entries
        index_masks, self._tried = (
            (variants, _EXACT_MATCH_MASKS)
            if is_small
            else (_EXACT_MATCH_MASKS, variants)
        )
        keys = _bucket_keys(fingerprints, *index_masks)
        self._members = (np.argsort(keys) // len(index_masks[0])).astype(np.int32)
        self._fingerprints = fingerprints[self._members]
        self._starts = offsets_of(
            np.bincount(keys, minlength=_BLOCKS * _BLOCK_VALUES)
        ).astype(np.int32)

    def search(self, queries: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (query index, fingerprint index) pairs within the radius, once per matching block."""
        n_probes = len(self._tried[0])
        batch_size = 1 + _COMPARISONS_PER_BATCH // n_probes
        for batch_start in range(0, len(queries), batch_size):
            query_batch = queries[batch_start : batch_start + batch_size]
            keys = _bucket_keys(query_batch, *self._tried)
            query_batch = query_batch.repeat(n_probes)
            starts = self._starts.take(keys)
            sizes = self._starts[1:].take(keys) - starts
            for chunk in balanced_slices(sizes, _COMPARISONS_PER_BATCH):
                offsets = offsets_of(sizes[chunk])
                entries = (starts[chunk] - offsets[:-1]).repeat(
                    sizes[chunk]
                ) + np.arange(offsets[-1])
                differences = query_batch[chunk].repeat(
                    sizes[chunk]
                ) ^ self._fingerprints.take(entries)
                matches = np.flatnonzero(np.bitwise_count(differences) <= self._radius)
                query_indices = (
                    batch_start
                    + (chunk.start + offsets.searchsorted(matches, "right") - 1)
                    // n_probes
                )
                yield from zip(
                    query_indices.tolist(), self._members[entries[matches]].tolist()
                )


def hamming_join(queries: DataFrame, indexed: DataFrame, radius: int) -> DataFrame:
    """Run the Hamming search as a join on bucket keys, for inputs too large for one task's memory.

    Both sides have a ``fingerprint`` and its window ``size``. Rows of equal size within the radius are paired.
    """

    def explode_buckets(blocks: np.ndarray, flip_masks: np.ndarray) -> Column:
        def to_bucket_key(xor_mask: Column) -> Column:
            shift = (F.shiftright(xor_mask, _BLOCK_BITS) * _BLOCK_BITS).cast("int")
            block = F.call_function(
                "shiftright", F.col("fingerprint"), shift
            ).bitwiseAND(_BLOCK_VALUES - 1)
            return F.col("size") * (_BLOCKS * _BLOCK_VALUES) + block.bitwiseXOR(
                xor_mask
            )

        return F.explode(
            F.transform(
                long_array((flip_masks + blocks * _BLOCK_VALUES).tolist()),
                to_bucket_key,
            )
        )

    index_entries = indexed.withColumn(
        "bucket", explode_buckets(*_block_flip_masks(radius))
    ).withColumnRenamed("fingerprint", "indexed")
    probes = queries.withColumn("bucket", explode_buckets(*_EXACT_MATCH_MASKS))
    candidates = Lookup(
        staged(index_entries.drop("size")), "bucket", stored=True
    ).attach(probes)
    is_within_radius = (
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("indexed"))) <= radius
    )
    return candidates.filter(is_within_radius).drop(
        "bucket", "size", "fingerprint", "indexed"
    )
