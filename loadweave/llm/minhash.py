"""Shingling, circulant MinHash signatures (Li and Li, 2022) and LSH banding."""

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from loadweave.functions.hashing import mix64
from loadweave.llm.batches import to_list_array, offsets_of, to_struct_array
from loadweave.llm.words import Words, shingle_hashes

SKETCH_SCHEMA = "n_shingles bigint, digest binary, buckets array<bigint>"

# Number of slots that shingles are hashed into for the signature. Candidate pairs are verified on all 64 bits.
N_SLOTS = 2**20
_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and LSH recall settings for near-duplicate detection."""

    shingle_words: int = 5
    # Minimum Jaccard similarity between two documents' shingle sets, as a percentage.
    min_percent: int = 80
    # More rows per band mean fewer false-positive candidates, but more bands to shuffle.
    rows_per_band: int = 6
    # False-negative rate: the probability that a pair exactly at the threshold collides in no band.
    miss_rate: float = 1e-6

    @property
    def n_bands(self) -> int:
        """The minimum number of bands needed to achieve ``miss_rate``."""
        collision_prob = (self.min_percent / 100) ** self.rows_per_band
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
        )


def shingle_sets(texts: pa.StringArray, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words.split(texts)
    sorted_shingles = (
        np.sort(shingle_hashes(hashes, width))
        for hashes in np.split(words.hashes(), words.offsets[1:-1])
    )
    return [
        np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        for shingles in sorted_shingles
    ]


def to_signed_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """Convert hash arrays to Arrow lists of int64, since Spark has no unsigned integer type."""
    return to_list_array(
        np.concatenate(arrays).view(np.int64),
        offsets_of(np.array([len(array) for array in arrays])),
    )


def permutation(seed: int) -> np.ndarray:
    """Return the pseudo-random permutation of the slots for ``seed``, deterministic across machines."""
    return np.argsort(
        mix64(np.arange(seed * N_SLOTS, (seed + 1) * N_SLOTS, dtype=np.uint64))
    ).astype(np.int32)


class CirculantMinHash:
    """MinHash that uses two permutations in total instead of one per signature coordinate.

    The first permutes a set's slots. Coordinate k is the minimum over those slots of the second permutation,
    circularly shifted by k. A slot's values for all shifts are therefore contiguous in memory.
    """

    def __init__(self, config: NearDedupConfig):
        self._rules = config
        signature_length = config.n_bands * config.rows_per_band
        self._scatter = permutation(1)
        circulant_perm = permutation(2)
        self._under_all_shifts = sliding_window_view(
            np.concatenate([circulant_perm, circulant_perm[: signature_length - 1]]),
            signature_length,
        )
        self._coordinate_tags = np.arange(
            signature_length, dtype=np.uint64
        ) * np.uint64(N_SLOTS)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a non-empty shingle set."""
        slots = self._scatter[shingles % np.uint64(N_SLOTS)]
        batches = (
            slots[start : start + _SHINGLES_PER_BATCH]
            for start in range(0, len(slots), _SHINGLES_PER_BATCH)
        )
        return np.minimum.reduce(
            [self._under_all_shifts[batch].min(axis=0) for batch in batches]
        )

    def sketch(self, texts: pa.StringArray) -> pa.StructArray:
        """Return each text's distinct shingle count, a digest of its shingle set, and one LSH bucket per band."""
        sets = shingle_sets(texts, self._rules.shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        signatures = np.array(
            [self.signature(shingles) for shingles in sets if len(shingles)], np.uint64
        )
        tagged_signatures = (
            signatures.reshape(-1, len(self._coordinate_tags)) + self._coordinate_tags
        )
        buckets = (
            mix64(tagged_signatures)
            .reshape(-1, self._rules.rows_per_band)
            .sum(axis=1)
            .view(np.int64)
        )
        return to_struct_array(
            n_shingles=sizes,
            digest=pa.array(
                [hashlib.sha256(shingles).digest()[:16] for shingles in sets]
            ),
            buckets=to_list_array(
                buckets, offsets_of((sizes > 0) * self._rules.n_bands)
            ),
        )
