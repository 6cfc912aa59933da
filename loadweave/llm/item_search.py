"""Near-duplicate search for benchmark items in a batch of texts.

Each text is scanned with sliding windows of roughly the items' length. A window whose SimHash is within
a Hamming radius of an item's is a candidate, and is verified by exact weighted Jaccard similarity of shingles.

Items of similar length share a window size slightly below that length. Text windows use a stride of a
few words while items are indexed at every offset, so a verbatim copy always contains a window at
distance 0. Matching ignores case and punctuation.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from loadweave.llm.batches import (
    BATCH_BYTES,
    balanced_slices,
    expand_group_indices,
    to_list_array,
    offsets_of,
    to_struct_array,
    to_utf8_buffers,
)
from loadweave.llm.simhash import HammingIndex, SimHashPrefixSums, hamming_radius
from loadweave.llm.words import Words, shingle_hashes

MATCHES_TYPE = "array<struct<item_id: bigint, first_word: bigint, similarity: double, item_words: bigint>>"
WINDOWS_TYPE = (
    "array<struct<size: bigint, start: bigint, n_words: bigint, fingerprint: bigint>>"
)

_ARROW_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "first_word": pa.int64(),
            "similarity": pa.float64(),
            "item_words": pa.int64(),
        }
    )
)
_WORDS_PER_BATCH = 8192
_ITEM_CACHE_SIZE = 4096
# Entry budget (12 bytes per entry) for fingerprint variants, shared by the indexes of all window sizes.
_INDEX_ENTRIES = 2**22


@dataclass(frozen=True)
class DecontaminationConfig:
    """Similarity threshold and target recall for matching passages to benchmark items."""

    # Minimum weighted Jaccard similarity between the passage's and the item's shingles.
    min_similarity: float = 0.5
    shingle_words: int = 3
    # Per-window recall for a copy exactly at the threshold. A copy spans several windows, so overall recall is higher.
    window_recall: float = 0.75

    @property
    def radius(self) -> int:
        """The maximum Hamming distance for a candidate, assuming edits are scattered across the copy."""
        intact_shingle_fraction = 2 * self.min_similarity / (1 + self.min_similarity)
        return hamming_radius(
            intact_shingle_fraction ** (1 / self.shingle_words), self.window_recall
        )


class _Shingles(NamedTuple):
    """A passage's distinct shingles, sorted by hash, with their weights and first positions."""

    hashes: np.ndarray
    weights: np.ndarray
    places: np.ndarray

    @classmethod
    def of(
        cls, word_hashes: np.ndarray, weights: np.ndarray, width: int
    ) -> "_Shingles":
        """Build shingles from word hashes, weighting each by the sum of its word weights."""
        hashes, positions = np.unique(
            shingle_hashes(word_hashes, width), return_index=True
        )
        return cls(
            hashes,
            np.convolve(weights, np.ones(min(width, len(weights)), int), "valid")[
                positions
            ],
            positions,
        )

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the shared shingles in ``hashes`` and in ``self.hashes``."""
        shingle_idx = np.minimum(self.hashes.searchsorted(hashes), len(self.hashes) - 1)
        query_idx = np.flatnonzero(self.hashes[shingle_idx] == hashes)
        return query_idx, shingle_idx[query_idx]

    def start_in(self, sequence: np.ndarray) -> int | None:
        """Return the earliest offset, possibly negative, that best aligns this passage with a shingle sequence."""
        query_idx, shingle_idx = self.find(sequence)
        if not len(query_idx):
            return None
        max_position = self.places.max()
        return int(
            np.bincount(
                query_idx - self.places[shingle_idx] + max_position,
                self.weights[shingle_idx],
            ).argmax()
            - max_position
        )

    def similarity(self, other: "_Shingles") -> float:
        """Return the weighted Jaccard similarity of the two shingle sets."""
        intersection = self.weights[self.find(other.hashes)[1]].sum()
        return float(
            intersection / (self.weights.sum() + other.weights.sum() - intersection)
        )


def window_size_and_stride(n_words: int) -> tuple[int, int]:
    """Return a window size and stride such that any ``n_words`` consecutive words contain a full window."""
    span = 1
    while (next_span := max(span + 1, span * 5 // 4)) <= n_words:
        span = next_span
    stride = max(span // 6, 1)
    return span - stride + 1, stride


class TokenizedTexts:
    """Concatenated word ``hashes`` and ``weights`` of a batch of texts. Windows are identified by their start index."""

    def __init__(self, texts: pa.StringArray):
        chunks = [(np.empty(0, int), np.empty(0, np.uint64), np.empty(0, np.int8))]
        for row_slice in balanced_slices(
            np.diff(to_utf8_buffers(texts)[1]), 2 * BATCH_BYTES
        ):
            words = Words.split_loosely(texts[row_slice])
            # Down-weight short words, which are common and say little about a passage's origin.
            chunks.append(
                (
                    words.counts,
                    words.hashes(),
                    np.clip(words.lengths - 2, 1, 4).astype(np.int8),
                )
            )
        self.counts, self.hashes, self.weights = map(np.concatenate, zip(*chunks))
        self.offsets = offsets_of(self.counts)

    def words_of(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word hashes and weights of one text."""
        word_slice = slice(*self.offsets[text_idx : text_idx + 2])
        return self.hashes[word_slice], self.weights[word_slice]

    def locate(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's text index and its start offset within that text."""
        text_idx = self.offsets.searchsorted(starts, "right") - 1
        return text_idx, starts - self.offsets[text_idx]

    def _windows(self, counts: np.ndarray, size: int, stride: int) -> np.ndarray:
        text_idx, window_idx = expand_group_indices(
            np.maximum((counts - size) // stride + 1, 0)
        )
        return self.offsets[text_idx] + window_idx * stride

    def sliding_windows(self, strides: dict[int, int]) -> dict[int, np.ndarray]:
        """Return document window starts keyed by size, using every size in ``strides`` with its stride."""
        return {
            size: self._windows(self.counts, size, stride)
            for size, stride in strides.items()
        }

    def item_windows(self) -> dict[int, np.ndarray]:
        """Return item window starts keyed by size, using each item's own window size with a stride of 1."""
        lengths, length_idx = np.unique(self.counts, return_inverse=True)
        sizes = np.array(
            [window_size_and_stride(length)[0] for length in lengths], int
        )[length_idx]
        return {
            size: self._windows(self.counts * (sizes == size), size, 1)
            for size in set(sizes.tolist())
        }

    def fingerprints(
        self, windows: dict[int, np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(size, starts, fingerprints)`` batches in window order, reusing the prefix sums across sizes."""
        max_size = max(windows, default=0)
        batch_size = max(_WORDS_PER_BATCH, max_size)
        for batch_start in range(0, len(self.hashes) if windows else 0, batch_size):
            word_slice = slice(batch_start, batch_start + batch_size + max_size)
            prefix_sums = SimHashPrefixSums(
                self.hashes[word_slice], self.weights[word_slice], max_size
            )
            for size, all_starts in windows.items():
                starts = all_starts[
                    slice(
                        *all_starts.searchsorted(
                            [batch_start, batch_start + batch_size]
                        )
                    )
                ]
                yield size, starts, prefix_sums.fingerprints(starts - batch_start, size)

    def listed(self, windows: dict[int, np.ndarray]) -> pa.ListArray:
        """Return each text's fingerprinted windows as ``WINDOWS_TYPE``."""
        batches = (
            np.broadcast_arrays(*size_and_starts, fingerprints.view(np.int64))
            for *size_and_starts, fingerprints in self.fingerprints(windows)
        )
        stacked = np.hstack([np.empty((3, 0), np.int64), *batches])
        size, starts, fingerprint = stacked[:, stacked[1].argsort()]
        text_idx, start = self.locate(starts)
        entries = to_struct_array(
            size=size,
            start=start,
            n_words=self.counts[text_idx],
            fingerprint=fingerprint,
        )
        return to_list_array(entries, starts.searchsorted(self.offsets))


class BenchmarkItems:
    """Tokenized benchmark items used to verify candidate matches."""

    def __init__(self, ids: pa.Array, texts: pa.Array, rules: DecontaminationConfig):
        self.texts = TokenizedTexts(texts.cast(pa.string()))
        self.rules = rules
        self._ids = ids
        self._shingles = lru_cache(_ITEM_CACHE_SIZE)(
            lambda item_idx: _Shingles.of(
                *self.texts.words_of(item_idx), rules.shingle_words
            )
        )

    def _compare(
        self, hashes: np.ndarray, weights: np.ndarray, item_idx: int, segment: int
    ) -> tuple[float, int]:
        """Align an item with a text in or next to ``segment`` and return the similarity and start word index."""
        shingles = self._shingles(item_idx)
        length = int(self.texts.counts[item_idx])
        search_start = max(segment - 1, 0) * length
        width = min(self.rules.shingle_words, length)
        shift = shingles.start_in(
            shingle_hashes(hashes[search_start : (segment + 3) * length], width)
        )
        if shift is None:
            return 0.0, search_start
        span = slice(max(search_start + shift, 0), search_start + shift + length)
        return (
            shingles.similarity(_Shingles.of(hashes[span], weights[span], width)),
            span.start,
        )

    def verify(
        self, texts: TokenizedTexts, candidates: Iterable[tuple[int, int, int]]
    ) -> pa.ListArray:
        """Verify the candidates and return each text's matches as ``MATCHES_TYPE``.

        Each matched item is reported at its most similar position, with ties broken by the earliest.
        A candidate is ``(text_idx, item_idx, segment)``, where ``segment`` is the index of the item-length
        span of the text in which the match would start.
        """
        best_matches = {}
        for text_idx, item_idx, segment in candidates:
            similarity, first_word = self._compare(
                *texts.words_of(text_idx), item_idx, segment
            )
            if similarity >= self.rules.min_similarity:
                best_matches[text_idx, item_idx] = max(
                    (similarity, -first_word),
                    best_matches.get((text_idx, item_idx), ()),
                )
        matches = [[] for _ in texts.counts]
        for (text_idx, item_idx), (similarity, neg_first_word) in best_matches.items():
            matches[text_idx].append(
                (
                    self._ids[item_idx].as_py(),
                    -neg_first_word,
                    similarity,
                    self.texts.counts[item_idx],
                )
            )
        return pa.array(matches, _ARROW_MATCHES_TYPE)


class ItemIndex:
    """In-memory index of an entire benchmark (``item_id``, ``text``), with one Hamming index per window size."""

    def __init__(self, table: pa.Table, rules: DecontaminationConfig):
        self._items = BenchmarkItems(
            table["item_id"].combine_chunks(), table["text"].combine_chunks(), rules
        )
        item_texts = self._items.texts
        self._strides = dict(
            window_size_and_stride(length)
            for length in np.unique(item_texts.counts)
            if length
        )
        self._windows = item_texts.item_windows()
        batches_by_size = {size: [] for size in self._windows}
        n_windows = sum(map(len, self._windows.values()))
        for size, _, fingerprints in item_texts.fingerprints(self._windows):
            batches_by_size[size].append(fingerprints)
        entry_budgets = {
            size: _INDEX_ENTRIES * len(self._windows[size]) // n_windows
            for size in self._strides
        }
        self._indexes = {
            size: HammingIndex(
                np.concatenate(batches_by_size[size]), rules.radius, entry_budgets[size]
            )
            for size in entry_budgets
        }

    def _candidates(self, texts: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        item_texts = self._items.texts
        for size, starts, fingerprints in texts.fingerprints(
            texts.sliding_windows(self._strides)
        ):
            if hits := set(self._indexes[size].search(fingerprints)):
                window_idx, entry_idx = np.array(list(hits)).T
                (text_idx, start), (item_idx, offset) = texts.locate(
                    starts[window_idx]
                ), item_texts.locate(self._windows[size][entry_idx])
                segment = np.maximum(start - offset, 0) // item_texts.counts[item_idx]
                yield from set(
                    zip(text_idx.tolist(), item_idx.tolist(), segment.tolist())
                )

    def matches(self, batch: pa.StringArray) -> pa.ListArray:
        """Return each text's benchmark matches as ``MATCHES_TYPE``."""
        texts = TokenizedTexts(batch)
        return self._items.verify(texts, self._candidates(texts))
