"""Vectorized word tokenization, word hashing and shingling for a batch of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadweave.functions.hashing import GOLDEN_GAMMA, mix64
from loadweave.llm.batches import (
    expand_group_indices,
    offsets_of,
    from_utf8_buffers,
    to_utf8_buffers,
)
from loadweave.llm.corpus import WHITE_SPACE

_SPACE_BYTE = ord(" ")
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
# Matches a character from a script written without spaces (kept) or a non-ASCII symbol (dropped).
_STANDALONE_CHAR_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7F\pL\pN\pM]"
)


@dataclass(frozen=True)
class Words:
    """Byte spans of the words in ``data``. The words of text i are at indices ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.StringArray, separators: str = WHITE_SPACE) -> "Words":
        """Split texts on the given ASCII separators, lowercasing ASCII letters only."""
        translation_table = bytes.maketrans(
            (string.ascii_uppercase + separators).encode(),
            (string.ascii_lowercase + " " * len(separators)).encode(),
        )
        padded, text_offsets = to_utf8_buffers(
            pc.binary_join_element_wise("", texts, " ")
        )
        # The trailing spaces terminate the last word and let ``hashes`` read eight bytes at any offset.
        data = np.frombuffer(
            padded.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        boundaries = np.flatnonzero(np.diff(data != _SPACE_BYTE)) + 1
        starts = boundaries[::2].copy()
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )

    @classmethod
    def split_loosely(cls, texts: pa.StringArray, keep: str = "") -> "Words":
        """Split texts into lowercase runs of letters, digits and the punctuation characters in ``keep``."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _STANDALONE_CHAR_PATTERN, r" \1 "
        )
        return cls.split(
            normalized,
            WHITE_SPACE
            + "".join(char for char in string.punctuation if char not in keep),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.StringArray:
        """Return all words in order as a flat string array."""
        return from_utf8_buffers(
            self.data[self.data != _SPACE_BYTE], offsets_of(self.lengths)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        n_chunks = (self.lengths + 7) >> 3
        word_index, chunk_index = expand_group_indices(n_chunks)
        remaining = self.lengths[word_index] - 8 * chunk_index
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        chunks = (
            uint64_view[self.starts[word_index] + 8 * chunk_index]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        chunk_hashes = mix64(chunks + remaining.view(np.uint64) * GOLDEN_GAMMA)
        return np.diff(
            np.cumulative_sum(chunk_hashes, include_initial=True)[offsets_of(n_chunks)]
        )


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each shingle of ``width`` consecutive words. Shorter input yields one shingle; empty input yields none."""
    width = min(width, len(word_hashes))
    n_shingles = len(word_hashes) - width + 1
    hashes = np.zeros_like(word_hashes[:n_shingles])
    for shift in range(width):
        hashes = mix64(hashes + word_hashes[shift : shift + n_shingles])
    return hashes
