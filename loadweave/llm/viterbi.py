"""Shared-prefix Viterbi: segment many words while scoring each common prefix only once.

Iterating over sorted words is a depth-first traversal of their trie. The traversal keeps the path from
the root, with the best forward score at every node, backtracks to the prefix shared with the next word
and scores only the nodes below it.

In a unigram model, a piece's score is its log probability. A BPE model has merge priorities instead, and
maximizing their sum would not reproduce the BPE segmentation. However, a sequence is a valid BPE output
if and only if every adjacent pair, re-encoded in isolation, yields the same two pieces. For BPE, a piece
therefore scores 0 after a compatible predecessor and negative infinity otherwise, and the only remaining
path matches the reference library's output.
"""

import math
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

from loadweave.llm.piece_model import PieceType, PieceModel

# In a unigram model, an out-of-vocabulary character scores this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
# The traversal stores one node per character, so longer words are processed in chunks of about this length.
_PART_CHARS = 4096


class _MemoDict(dict):
    """A dictionary that computes and caches missing values on first access."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key):
        return self.setdefault(key, self._compute(key))


class Segmenter:
    """Encodes words with boundary markers as piece ids, packed as 32-bit integers."""

    def __init__(self, model: PieceModel):
        self._ids = model.ids(PieceType.NORMAL)
        self._byte_ids = model.ids(PieceType.BYTE)
        self._unknown = array("i", [model.unknown_id]).tobytes()
        self._scores = {
            text: model.pieces[piece_id].score for text, piece_id in self._ids.items()
        }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._beginnings = {
            text[:end] for text in self._ids for end in range(len(text))
        }
        self._neighbours = {
            left + right for text in self._ids for left, right in pairwise(text)
        }
        self._is_bpe = model.is_bpe
        self._arrivals = _MemoDict(self._arrival)
        self._edges = _MemoDict(
            lambda piece: (
                piece,
                len(piece),
                _MemoDict(partial(self._score, piece)),
                self._packed(piece),
            )
        )

    def forget(self) -> None:
        """Clear the memoization caches, which grow with use."""
        self._arrivals.clear()
        self._edges.clear()

    def _merged(self, text: str) -> list[str]:
        """Apply standard BPE: repeatedly merge the highest-priority adjacent pair, leftmost first on ties."""
        symbols = list(text)
        while priorities := [
            self._scores.get(left + right, -math.inf)
            for left, right in pairwise(symbols)
        ]:
            if (max_priority := max(priorities)) == -math.inf:
                break
            index = priorities.index(max_priority)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols

    def _score(self, piece: str, previous: str) -> float:
        if not self._is_bpe:
            return self._scores.get(piece, self._unknown_score)
        return (
            0.0
            if self._merged(previous + piece)
            == ([previous, piece] if previous else [piece])
            else -math.inf
        )

    def _packed(self, piece: str) -> bytes:
        if piece in self._ids:
            return array("i", [self._ids[piece]]).tobytes()
        if self._byte_ids:
            return array(
                "i", [self._byte_ids[f"<0x{byte:02X}>"] for byte in piece.encode()]
            ).tobytes()
        return self._unknown

    def _arrival(self, tail: str) -> tuple[str, list]:
        """Return the longest suffix of ``tail`` that is a proper prefix of a piece, and the edges that end here."""
        suffixes = [tail[start:] for start in range(len(tail) + 1)]
        edges = [
            self._edges[suffix]
            for suffix in suffixes
            if suffix in self._ids or len(suffix) == 1
        ]
        return next(suffix for suffix in suffixes if suffix in self._beginnings), edges

    def _trace(self, node: tuple) -> bytes:
        """Backtrack from a node to get the ids on its best path. Consecutive unknown characters collapse to one id."""
        parts, (_, _, _, ids, predecessor) = [], node
        while predecessor:
            if not (ids is self._unknown and predecessor[3] is self._unknown):
                parts.append(ids)
            _, _, _, ids, predecessor = predecessor
        return b"".join(reversed(parts))

    def _parts(self, word: str) -> Iterator[str]:
        """Split a long word into chunks at boundaries that no piece or run of unknown characters can span."""
        start, end = 0, _PART_CHARS
        while end < len(word):
            if (
                word[end - 1 : end + 1] in self._neighbours
                or self._packed(word[end]) is self._unknown
            ):
                end += 1
            else:
                yield word[start:end]
                start, end = end, end + _PART_CHARS
        yield word[start:]

    def segment(self, sorted_words: Iterable[str]) -> Iterator[bytes]:
        """Yield the packed ids of each word. Ties are broken in favour of the path with the longest last piece."""
        for is_long, words in groupby(
            sorted_words, lambda word: len(word) > _PART_CHARS
        ):
            if is_long:
                yield from (b"".join(self._walk(self._parts(word))) for word in words)
            else:
                yield from self._walk(words)

    def _walk(self, words: Iterable[str]) -> Iterator[bytes]:
        """Yield the packed ids of each word, reusing the scores of the prefix it shares with the previous word."""
        # Node layout: (pending suffix, last piece of the best path, path score, ids of that piece, backpointer).
        path, prev_word = [("", "", 0.0, b"", None)], ""
        transitions, is_bpe = self._arrivals, self._is_bpe
        for word in words:
            prefix_length = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_length += 1
            del path[prefix_length + 1 :]
            tail, prev_word = path[-1][0], word
            for character in word[prefix_length:]:
                tail, edges = transitions[tail + character]
                best_score = -math.inf
                for piece, length, score_by_prev_piece, ids in edges:
                    predecessor = path[-length]
                    if (
                        score := predecessor[2] + score_by_prev_piece[predecessor[1]]
                    ) > best_score:
                        best_score = score
                        node = (tail, piece, score, ids, predecessor)
                        if is_bpe:
                            break
                path.append(node)
            yield self._trace(path[-1])
