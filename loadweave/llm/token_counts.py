"""Exact token counts using each tokenizer's native library. Tasks return only counts, never tokens."""

import unicodedata
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loadweave.llm.batches import balanced_slices, apply_in_batches, broadcast_factory
from loadweave.llm.corpus import sanitized_text
from loadweave.llm.piece_model import WORD_MARK
from loadweave.llm.tokenizer_files import read_tokenizer

SEGMENT_CHARS = 512

_CHARS_PER_BATCH = 2**18
_CACHE_SIZE = 2**16


class _SentencePieceBackend:
    """Backend for ``.model`` files. A token cannot span two characters that are not adjacent in any piece."""

    def __init__(self, content: bytes):
        self._processor = SentencePieceProcessor(model_proto=content)
        pieces = self._processor.id_to_piece(list(range(self._processor.piece_size())))
        self._neighbours = {a + b for piece in pieces for a, b in pairwise(piece)}

    def lengths(self, texts: list[str]) -> list[int]:
        return list(map(len, self._processor.encode(texts, num_threads=1)))

    def is_boundary(self, text: str, position: int) -> bool:
        if (
            text[position - 1 : position + 1].replace(" ", WORD_MARK)
            in self._neighbours
        ):
            return False
        context = text[max(position - 2, 0) : position + 2]
        return context.replace(" ", WORD_MARK) in self._processor.normalize(
            f"x{context}x"
        )


class _HuggingFaceBackend:
    """Backend for ``.json`` files. A token cannot span a pre-tokenizer split at the end of a word or number."""

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._in_added = {
            a + b for token in added_tokens for a, b in pairwise(token.content.lower())
        }
        self._splits = lru_cache(_CACHE_SIZE)(self._is_split)

    def lengths(self, texts: list[str]) -> list[int]:
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    def _is_split(self, pair: str) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_delimiter = pair[1].isspace() or unicodedata.category(pair[1])[0] == "P"
        if (
            pre_tokenizer is None
            or not (pair[0].isalnum() and is_delimiter)
            or pair.lower() in self._in_added
        ):
            return False
        return pre_tokenizer.pre_tokenize_str(pair + "x")[0][1] == (0, 1)

    def is_boundary(self, text: str, position: int) -> bool:
        return self._splits(text[position - 1 : position + 1])


_BACKENDS = {"model": _SentencePieceBackend, "json": _HuggingFaceBackend}


class TokenCounter:
    """Counts tokens in segments, which bounds memory use and is faster than encoding a long text in one call.

    Tokenizers apply special handling to the start of a text. Each continuation segment therefore repeats the
    character before its boundary to absorb that handling, and that character's own token count is subtracted.
    """

    def __init__(self, file_type: str, content: bytes, segment_chars: int):
        self._library = _BACKENDS[file_type](content)
        self._segment_chars = segment_chars
        self._count_alone = lru_cache(_CACHE_SIZE)(
            lambda character: self._library.lengths([character])[0]
        )

    def segments(self, text: str) -> Iterator[str]:
        """Yield segments that overlap by one character. Text without a safe boundary is not split."""
        start, end = 0, self._segment_chars
        while end < len(text):
            if not text[end - 1].isspace() and self._library.is_boundary(text, end):
                yield text[start:end]
                start, end = end - 1, end + self._segment_chars
            else:
                end += 1
        yield text[start:]

    def count(self, texts: pa.StringArray) -> pa.Int64Array:
        """Return the number of tokens in each text."""
        text_indices, segments = zip(
            *(
                (i, segment)
                for i, text in enumerate(texts.to_pylist())
                for segment in self.segments(text)
            )
        )
        batches = balanced_slices(
            np.array([len(segment) for segment in segments]), _CHARS_PER_BATCH
        )
        lengths = np.concatenate(
            [self._library.lengths(list(segments[batch])) for batch in batches]
        )
        continuations = np.flatnonzero(np.diff(text_indices) == 0) + 1
        lengths[continuations] -= np.array(
            [self._count_alone(segments[i][0]) for i in continuations], int
        )
        return pa.array(np.bincount(text_indices, lengths).astype(np.int64))


def token_counts(
    docs: DataFrame, tokenizer: str, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens``; both counts are 0 for a null or empty text.

    ``tokenizer`` is the path of a SentencePiece ``.model`` or Hugging Face tokenizers ``.json`` file. Truncation
    and padding are disabled and no special tokens are added. Those already in a text get the library's default handling.
    """
    file_type = tokenizer.rpartition(".")[2]
    if file_type not in _BACKENDS:
        raise ValueError(f"{tokenizer} is neither a .model nor a .json file")
    content = read_tokenizer(docs.sparkSession, tokenizer)
    get_counter = broadcast_factory(
        docs.sparkSession, partial(TokenCounter, file_type, content, segment_chars)
    )
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    n_tokens = apply_in_batches(
        F.col("text"), lambda batch: get_counter().count(batch), "bigint"
    )
    return texts.select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
    )
