"""SentencePiece encoding and decoding of a corpus, without a shuffle."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from loadweave.llm.batches import (
    apply_in_batches,
    to_list_array,
    offsets_of,
    broadcast_factory,
    from_utf8_buffers,
    to_struct_array,
    to_utf8_buffers,
)
from loadweave.llm.corpus import sanitized_text
from loadweave.llm.piece_model import WORD_MARK, PieceType, Piece, PieceModel
from loadweave.llm.tokenizer_files import read_tokenizer
from loadweave.llm.viterbi import Segmenter

# Larger batches sort more words together, so adjacent words share longer prefixes.
_BATCH_BYTES = 2**21
# The cache limit is in characters because, in a script without spaces, a whole paragraph is one word.
_MAX_CACHED_CHARS = 5_000_000
_UNKNOWN_SURFACE = " ⁇ "


def split_marked_words(
    normalized_texts: pa.StringArray,
) -> tuple[pa.StringArray, np.ndarray]:
    """Split normalized texts before each run of word markers. Return the words and each text's offset into them."""
    data, offsets = to_utf8_buffers(normalized_texts)
    byte0, byte1, byte2 = WORD_MARK.encode()
    marker_positions = np.flatnonzero(
        (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[marker_positions[np.diff(marker_positions, prepend=0) != 3]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_utf8_buffers(data, boundaries), np.searchsorted(boundaries, offsets)


def _piece_to_bytes(piece: Piece, strip_marker: bool) -> bytes:
    if piece.kind == PieceType.BYTE:
        return bytes([int(piece.text.strip("<>"), 16)])
    if piece.kind == PieceType.UNKNOWN:
        return _UNKNOWN_SURFACE.encode()
    return (
        piece.text.removeprefix(WORD_MARK * strip_marker)
        .replace(WORD_MARK, " ")
        .encode()
    )


class PieceCodec:
    """Batch encoder and decoder. Uses SentencePiece only for normalization, and ``Segmenter`` to segment words."""

    def __init__(self, model_bytes: bytes, remembered_chars: int = _MAX_CACHED_CHARS):
        model = PieceModel.parse(model_bytes)
        self._normalise = SentencePieceProcessor(model_proto=model_bytes).normalize
        self._segmenter = Segmenter(model)
        self._known = {}
        self._known_chars = 0
        self._remembered_chars = remembered_chars
        self._unknown_id = model.unknown_id
        self._is_control = np.array(
            [piece.kind == PieceType.CONTROL for piece in model.pieces]
        )
        # The first half holds each piece's surface form mid-text, the second half its form at the start of a text.
        surfaces = [
            _piece_to_bytes(piece, strip_marker)
            for strip_marker in (False, model.adds_mark)
            for piece in model.pieces
        ]
        self._surfaces = pa.array(surfaces)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the piece ids of each text. Only distinct words missing from the cache are segmented."""
        if self._known_chars > self._remembered_chars:
            self._known, self._known_chars = {}, 0
            self._segmenter.forget()
        words, text_offsets = split_marked_words(
            pa.array(self._normalise(texts.to_pylist()), pa.string())
        )
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        uncached_words = sorted(
            word for word in distinct_words if word not in self._known
        )
        self._known.update(zip(uncached_words, self._segmenter.segment(uncached_words)))
        self._known_chars += sum(map(len, uncached_words))
        packed_ids, byte_offsets = to_utf8_buffers(
            pa.array([self._known[word] for word in distinct_words], pa.binary()).take(
                dict_encoded.indices
            )
        )
        return to_list_array(packed_ids.view(np.int32), byte_offsets[text_offsets] // 4)

    def decode(self, piece_ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of piece ids to bytes."""
        vocab_size = len(self._is_control)
        ids = piece_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown_id)
        control_positions = np.flatnonzero(self._is_control[ids])
        offsets = offsets_of(pc.list_value_length(piece_ids).to_numpy())
        ids = np.delete(ids, control_positions)
        offsets = offsets - np.searchsorted(control_positions, offsets)
        ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        data, byte_offsets = to_utf8_buffers(self._surfaces.take(ids))
        return from_utf8_buffers(data, byte_offsets[offsets]).view(pa.binary())

    def encode_and_check(self, texts: pa.StringArray) -> pa.StructArray:
        """Return the piece ids of each text and whether they decode back to the original."""
        piece_ids = self.encode(texts)
        return to_struct_array(
            piece_ids=piece_ids,
            round_trip=pc.equal(self.decode(piece_ids), texts.view(pa.binary())),
        )


def _broadcast_codec(spark: SparkSession, model: str) -> Callable[[], PieceCodec]:
    model_bytes = read_tokenizer(spark, model)
    PieceModel.parse(model_bytes)
    return broadcast_factory(spark, partial(PieceCodec, model_bytes))


def encode(docs: DataFrame, model: str) -> DataFrame:
    """Encode each document, returning ``doc_id``, ``piece_ids``, ``n_pieces`` and ``round_trip``.

    The ids match the SentencePiece library's output. No BOS or EOS ids are added, and a null or empty
    text has no pieces. ``round_trip`` is true if the ids decode to exactly the input text. It is false
    when normalization changes the text or the text contains a word marker.
    """
    get_codec = _broadcast_codec(docs.sparkSession, model)
    result_schema = "piece_ids array<int>, round_trip boolean"
    encoded = apply_in_batches(
        sanitized_text(),
        lambda texts: get_codec().encode_and_check(texts),
        result_schema,
        _BATCH_BYTES,
    )
    n_pieces = F.size("coded.piece_ids").cast("bigint").alias("n_pieces")
    return docs.select("doc_id", encoded.alias("coded")).select(
        "doc_id", "coded.piece_ids", n_pieces, "coded.round_trip"
    )


def decode(encoded_docs: DataFrame, model: str) -> DataFrame:
    """Decode each row's ``piece_ids``, returning ``doc_id`` and ``text``.

    A null list decodes to an empty string, and control ids are skipped. Null and out-of-vocabulary ids
    decode as the unknown piece, and byte pieces that are not valid UTF-8 as U+FFFD.
    """
    get_codec = _broadcast_codec(encoded_docs.sparkSession, model)
    piece_ids = F.coalesce(F.col("piece_ids").cast("array<int>"), F.array())
    decoded = apply_in_batches(
        piece_ids, lambda batch: get_codec().decode(batch), "binary"
    )
    return encoded_docs.select(
        "doc_id", F.make_valid_utf8(decoded.cast("string")).alias("text")
    )
