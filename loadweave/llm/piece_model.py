"""Parser for SentencePiece model files, including metadata that the library's Python API does not expose."""

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO

from loadweave.errors import DataError

# SentencePiece replaces spaces with this character, so it marks the start of a word.
WORD_MARK = "▁"

# Field numbers and enum values from the model's protobuf schema.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _ADDS_MARK = 3, 3
_UNIGRAM, _BPE = 1, 2
_WIRE_TYPE_BYTES = {1: 8, 5: 4}


class PieceType(IntEnum):
    """The type of a vocabulary piece."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry. The score is a log probability, or the merge priority in a BPE model."""

    text: str
    score: float
    kind: PieceType


def crosses_word_boundary(piece_text: str) -> bool:
    """Return whether a piece contains a word marker after a non-marker character."""
    return bool(re.search(f"[^{WORD_MARK}]{WORD_MARK}", piece_text))


def _read_varint(stream: BytesIO) -> int:
    byte = stream.read(1)[0]
    return byte if byte < 128 else byte - 128 + 128 * _read_varint(stream)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        yield field_number, (
            stream.read(_WIRE_TYPE_BYTES.get(wire_type) or _read_varint(stream))
            if wire_type
            else _read_varint(stream)
        )


@dataclass(frozen=True)
class PieceModel:
    """A parsed model with its pieces ordered by id. If ``adds_mark``, encoding prepends a word marker to each text."""

    pieces: list[Piece]
    is_bpe: bool
    adds_mark: bool

    @classmethod
    def parse(cls, model_bytes: bytes) -> "PieceModel":
        """Parse a serialized model. Raise ``DataError`` if it does not support word-by-word segmentation."""
        fields = list(_fields(model_bytes))
        entries = (
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        )
        pieces = [
            Piece(
                entry[_TEXT].decode(),
                *struct.unpack("<f", entry.get(_SCORE, bytes(4))),
                PieceType(entry.get(_KIND, 1)),
            )
            for entry in entries
        ]
        trainer_spec, normalizer_spec = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALISER)
        )
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE):
            raise DataError("only unigram and BPE models are supported")
        for piece in pieces:
            if piece.kind in (
                PieceType.USER_DEFINED,
                PieceType.UNUSED,
            ) or crosses_word_boundary(piece.text):
                raise DataError(
                    f"the piece {piece.text!r} is user-defined, unused or spans two words"
                )
        return cls(pieces, model_type == _BPE, bool(normalizer_spec.get(_ADDS_MARK, 1)))

    def ids(self, piece_type: PieceType) -> dict[str, int]:
        """Return a mapping from piece text to id for pieces of the given type."""
        return {
            piece.text: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind == piece_type
        }

    @property
    def unknown_id(self) -> int:
        """The id used for out-of-vocabulary text."""
        return min(self.ids(PieceType.UNKNOWN).values())
