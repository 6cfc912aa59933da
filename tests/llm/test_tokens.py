"""Test token counts and piece IDs against the sentencepiece and tokenizers libraries."""

import tracemalloc
from dataclasses import replace
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loadweave.errors import DataError
from loadweave.llm import piece_codec, queries
from loadweave.llm.corpus import read_documents
from loadweave.llm.piece_codec import PieceCodec
from loadweave.llm.piece_model import PieceType, PieceModel
from loadweave.llm.queries import PIECE_MODEL
from loadweave.llm.token_counts import TokenCounter, token_counts
from loadweave.llm.viterbi import Segmenter
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    in_order,
    get_physical_plan,
    generate_text,
    table,
    tokenizer_path,
)

TEXT_FRAGMENTS = ["the", "ing", "in", "aa", "'s", "   ", *"ea  \n\t=éß▁漢\U0001f9ec7"]
NUMERIC_TEXTS = [separator.join(map(str, range(5000))) for separator in " ,"]
LONG_TEXTS = [
    generate_text(Random(0), 60_000, "bb"),
    "今天的天气很好。\n" * 2000,
    *NUMERIC_TEXTS,
]


@pytest.fixture(scope="module")
def content():
    return Path(tokenizer_path(PIECE_MODEL)).read_bytes()


@pytest.fixture(scope="module")
def library(content):
    return SentencePieceProcessor(model_proto=content)


@pytest.fixture(scope="module")
def codec(content):
    return PieceCodec(content)


def make_random_texts(n_texts):
    rng = Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(200)))
        for _ in range(n_texts)
    ]


def with_model_type(content, model_type):
    """Return the serialized model with a new model type, patching the protobuf field before the vocabulary size."""
    assert content.count(b"\x18\x02\x20\x80\xfa\x01") == 1
    return content.replace(
        b"\x18\x02\x20\x80\xfa\x01", b"\x18%c\x20\x80\xfa\x01" % model_type
    )


@pytest.mark.parametrize(
    "name", [PIECE_MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_segment_token_counts_sum_to_full_text_counts(spark, library, name):
    texts = [*EDGE_CASE_TEXTS, *make_random_texts(200), "漢" * 5000, *LONG_TEXTS]
    non_null_texts = [text or "" for text in texts]
    if name == PIECE_MODEL:
        expected = library.encode(non_null_texts)
    else:
        expected = Tokenizer.from_file(tokenizer_path(name)).encode_batch(
            non_null_texts, add_special_tokens=False
        )
    counts_df = token_counts(documents(spark, texts), name, segment_chars=3)
    assert in_order(counts_df) == [
        (n, len(text.encode()), len(expected[n]))
        for n, text in enumerate(non_null_texts)
    ]
    assert "Exchange" not in get_physical_plan(counts_df)
    counter = TokenCounter(
        name.rpartition(".")[2], Path(tokenizer_path(name)).read_bytes(), 100
    )
    assert (
        max(len(segment) for text in LONG_TEXTS for segment in counter.segments(text))
        < 200
    )


def test_rejects_unsupported_tokenizer_files(spark, content):
    with pytest.raises(ValueError, match="neither"):
        token_counts(documents(spark, []), "ranks.tiktoken")
    with pytest.raises(DataError, match="only unigram and BPE"):
        PieceModel.parse(with_model_type(content, 4))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=40
        ).map("".join),
        min_size=1,
    )
)
def test_encoding_matches_sentencepiece_and_round_trips(codec, library, texts):
    piece_ids = codec.encode(pa.array(texts))
    assert piece_ids.to_pylist() == library.encode(texts)
    assert [text.decode() for text in codec.decode(piece_ids).to_pylist()] == [
        text.replace("▁", " ") for text in texts
    ]


def test_long_words_and_whitespace_runs_match_sentencepiece(codec, library):
    texts = [
        "".join(Random(0).choices("abc", k=100_000)),
        *(" " * n + "a" for n in range(70)),
        "=" * 1001,
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_peak_memory_is_bounded_by_output_size_for_text_without_spaces(
    content, library
):
    text = "".join(
        Random(0).choices(["漢", "字", "。", "\U0001f9ec", "the", "ing", "7"], k=60_000)
    )
    segmenter = Segmenter(PieceModel.parse(content))
    tracemalloc.start()
    (packed_ids,) = segmenter.segment([f"▁{text}"])
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert memoryview(packed_ids).cast("i").tolist() == library.encode(
        text
    ) and peak_bytes < 5 * len(packed_ids)


def test_consecutive_unknown_characters_collapse_to_one_id(content):
    model = PieceModel.parse(content)
    no_byte_fallback = replace(
        model, pieces=[piece for piece in model.pieces if piece.kind != PieceType.BYTE]
    )
    short_ids, long_ids = Segmenter(no_byte_fallback).segment(
        ["▁a" + "\U0001f9ec" * n + "b" for n in (1, 10_000)]
    )
    assert short_ids == long_ids


def test_word_cache_is_bounded_by_total_characters(content, library):
    codec = PieceCodec(content, remembered_chars=3000)
    rng = Random(0)
    for _ in range(20):
        texts = ["".join(rng.choices("漢字とかな。", k=999))]
        assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)
        assert sum(map(len, codec._known)) <= 4000


def test_unigram_model_finds_highest_scoring_segmentation(content):
    unigram_proto = with_model_type(content, 1)
    processor = SentencePieceProcessor(model_proto=unigram_proto)
    rng = Random(0)
    texts = [generate_text(rng, 3, language).lower() for language in ["aa", "bb"] * 100]
    actual_ids = PieceCodec(unigram_proto).encode(pa.array(texts)).to_pylist()
    assert processor.decode(actual_ids) == texts
    best_ids = [processor.nbest_encode_as_ids(text, 2)[0] for text in texts]
    actual_scores, expected_scores = (
        [sum(map(processor.get_score, ids)) for ids in paths]
        for paths in (actual_ids, best_ids)
    )
    assert actual_scores == expected_scores


def test_shared_prefix_is_scored_once(content):
    class LookupSpy(dict):
        def __missing__(self, suffix):
            visited_chars.append(suffix[-1])
            return original_arrivals[suffix]

    segmenter = Segmenter(PieceModel.parse(content))
    visited_chars = []
    original_arrivals, segmenter._arrivals = segmenter._arrivals, LookupSpy()
    list(segmenter.segment(["▁tea", "▁team", "▁teams", "▁ten", "▁to"]))
    assert "".join(visited_chars) == "▁teamsno"


def test_provided_documents_round_trip_exactly(spark, small_dir, library):
    texts = [row.text for row in in_order(read_documents(spark, small_dir))]
    encoded_df = queries.encode_pieces(spark, small_dir)
    assert [row[1:] for row in in_order(encoded_df)] == [
        (ids, len(ids), True) for ids in library.encode(texts)
    ]
    assert [
        row.text for row in in_order(piece_codec.decode(encoded_df, PIECE_MODEL))
    ] == texts


def test_decode_handles_null_special_and_invalid_ids(spark, library):
    word_id = library.piece_to_id("▁word")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    id_lists = [
        None,
        [],
        [1, word_id, 2, word_id],
        [word_id, 0, None, -1, 10**6],
        [invalid_byte_id, word_id],
    ]
    decoded_df = piece_codec.decode(
        table(spark, enumerate(id_lists), "doc_id bigint, piece_ids array<int>"),
        PIECE_MODEL,
    )
    assert [row.text for row in in_order(decoded_df)] == [
        "",
        "",
        "word word",
        "word" + " ⁇ " * 4,
        "� word",
    ]
