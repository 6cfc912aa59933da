"""Test the byte-level network against finite differences and a reference convolution, and check held-out accuracy."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadweave.llm import queries
from loadweave.llm.byte_network import PAD_BYTE, ByteNetwork, NetworkSettings
from loadweave.llm.corpus import read_documents
from loadweave.llm.language_id import LanguageIdentifier, to_byte_windows
from loadweave.sources.store import Store
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    in_order,
    get_physical_plan,
    generate_text,
    table,
)


@pytest.fixture(scope="module")
def network():
    rng = np.random.default_rng(0)
    kernels = [rng.normal(size=(width, 256, 3)) for width in (1, 3)]
    return ByteNetwork(kernels, rng.normal(size=(6, 2)), np.ones(2))


@pytest.fixture(scope="module")
def identifier(spark):
    rng = Random(0)
    rows = [
        (doc_id, generate_text(rng, 40, lang), lang)
        for doc_id, lang in enumerate(["aa"] * 300 + ["bb", "cc"] * 15)
    ]
    return LanguageIdentifier.fit(
        table(spark, rows), max_documents=90, settings=NetworkSettings(steps=60)
    )


def test_table_lookups_match_convolution_of_one_hot_bytes(network):
    windows = np.random.default_rng(1).integers(256, size=(70, 9), dtype=np.uint8)
    views = (
        np.lib.stride_tricks.sliding_window_view(np.eye(256)[windows], len(k), axis=1)
        for k in network.kernels
    )
    pooled = [
        np.einsum("wpbo,obf->wpf", view, k).clip(min=0).max(axis=1)
        for view, k in zip(views, network.kernels)
    ]
    exp_logits = np.exp(np.hstack(pooled) @ network.dense + network.bias)
    np.testing.assert_allclose(
        network.probabilities(windows),
        exp_logits / exp_logits.sum(axis=1, keepdims=True),
    )


def test_predictions_match_length_weighted_window_probabilities(spark, identifier):
    rng, size = Random(5), identifier.window_bytes
    texts = [
        " ".join(generate_text(rng, rng.randint(1, 30), lang) for lang in SYLLABLES)
        for _ in range(40)
    ]
    for text, row in zip(texts, in_order(identifier.predict(documents(spark, texts)))):
        text_bytes, scores = text.lower().encode(), 0
        for window in (
            text_bytes[start : start + size]
            for start in range(0, len(text_bytes), size)
        ):
            padded = np.array([[*window, *[PAD_BYTE] * (size - len(window))]], np.uint8)
            scores = scores + len(window) * identifier.network.probabilities(padded)[0]
        assert row[1:] == (
            identifier.languages[scores.argmax()],
            pytest.approx(scores.max() / scores.sum(), rel=1e-4),
        )


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(2)
    windows = rng.integers(6, size=(5, 8), dtype=np.uint8)
    labels = np.array([0, 1, 1, 0, 1])
    for weights, gradient in zip(
        network.parameters, network.gradients(windows, labels)
    ):
        delta = 1e-7 * rng.normal(size=weights.shape)
        losses = []
        for step in (delta, -2 * delta, delta):
            weights += step
            losses.append(
                -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()
            )
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_windows_cover_every_byte_exactly_once():
    windows, offsets = to_byte_windows(pa.array(["ABCDÉ", "", "wxyz"]), 4)
    assert [bytes(row[row != PAD_BYTE]).decode() for row in windows] == [
        "abcd",
        "é",
        "",
        "wxyz",
    ]
    assert offsets.tolist() == [0, 2, 3]


def test_identifies_rare_languages_and_short_texts(spark, identifier):
    rng, languages = Random(1), [*SYLLABLES] * 20
    predictions = in_order(
        identifier.predict(
            documents(spark, [generate_text(rng, 4, lang) for lang in languages])
        )
    )
    assert [row.lang_pred for row in predictions] == languages


def test_save_load_round_trip_preserves_predictions(spark, identifier, tmp_path):
    docs_df = documents(spark, ["kati", "schung", "коли"])
    identifier.save(Store(spark, tmp_path))
    assert in_order(
        LanguageIdentifier.load(Store(spark, tmp_path)).predict(docs_df)
    ) == in_order(identifier.predict(docs_df))


def test_prediction_uses_full_text_and_is_undetermined_without_letters(
    spark, identifier
):
    rng = Random(2)
    predictions_df = identifier.predict(
        documents(
            spark,
            [
                generate_text(rng, 3000) + generate_text(rng, 5000, "bb"),
                "1 + 2 €",
                None,
            ],
        )
    )
    mixed, *without_letters = in_order(predictions_df)
    assert mixed.lang_pred == "bb" and 0.55 < mixed.score < 0.8
    assert [row[1:] for row in without_letters] == [("und", 0.0)] * 2
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_identifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs_df = read_documents(spark, medium_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    mislabelled_df = docs_df.withColumn(
        "lang", F.when(is_held_out, "leak").otherwise(docs_df.lang)
    )
    mislabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    result_pdf = (
        queries.identify_languages(spark, tmp_path)
        .join(docs_df.select("doc_id", "lang"), "doc_id")
        .toPandas()
    )
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang == result_pdf.lang_pred)[result_pdf.held_out].mean() >= 0.98
    assert (
        "leak" not in set(result_pdf.lang_pred) and result_pdf.score.between(0, 1).all()
    )
