"""Tests for byte-balanced batching, word splitting and hashing, and shared document helpers."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadweave.llm.batches import balanced_slices, apply_in_batches
from loadweave.llm.corpus import balanced_sample, sanitized_text
from loadweave.llm.words import Words
from tests.llm.corpora import ascii_lower, split_ascii_words


@settings(max_examples=50, deadline=None, database=None)
@given(st.lists(st.integers(0, 300)), st.integers(1, 200))
def test_slices_cover_all_items_and_respect_byte_budget(sizes, budget):
    batches = [
        sizes[batch_slice]
        for batch_slice in balanced_slices(np.array(sizes, int), budget)
    ]
    assert sum(batches, []) == sizes
    assert all(batch and sum(batch[:-1]) < budget for batch in batches)


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(
        st.text("aaaaaAbÉé\x00 \t\n\x1c\x85\U0001f600", max_size=60),
        min_size=1,
        max_size=6,
    )
)
def test_split_matches_reference_without_hash_collisions(texts):
    actual = Words.split(pa.array(["left out", *texts])[1:])
    expected = [split_ascii_words(ascii_lower(text)) for text in texts]
    all_words = sum(expected, [])
    assert (actual.strings().to_pylist(), actual.counts.tolist()) == (
        all_words,
        [len(tokens) for tokens in expected],
    )
    assert (
        len(set(zip(all_words, actual.hashes())))
        == len(set(all_words))
        == len(set(actual.hashes()))
    )


def test_split_loosely_ignores_case_and_punctuation_in_any_script():
    actual = Words.split_loosely(pa.array(["«ÉTÉ»—l’eau, x_1 漢字"]))
    assert actual.strings().to_pylist() == ["été", "l", "eau", "x", "1", "漢", "字"]


def test_invalid_utf8_is_passed_to_arrow_as_replacement_characters(spark):
    invalid_df = spark.range(3).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    result_df = invalid_df.select(
        apply_in_batches(
            sanitized_text(),
            lambda texts: pc.utf8_upper(texts),
            "string",
            batch_bytes=1,
        )
    )
    assert result_df.collect() == [("A�B",)] * 3


def test_balanced_sample_keeps_all_minority_class_rows(spark):
    df = spark.range(20_000).select(
        F.col("id").alias("doc_id"), (F.col("id") < 50).alias("label")
    )
    counts_df = balanced_sample(df, 1000, seed=0).groupBy("label", "weight").count()
    majority, minority = sorted(counts_df.collect())
    assert (minority, majority.weight) == ((True, 1.0, 50), 19_950 / 500)
    assert 400 < majority["count"] < 600
