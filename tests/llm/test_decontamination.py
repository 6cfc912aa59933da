"""Test SimHash fingerprints and Hamming search against brute force, and detection of injected benchmark items."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from loadweave.limits import CONF_PREFIX
from loadweave.llm import queries
from loadweave.llm.decontamination import contamination, drop_contaminated, find_leaks
from loadweave.llm.item_search import (
    ItemIndex,
    DecontaminationConfig,
    window_size_and_stride,
)
from loadweave.llm.simhash import HammingIndex, SimHashPrefixSums
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import documents, in_order, get_physical_plan, table, words


@pytest.fixture(scope="module")
def unbroadcast(spark):
    session = spark.newSession()
    session.conf.set(CONF_PREFIX + "broadcastBytes", 0)
    return session


def similarity(left_words, right_words):
    left_weights, right_weights = (
        {
            trigram: sum(min(max(len(word) - 2, 1), 4) for word in trigram)
            for trigram in zip(tokens, tokens[1:], tokens[2:])
        }
        for tokens in (left_words, right_words)
    )
    return sum(
        left_weights[trigram] for trigram in left_weights.keys() & right_weights
    ) / sum((left_weights | right_weights).values())


def make_benchmark_df(spark, items):
    return table(spark, enumerate(map(" ".join, items)), "item_id bigint, text string")


def test_window_fingerprints_match_direct_sums_despite_prefix_sum_overflow():
    rng = np.random.default_rng(0)
    hashes = rng.integers(2**64, size=3, dtype=np.uint64)[rng.integers(3, size=30_000)]
    weights = rng.integers(1, 5, len(hashes))
    starts = np.arange(0, 29_000, 97)
    signs = (
        2
        * (hashes[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).astype(int)
        - 1
    )
    window_sums = (
        weights[start : start + 40] @ signs[start : start + 40] for start in starts
    )
    expected = [
        sum(1 << bit for bit in range(64) if bit_sums[bit] > 0)
        for bit_sums in window_sums
    ]
    assert (
        SimHashPrefixSums(hashes, weights, 40).fingerprints(starts, 40).tolist()
        == expected
    )


@pytest.mark.parametrize("most_entries", [0, 2**22])
@pytest.mark.parametrize("radius", [0, 3, 6, 9, 12])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(
    radius, most_entries
):
    rng = np.random.default_rng(radius)
    indexed = np.tile(rng.integers(2**64, size=200, dtype=np.uint64), 2)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: radius + n % 2])
        for n in range(4000)
    ]
    probes = rng.choice(indexed, len(flip_masks)) ^ np.array(flip_masks, np.uint64)
    expected = set(
        zip(*np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius))
    )
    assert (
        set(HammingIndex(indexed, radius, most_entries).search(probes)) == expected
        and len(expected) >= 4000
    )


def test_window_covers_most_of_item_and_fits_at_any_offset():
    for n_words in range(1, 3000):
        size, stride = window_size_and_stride(n_words)
        assert 0.65 * n_words <= size <= n_words - stride + 1


def test_finds_verbatim_items_at_any_offset_with_and_without_broadcast(
    spark, unbroadcast
):
    rng = Random(0)
    items = [words(rng, n_words) for n_words in [*range(5, 70), 500, 9000]]
    offsets = [rng.choice([0, 1, 2, 7, 8190, 20_000]) for _ in items]
    texts = [
        " ".join(
            [
                *words(rng, offset),
                f"«{', '.join(item).upper()}»",
                *words(rng, rng.choice([0, 30])),
            ]
        )
        for item, offset in zip(items, offsets)
    ]
    texts += [" ".join(words(rng, 2000)) for _ in range(20)]
    for session in (spark, unbroadcast):
        leaks_df = find_leaks(
            documents(session, texts), make_benchmark_df(session, items)
        )
        result_df = leaks_df.select(
            "doc_key.doc_id", "item_id", "first_word", "similarity"
        )
        assert in_order(result_df) == [
            (i, i, offset, 1.0) for i, offset in enumerate(offsets)
        ]


def test_edited_items_get_exact_similarity_and_shuffled_items_are_not_flagged(spark):
    rng = Random(1)
    items = [words(rng, 50) for _ in range(60)]
    edited = [[*item[:20], "changed", *item[21:]] for item in items]
    shuffled = [rng.sample(item, len(item)) for item in items]
    docs_df = documents(
        spark,
        (
            " ".join(words(rng, 33) + variant + words(rng, 9))
            for variant in edited + shuffled
        ),
    )
    flagged = [
        row
        for row in in_order(contamination(docs_df, make_benchmark_df(spark, items)))
        if row.contaminated
    ]
    assert len(flagged) >= 57 and all(row.doc_id == row.item_id for row in flagged)
    assert all(
        row.similarity == similarity(items[row.doc_id], edited[row.doc_id])
        for row in flagged
    )


def test_recall_is_at_least_90_percent_in_each_similarity_bucket_above_threshold():
    rng = Random(4)
    items = [words(rng, rng.randint(15, 60)) for _ in range(200)]
    texts = []
    for item in items * 15:
        replacements = dict(
            zip(rng.sample(range(len(item)), rng.randint(1, 6)), words(rng, 6, "bb"))
        )
        edited = [
            replacements.get(position, word) for position, word in enumerate(item)
        ]
        texts.append(
            words(rng, rng.randrange(12)) + edited + words(rng, rng.randrange(12))
        )
    max_similarity = np.array(
        [
            max(
                similarity(item, text[start : start + len(item)])
                for start in range(len(text) - len(item) + 1)
            )
            for item, text in zip(items * 15, texts)
        ]
    )
    index = ItemIndex(
        pa.table({"item_id": range(200), "text": list(map(" ".join, items))}),
        DecontaminationConfig(),
    )
    has_match = (
        index.matches(pa.array(map(" ".join, texts))).value_lengths().to_numpy() > 0
    )
    assert not has_match[max_similarity < 0.5].any()
    assert (
        min(
            has_match[(max_similarity >= low) & (max_similarity < low + 0.1)].mean()
            for low in (0.5, 0.6, 0.7, 0.8, 0.9)
        )
        >= 0.9
    )


@pytest.mark.parametrize("n_words", [1, 2, 3, 4])
def test_finds_very_short_items_and_reports_their_length(spark, n_words):
    item = ["who", "wrote", "it", "first"][:n_words]
    filler = words(Random(5), 40)
    docs_df = documents(
        spark, map(" ".join, [item, filler + item + filler, filler + item[1:] + filler])
    )
    actual = in_order(contamination(docs_df, make_benchmark_df(spark, [item])))
    assert [(row.first_word, row.longest_item_words) for row in actual] == [
        (0, n_words),
        (40, n_words),
        (None, 0),
    ]


def test_matches_do_not_span_documents_and_ties_resolve_to_first_match(spark):
    item = words(Random(2), 30)
    docs_df = documents(spark, map(" ".join, [item[:15], item[15:], item * 3]))
    actual = in_order(
        contamination(docs_df, make_benchmark_df(spark, [item, item, item[13:17]]))
    )
    assert [row[1:5] for row in actual] == [(False, 0, None, None)] * 2 + [
        (True, 3, 0, 0)
    ]


@pytest.mark.parametrize("operator", [contamination, drop_contaminated])
def test_broadcast_plan_is_single_pass_without_shuffle_and_matches_join_plan(
    spark, unbroadcast, operator
):
    rng = Random(3)
    items = [words(rng, 30) for _ in range(12)]
    texts = [*map(" ".join, [*items, sum(items, []), words(rng, 90)]), None, ""]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    broadcast_df, joined_df = (
        operator(
            table(session, rows).withColumnRenamed("lang", "matches"),
            make_benchmark_df(session, [*items, []]),
        )
        for session in (spark, unbroadcast)
    )
    assert (
        "Exchange" not in get_physical_plan(broadcast_df)
        and get_physical_plan(broadcast_df).count("ArrowEvalPython") == 1
    )
    assert in_order(broadcast_df) == in_order(joined_df)


def test_flagged_documents_match_sql_substring_search(spark, medium_dir):
    expected_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(lower(d.text), lower(b.text))"
    flagged_df = (
        queries.flag_benchmark_leaks(spark, medium_dir)
        .filter("contaminated")
        .select("doc_id")
    )
    assert_same_rows(flagged_df, run_sql(expected_sql, medium_dir))
