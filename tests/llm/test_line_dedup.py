"""Test line deduplication against a pure-Python reference implementation."""

from collections import Counter
from random import Random

import pytest

from loadweave.llm.line_dedup import (
    LineDedupConfig,
    drop_common_lines,
    with_deduplicated_text,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    in_order,
    get_physical_plan,
    generate_text,
    table,
)


def reference_line_dedup(texts, min_documents, min_length):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_lines = [(text or "").split("\n") for text in texts]
    doc_freq = Counter(
        key
        for lines in doc_lines
        for key in set(map(normalize, lines))
        if len(key) >= min_length
    )
    filtered_lines = [
        [line for line in lines if doc_freq[normalize(line)] < min_documents]
        for lines in doc_lines
    ]
    return [
        ("\n".join(retained), len(lines), len(lines) - len(retained))
        for retained, lines in zip(filtered_lines, doc_lines)
    ]


@pytest.mark.parametrize(
    ("session", "min_documents", "min_length"), [("spark", 10, 1), ("cramped", 3, 2)]
)
def test_keeps_uncommon_lines_in_original_order(
    request, session, min_documents, min_length
):
    rng = Random(0)
    texts = [
        "".join(rng.choices("aAbÉéİ \t\r\v\xa0\n\n\n", k=rng.randrange(40)))
        for _ in range(500)
    ]
    texts += [*EDGE_CASE_TEXTS, "\n".join(f"a\n{i}" for i in range(50_000))]
    docs_df = documents(request.getfixturevalue(session), texts)
    deduped_df = with_deduplicated_text(
        docs_df, "kept", LineDedupConfig(min_documents, min_length)
    )
    assert [row.kept for row in in_order(deduped_df)] == reference_line_dedup(
        texts, min_documents, min_length
    )
    assert "Python" not in get_physical_plan(deduped_df)


def test_counts_distinct_documents_not_repeated_lines_or_duplicate_rows(spark):
    rows = [(doc_id, "nine\nnine\n Ten\r", None, None, 0) for doc_id in range(9)] * 2
    rows += [
        (9, "ten\n", None, None, 0),
        (10, None, None, None, None),
        (11, "", None, None, 7),
    ]
    actual = in_order(drop_common_lines(table(spark, rows)))
    assert [(row.text, row.n_chars) for row in actual] == [("nine\nnine", 9)] * 18 + [
        (None, None),
        ("", 7),
    ]


def test_text_with_many_lines_is_split_only_once(spark):
    long_text = "\n".join(map(str, range(200_000)))
    deduped_df = drop_common_lines(
        documents(spark, ["footer"] * 9 + [f"{long_text}\nfooter"])
    )
    assert get_physical_plan(deduped_df).count("split(") == 1
    assert [row.text for row in deduped_df.collect()] == [long_text]


def test_copies_count_once_drops_only_lines_in_ten_duplicate_groups(cramped):
    rng = Random(1)
    boilerplate = generate_text(rng, 120)
    bodies = [generate_text(rng, 100) for _ in range(19)]
    below_threshold = [f"{body}\nin nine groups" for body in bodies[:9]]
    texts = below_threshold * 12 + [f"{body}\n{boilerplate}" for body in bodies[9:]] * 3
    deduped_df = drop_common_lines(
        documents(cramped, texts), LineDedupConfig(copies_count_once=True)
    )
    assert [row.text for row in in_order(deduped_df)] == below_threshold * 12 + bodies[
        9:
    ] * 3
