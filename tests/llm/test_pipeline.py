"""Tests for the corpus pipeline stages, using synthetic cases and edge-case rows."""

from random import Random

import pytest

import corpus_pipeline
from loadweave.llm import piece_codec, quality
from loadweave.llm.corpus import read_corpus_table
from loadweave.llm.queries import PIECE_MODEL
from loadweave.operators.staging import staged
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    documents,
    in_order,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    words,
    write_corpus,
)

# Number of edge-case rows each filter stage drops: short texts, duplicates and a benchmark item.
N_DROPPED = {
    "quality_rules": 10,
    "line_dedup": 0,
    "near_dedup": 2,
    "decontamination": 1,
}


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    rng = Random(0)
    clean = [generate_text(rng, 200) for _ in range(100)]
    benchmark_item = " ".join(words(rng, 25))
    with_footer = [f"{text}\nFollow us for more." for text in clean[:12]]
    low_quality = [
        "too short",
        "again and " * 100,
        generate_text(rng, 200).replace(" ", "### "),
    ]
    duplicates = [clean[3], clean[20], clean[21] + " One more thing."]
    texts = [
        *with_footer,
        *clean[12:],
        *low_quality,
        *duplicates,
        f"{generate_text(rng, 150)} {benchmark_item}",
    ]
    rows = [(doc_id, text, "aa", "web", len(text)) for doc_id, text in enumerate(texts)]
    encoded_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, rows, [], [(1, benchmark_item)])
    )
    assert in_order(piece_codec.decode(encoded_df, PIECE_MODEL)) == list(
        enumerate(clean)
    )


def test_dedup_keeps_one_intact_document_per_group_and_removes_footer(spark):
    rng = Random(2)

    def make_near_duplicate(text):
        tokens = text.split(" ")
        for index in rng.sample(range(len(tokens)), 2):
            tokens[index] += f" {words(rng, 1)[0]}"
        return " ".join(tokens)

    def make_paragraphs():
        return "\n".join(" ".join(words(rng, 90)) for _ in range(3))

    originals = [
        make_text()
        for make_text in (lambda: generate_text(rng, 240), make_paragraphs)
        for _ in range(6)
    ]
    group_specs = [
        (size, copy_fn)
        for size in (9, 10, 1000)
        for copy_fn in (str, make_near_duplicate)
    ] * 2
    duplicates = [
        copy_fn(text)
        for text, (size, copy_fn) in zip(originals, group_specs)
        for _ in range(size - 1)
    ]
    docs_df = documents(
        spark, (f"{text}\nFollow us for more." for text in originals + duplicates)
    )
    for stage in (corpus_pipeline.dedup_lines, corpus_pipeline.dedup_documents):
        docs_df = staged(stage(spark, docs_df, ""))
    assert [row.text for row in in_order(docs_df)] == originals


def test_run_handles_edge_cases_and_resumes_after_last_persisted_stage(
    spark, odd_corpus, tmp_path, monkeypatch
):
    def failing_stage(*_):
        raise InterruptedError

    *filter_stages, (last_name, encode) = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*filter_stages, (last_name, failing_stage)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, odd_corpus, tmp_path)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, failing_stage) for name, _ in filter_stages), (last_name, encode)],
    )
    rows = in_order(corpus_pipeline.run(spark, odd_corpus, tmp_path))
    assert [row.doc_id for row in rows] == [
        None,
        None,
        -(2**63),
        20,
        21,
        22,
        23,
        23,
        2**63 - 1,
    ]
    assert all(row.round_trip for row in rows)


def test_encode_keeps_all_edge_case_rows_and_run_handles_empty_corpus(
    spark, odd_corpus, empty_corpus
):
    encoded_df = corpus_pipeline.encode(
        spark, read_corpus_table(spark, odd_corpus, "documents"), odd_corpus
    )
    assert len(encoded_df.collect()) == len(make_edge_case_rows())
    empty_df = corpus_pipeline.run(spark, empty_corpus)
    assert (empty_df.collect(), empty_df.dtypes) == ([], encoded_df.dtypes)


def test_quality_stage_matches_quality_rules_without_shuffling_text(spark, tmp_path):
    rng = Random(1)
    clean = [generate_text(rng, n_words) for n_words in range(150, 250)]
    texts = [*clean, generate_text(rng, 200).replace(" ", "### "), "too short", None]
    rows = [(doc_id, text, "aa", "web", 0) for doc_id, text in enumerate(texts)]
    corpus_dir = write_corpus(tmp_path, rows + rows[:1] * 50, [], [])
    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    filtered_df = corpus_pipeline.filter_quality(spark, docs_df, corpus_dir)
    assert "hashpartitioning" not in get_physical_plan(filtered_df)
    kept_ids = sorted(
        row.doc_id for row in quality.assess_quality(docs_df).filter("kept").collect()
    )
    assert (
        sorted(row.doc_id for row in filtered_df.collect())
        == kept_ids
        == [0] * 50 + list(range(100))
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_stage_preserves_all_columns_of_edge_case_rows(
    spark, odd_corpus, empty_corpus, name, stage
):
    docs_df = read_corpus_table(spark, odd_corpus, "documents")
    result_df = stage(spark, docs_df, odd_corpus)
    rows = result_df.collect()
    assert (
        result_df.dtypes == docs_df.dtypes
        and result_df.columns[5:] == COLLIDING_COLUMNS
    )
    assert (
        set(rows) <= set(make_edge_case_rows())
        and len(rows) == len(make_edge_case_rows()) - N_DROPPED[name]
    )
    assert (
        stage(
            spark, read_corpus_table(spark, empty_corpus, "documents"), empty_corpus
        ).collect()
        == []
    )
