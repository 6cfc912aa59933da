"""Test every corpus query on edge-case rows and empty tables, and against reference SQL where available."""

from collections import Counter

import pytest

from loadweave import cli
from loadweave.llm import queries, queries_sql
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import in_order, make_edge_case_rows

EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"

# Expected column values per query for a document with no text.
EXPECTED_FOR_EMPTY_TEXT = {
    queries.identify_languages: {"lang_pred": "und", "score": 0.0},
    queries.flag_benchmark_leaks: {
        "contaminated": False,
        "n_items": 0,
        "item_id": None,
        "similarity": 0.0,
    },
    queries.apply_quality_rules: {
        "n_words": 0,
        "n_dup_lines": 0,
        "base_failed": True,
        "kept": False,
    },
    queries.group_near_duplicates: {"n_shingles": 0, "kept": True},
    queries.scan_secrets: {"n_assign": 0, "base_sha256": EMPTY_SHA256, "spans": ""},
    queries.score_toxicity: {"score": pytest.approx(0.5, abs=0.5)},
    queries.dedup_lines: {"n_lines": 1, "n_dropped": 0, "kept_sha256": EMPTY_SHA256},
    queries.count_tokens: {"n_bytes": 0, "n_tokens": 0, "over_limit": False},
    queries.encode_pieces: {"piece_ids": [], "n_pieces": 0, "round_trip": True},
}


@pytest.mark.parametrize(
    "query", EXPECTED_FOR_EMPTY_TEXT, ids=lambda query: query.__name__
)
def test_query_handles_edge_case_rows_and_empty_tables(
    spark, odd_corpus, empty_corpus, query
):
    result_df = query(spark, odd_corpus)
    rows = in_order(result_df)
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    for row in (row for row in rows if row.doc_id in (0, 1)):
        assert {
            name: row[name] for name in EXPECTED_FOR_EMPTY_TEXT[query]
        } == EXPECTED_FOR_EMPTY_TEXT[query]
    first, *duplicates = (row for row in rows if row.doc_id == 22)
    assert duplicates == [first] * 2

    empty_df = query(spark, empty_corpus)
    assert (empty_df.collect(), empty_df.dtypes) == ([], result_df.dtypes)


@pytest.mark.parametrize("query", [queries.dedup_lines, queries.group_near_duplicates])
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_same_rows(
        query(spark, medium_dir),
        run_sql(getattr(queries_sql, query.__name__.upper()), medium_dir),
    )


def test_query_runs_from_cli(spark, small_dir, capsys):
    cli.main(["count_tokens", small_dir, "--limit", "0"], [queries])
    assert "true" in capsys.readouterr().out
