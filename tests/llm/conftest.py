"""Shared corpus directory fixtures."""

import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a corpus with edge-case rows in the documents, labels and benchmark tables."""
    labels = [(doc_id, doc_id % 2) for doc_id in range(24)] + [
        (22, 1),
        (None, 1),
        (4, None),
        (5, 7),
        (999, 1),
    ]
    items = [
        (1, None),
        (2, ""),
        (None, "an item that has no id at all"),
        *[(3, "two spaces and a tab")] * 2,
    ]
    return corpora.write_corpus(
        tmp_path_factory.mktemp("odd"), corpora.make_edge_case_rows(), labels, items
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a corpus whose three tables are empty."""
    return corpora.write_corpus(tmp_path_factory.mktemp("empty"), [], [], [])
