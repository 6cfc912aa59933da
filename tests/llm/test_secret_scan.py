"""Test secret spans against Python regexes, and classification by owner count. All credentials are fake."""

import hashlib
import re
from random import Random

from pyspark.sql import functions as F

from loadweave.llm import queries
from loadweave.llm.secret_scan import find_secrets, secret_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    in_order,
    get_physical_plan,
    table,
    write_corpus,
)

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def reference_spans(text):
    matches = [
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]


def run_secret_scan(scan_fn, spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    docs_df = table(
        spark, rows_with_ids, "doc_id bigint, text string, repo string, who string"
    )
    return scan_fn(docs_df, F.col("repo"), F.col("who"))


def test_base_spans_are_leftmost_matches_with_code_point_offsets(spark, tmp_path):
    rng = Random(0)
    fragments = [
        "Token",
        "secret",
        "API_key",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "\U0001f600",
        "AKIA",
        "ABCDEF1",
        "0123abcd",
        "ſ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token: secret: abcdefghijklmn",
        "é " + "0123456789abcdef " * 5000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(400)]
    result_df = queries.scan_secrets(
        spark, write_corpus(tmp_path, list(enumerate(texts)), [], [])
    )
    for row, text in zip(in_order(result_df), texts, strict=True):
        spans = reference_spans(text)
        assert (row.spans, row.base_sha256) == (
            ",".join(spans),
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_PATTERNS
        )
    assert "Python" not in get_physical_plan(result_df)


def test_classifies_multi_owner_secret_as_example_and_single_owner_as_live(cramped):
    shared_key = "AKIA" + "QW34" * 4
    live_token = "token=" + "zX9" * 5
    placeholder = "password=your_password_here"
    rows = [(shared_key, "docs", f"owner{n}") for n in range(3)] + [
        (live_token, f"repo{n}", "one") for n in range(30)
    ] * 2
    secrets_df = run_secret_scan(
        find_secrets,
        cramped,
        [*rows, (live_token, None, None), (placeholder, "docs", "one")],
    )
    verdict_counts = (
        secrets_df.groupBy("kind", "verdict", "n_repositories", "n_owners")
        .count()
        .collect()
    )
    expected = [
        ("access", "example", 3, 3, 3),
        ("assign", "live", 30, 1, 61),
        ("assign", "placeholder", 1, 1, 1),
    ]
    assert sorted(verdict_counts) == expected


def test_additional_secret_kinds_are_reported_only_when_live(spark):
    secrets = {
        "prefixed": "ghp_" + "Zq7" * 12,
        "jwt": "eyJ" + ".".join(["Zq7" * 6] * 3),
        "bearer": "Bearer " + "Zq8" * 8,
        "url_password": "://admin:" + "Zq9" * 4 + "@",
        "private_key": "-----BEGIN TEST PRIVATE KEY-----\n" + "Zq7" * 20,
    }
    example_rows = [
        (" ".join(secrets.values()).replace("Z", "Y"), "docs", f"owner{n}")
        for n in range(3)
    ]
    results = in_order(
        run_secret_scan(
            secret_spans,
            spark,
            [(f"é {value}", "app", "one") for value in secrets.values()] + example_rows,
        )
    )
    expected = [[(kind, 2, 2 + len(value), "live")] for kind, value in secrets.items()]
    assert [row.spans for row in results] == expected + [[]] * 3
