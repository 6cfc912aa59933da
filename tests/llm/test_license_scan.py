"""Test template matching against dense TF-IDF vectors, and license inheritance against a parent directory lookup."""

from itertools import pairwise
from pathlib import PurePosixPath
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadweave.llm import queries
from loadweave.llm.corpus import read_documents
from loadweave.llm.license_notices import TemplateMatcher, tokenize_notice
from loadweave.llm.license_scan import UNKNOWN, scan_licenses
from loadweave.llm.license_templates import ALL_RIGHTS_RESERVED, standard_templates
from tests.awkward_tables import write_table
from tests.llm.corpora import in_order, make_edge_case_rows, generate_text, table

GPL_HEADER = """/* Copyright (C) 2020 A. Nobody. All rights reserved.
 *
 * Widget is free software; you can redistribute it and/or modify
 * it under the terms of the GNU {0}General Public License as published by
 * the Free Software Foundation; either version {1} of the License, or
 * (at your option) any later version. See the GNU {0}General Public License for more details. */"""

MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


@pytest.fixture(scope="module")
def matcher():
    return TemplateMatcher(standard_templates(), 0.7)


def run_license_scan(session, files):
    rows = [(doc_id, *file) for doc_id, file in enumerate(files)]
    return in_order(
        scan_licenses(
            table(
                session,
                rows,
                "doc_id bigint, repository string, path string, text string",
            )
        )
    )


@pytest.mark.parametrize(
    ("notice", "expected"),
    [
        (GPL_HEADER.format("", "2"), ["GPL-2.0", ALL_RIGHTS_RESERVED]),
        (GPL_HEADER.format("", "3"), ["GPL-3.0", ALL_RIGHTS_RESERVED]),
        (GPL_HEADER.format("Lesser ", "2.1"), ["LGPL-2.1", ALL_RIGHTS_RESERVED]),
        ("# SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"]),
        ("// SPDX-License-Identifier: GPL-2.0-only", ["GPL-2.0"]),
        ("// SPDX-License-Identifier: GPL-3.0-or-later", ["GPL-3.0"]),
        ("/* SPDX-License-Identifier: LGPL-2.1-or-later */", ["LGPL-2.1"]),
        ("# SPDX-License-Identifier: AGPL-3.0-only", ["AGPL-3.0"]),
        ("# SPDX-License-Identifier: MIT OR Apache-2.0", ["MIT", "Apache-2.0"]),
        (
            "# SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR MIT",
            ["GPL-2.0", "MIT"],
        ),
        ("Copyright 2020 Acme Corp, licensed under the MIT License.", ["MIT"]),
        ("Do not remove this line: MIT licensed", ["MIT"]),
        ("This file is not licensed under the MIT License.", []),
        (
            "It isn't under the GPLv3 but under the Artistic License 2.0 now.",
            ["Artistic-2.0"],
        ),
        ("Licenced under GPLv3.", ["GPL-3.0"]),
        ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA-4.0"]),
        (f"All rights reserved.\n{MIT}", ["MIT", ALL_RIGHTS_RESERVED]),
        ("Copyright 2020 A. Nobody. All rights reserved.", [ALL_RIGHTS_RESERVED]),
        ("They lost their driving licence on the way to MIT.", []),
        ("License", []),
    ],
)
def test_detects_notices_anywhere_in_text(matcher, notice, expected):
    rng = Random(0)
    matches = matcher.notices(
        "\n".join([generate_text(rng, 5000), notice, generate_text(rng, 50)])
    )
    assert [match.license for match in matches] == expected


def test_every_template_matches_its_own_license(matcher):
    for license_id, text in standard_templates():
        (notice,) = matcher.notices(f"Licensed under {text}")
        assert (notice.license, notice.similarity) == (license_id, 1.0)


def test_bundled_notices_follow_primary_notice_with_offsets(matcher):
    bsd_text = max(
        (text for name, text in standard_templates() if name == "BSD-3-Clause"), key=len
    )
    bundled = "".join(f"package {i}: {(APACHE, MIT)[i % 2]}\n" for i in range(3000))
    text = f"{bsd_text.replace('copyright holder', 'Widget Developers')}.\n{bundled}"
    primary, *others = matcher.notices(text)
    assert (primary.license, primary.start) == (
        "BSD-3-Clause",
        0,
    ) and primary.similarity < 1
    assert [text[notice.start : notice.end] for notice in others] == [
        "Apache License, Version 2.0",
        "MIT License",
    ]


def test_incremental_cosine_similarities_match_dense_vectors(matcher):
    names, template_tokens = zip(
        *((name, tokenize_notice(text)) for name, text in standard_templates())
    )
    tokens = tokenize_notice(GPL_HEADER.format("", "2").partition("Widget")[2] * 2)
    prefixes = [tokens[: n + 1] for n in range(len(tokens))]
    bags = [[*words, *pairwise(words)] for words in [*template_tokens, *prefixes]]
    counts = np.array(
        [[bag.count(term) for bag in bags] for term in set().union(*bags)]
    ).T
    doc_freq = sum(
        counts[: len(names)][np.array(names) == name].any(axis=0) for name in set(names)
    )
    vectors = (
        (counts > 0)
        * (1 + np.log(np.maximum(counts, 1)))
        * np.log1p(len(set(names)) / np.maximum(doc_freq, 1))
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for vector, actual in zip(
        vectors[len(names) :], matcher.cosines(tokens), strict=True
    ):
        assert len(actual) >= 7
        np.testing.assert_allclose(
            list(actual.values()), vectors[list(actual)] @ vector
        )


def test_flags_copyleft_file_in_permissive_directory_as_conflict(spark, tmp_path):
    spdx_text = "// SPDX-License-Identifier: GPL-2.0-only"
    mixed_text = f"{MIT}\nParts: GPLv3"
    texts = {"LICENSE": MIT, "a.c": spdx_text, "b.c": mixed_text, "c.c": MIT}
    rows = [(doc_id, "r", *file) for doc_id, file in enumerate(texts.items())]
    data_dir = write_table(
        tmp_path,
        "documents",
        rows,
        "doc_id bigint, repository string, path string, text string",
    )
    actual = [
        (row.license, row.conflict)
        for row in in_order(queries.identify_licenses(spark, data_dir))
    ]
    assert actual == [("MIT", False), ("GPL-2.0", True), ("MIT", True), ("MIT", False)]


def test_files_inherit_from_nearest_licensed_directory_in_same_repository(cramped):
    rng = Random(1)

    def random_directory():
        return rng.choice("rs"), PurePosixPath(
            *rng.choices(["a", "ab", "b"], k=rng.randint(1, 5))
        )

    dir_licenses = {
        random_directory(): rng.choice(
            [(MIT, "MIT"), (APACHE, "Apache-2.0"), ("?", UNKNOWN)]
        )
        for _ in range(25)
    }
    source_files = [
        (repository, path / "x.py")
        for repository, path in (random_directory() for _ in range(300))
    ]
    files = [(repository, str(path), "pass") for repository, path in source_files]
    files += [
        (repository, str(path / "LICENSE.md"), text)
        for (repository, path), (text, _) in dir_licenses.items()
    ]
    expected = [
        next(
            (
                dir_licenses[r, parent][1]
                for parent in path.parents
                if (r, parent) in dir_licenses
            ),
            None,
        )
        for r, path in source_files
    ]
    assert [
        row.license for row in run_license_scan(cramped, files)[: len(source_files)]
    ] == expected and len(set(expected)) == 4


def test_headers_take_precedence_and_edge_case_paths_are_normalized_or_skipped(spark):
    files = [
        ("r", "LICENSE", MIT),
        ("r", "COPYING", MIT),
        ("r", "./src//a.py", APACHE),
        ("r", "/src\\license.py", ""),
    ]
    missing_location = [
        ("r", None, ""),
        ("r", "", ""),
        (None, "a.py", None),
        (None, "LICENSE", MIT),
    ]
    actual = [
        (row.license, row.origin, row.license_path, row.conflict)
        for row in run_license_scan(spark, files + missing_location)
    ]
    assert actual == [
        ("MIT", "license_file", "LICENSE", False),
        ("MIT", "license_file", "COPYING", False),
        ("Apache-2.0", "header", "./src//a.py", True),
        ("MIT", "inherited", "COPYING", False),
        *[(None, "none", None, False)] * 3,
        ("MIT", "license_file", "LICENSE", False),
    ]


def test_handles_edge_case_rows_and_empty_table(spark, odd_corpus):
    files_df = read_documents(spark, odd_corpus).withColumns(
        {"repository": F.col("source"), "path": F.col("lang")}
    )
    assert [
        (row.license, row.similarity) for row in scan_licenses(files_df).collect()
    ] == [(None, 0.0)] * len(make_edge_case_rows())
    assert run_license_scan(spark, []) == []
