"""Test hard-negative mining against a brute-force search of every score window in pure Python."""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadweave.llm import queries, queries_sql
from loadweave.llm.hard_negatives import MiningConfig, _ScoreBatch, mine_hard_negatives
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import embeddings


def brute_force_hard_negatives(rows, anchor_modulus, config=MiningConfig()):
    quantized = [
        (vec_id, [math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    triplets = []
    for anchor_id, anchor, anchor_label in (
        row for row in quantized if row[0] % anchor_modulus == 0
    ):
        candidates = [
            row
            for row in quantized
            if row[0] != anchor_id and len(row[1]) == len(anchor)
        ]
        ranked = sorted(
            (-math.sumprod(anchor, vector), vec_id, label == anchor_label)
            for vec_id, vector, label in candidates
        )
        positives = [
            (-sort_key, vec_id) for sort_key, vec_id, same_label in ranked if same_label
        ]
        negatives = [
            (-sort_key, vec_id)
            for sort_key, vec_id, same_label in ranked
            if not same_label
        ]
        for score, positive_id in positives[: config.n_positives]:
            low, high = config.min_percent * score, config.max_percent * score
            in_window = [row for row in negatives if low <= 100 * row[0] <= high]
            for rank, (negative_score, negative_id) in enumerate(
                in_window[: config.n_negatives], 1
            ):
                triplets.append(
                    (anchor_id, positive_id, rank, negative_id, score, negative_score)
                )
    return sorted(triplets)


def collect_hard_negatives(spark, rows, anchor_modulus, config=MiningConfig()):
    result_df = mine_hard_negatives(
        embeddings(spark, rows, "double"), F.col("vec_id") % anchor_modulus == 0, config
    )
    return sorted(map(tuple, result_df.collect()))


@pytest.mark.parametrize(
    ("session", "rules"),
    [("spark", MiningConfig()), ("cramped", MiningConfig(7, 4, 80, 100, scale=3))],
    ids=["fine", "tied"],
)
def test_top_negatives_per_window_match_brute_force(request, session, rules):
    rng = np.random.default_rng(0)
    labels = np.maximum(rng.integers(-20, 40, 500), 0).tolist()
    rows = list(
        zip(
            (rng.permutation(500) - 100).tolist(),
            rng.normal(0, 0.5, (500, 6)).tolist(),
            labels,
        )
    )
    expected = brute_force_hard_negatives(rows, 3, rules)
    assert len(expected) > 1000
    assert (
        collect_hard_negatives(request.getfixturevalue(session), rows, 3, rules)
        == expected
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(-6, 6), st.booleans()), min_size=1, max_size=40),
    st.lists(st.integers(-7, 7), min_size=2, max_size=6),
    st.integers(1, 4),
)
def test_score_batch_keeps_top_k_per_slot_and_lower_bound_never_prunes_top_k(
    cells, bounds, k
):
    scores, mask = (np.array([column]) for column in zip(*cells))
    batch, bounds = (
        _ScoreBatch(pa.table({"vec_id": [0]}), np.arange(len(cells)), scores, mask),
        sorted(bounds)[::-1],
    )
    ranked = sorted(
        (-score, row) for row, (score, is_eligible) in enumerate(cells) if is_eligible
    )
    slots = (
        [row for sort_key, row in ranked if low < -sort_key <= high]
        for high, low in pairwise(bounds)
    )
    expected = [(slot, row) for slot, rows in enumerate(slots) for row in rows[:k]]
    actual = batch.best(mask, np.array([bounds]), k).to_pydict()
    assert sorted(zip(actual["slot"], actual["vec_id"])) == sorted(expected)
    assert all(-sort_key > batch.floors(mask, k)[0] for sort_key, _ in ranked[:k])


def test_bounds_are_inclusive_and_non_positive_scores_are_handled(spark):
    scores = {
        0: (1, 0),
        1: (100, 0),
        2: (0, 0),
        3: (-100, 0),
        4: (96, 1),
        5: (95, 1),
        6: (50, 2),
        7: (49, 1),
    }
    scores |= {8: (0, 1), 9: (-60, 1)}
    rows = [(vec_id, [score / 256], label) for vec_id, (score, label) in scores.items()]
    assert collect_hard_negatives(spark, rows, 50) == [
        (0, 1, 1, 5, 100, 95),
        (0, 1, 2, 6, 100, 50),
        (0, 2, 1, 8, 0, 0),
    ]


def test_handles_edge_case_rows(spark):
    # These scores exceed 2^53, so their differences would be lost in double precision.
    large_rows = [
        (20 + n, [value * 2.0**22, (n + 1) / 256, 0.0], n // 2)
        for n, value in enumerate([1, 1, 0.75, 0.75, 0.75])
    ]
    high_dim_rows = [
        (30 + n, [value] * 5000, n // 2) for n, value in enumerate([1.0, 1.0, 0.7])
    ]
    valid_rows = [
        (0, [1.0, 0.0], 0),
        (1, [1.0, 0.5], 0),
        (2, [0.9, 0.0], 1),
        (40, [], 0),
        (41, [], 0),
        (42, [], 1),
    ]
    valid_rows += [(50, [0.8, 0.0], 9), *large_rows, *high_dim_rows]
    ignored_rows = [
        (None, [0.9, 0.0], 1),
        (3, [0.9, 0.0], None),
        (4, None, 1),
        (5, [0.9, None], 1),
        (6, [0.9, math.nan], 1),
    ]
    ignored_rows += [
        (10, [math.inf, 0.0], 0),
        (7, [0.9, 1e30], 1),
        *valid_rows[:3],
        (2, [0.7, 0.0], 2),
    ]
    assert collect_hard_negatives(
        spark, valid_rows + ignored_rows, 10
    ) == brute_force_hard_negatives(valid_rows, 10)
    assert {row[0] for row in brute_force_hard_negatives(valid_rows, 10)} == {
        0,
        20,
        30,
        40,
    }


def test_handles_empty_table_and_rejects_invalid_config(spark):
    assert collect_hard_negatives(spark, [], 1) == []
    with pytest.raises(ValueError, match="percentages"):
        MiningConfig(min_percent=96)


def test_query_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        queries.mine_negatives(spark, medium_dir),
        run_sql(queries_sql.MINE_NEGATIVES, medium_dir),
    )
