"""Tests for column expressions and executor-side matrix helpers."""

import math
import sys
from datetime import datetime
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadweave.functions import arrays, documents, numbers, scores, text, times
from loadweave.functions.matrices import SparseMatrix, to_lists, to_matrix


def evaluate(spark, expression, values, data_type):
    """Apply a column expression to each value and collect the results."""
    array_col = F.array(*map(F.lit, values)).cast(f"array<{data_type}>")
    return [
        row[0]
        for row in spark.range(1)
        .select(F.explode(array_col))
        .select(expression(F.col("col")))
        .collect()
    ]


def test_number_parsing_accepts_only_decimal_comma_format(spark):
    values = ["1,5", "-0,25", "007", "1.5", "1,", ",5", "1e3", "NaN", "", "4\n", None]
    assert (
        evaluate(spark, text.decimal_comma_number, values, "string")
        == [1.5, -0.25, 7.0] + [None] * 8
    )


def test_clean_field_strips_whitespace_and_one_pair_of_quotes(spark):
    fields = [' "a"\r', '""a""', '" a "', '"', '"a']
    assert evaluate(spark, text.clean_field, fields, "string") == [
        "a",
        '"a"',
        " a ",
        '"',
        '"a',
    ]


def test_timestamp_in_dst_gap_keeps_its_hour(spark):
    def truncate_to_hour(column):
        return times.epoch_hour_to_timestamp(
            times.epoch_hour(times.parse_timestamp_strict(column))
        )

    values = [
        "2023-03-26 01:30:00",
        "1969-12-31 23:59:59",
        "2023-02-29 00:00:00",
        "2023-03-26 01:30:60",
    ]
    expected = [datetime(2023, 3, 26, 1), datetime(1969, 12, 31, 23), None, None]
    assert evaluate(spark, truncate_to_hour, values, "string") == expected


def test_is_complete_object_accepts_only_a_single_json_object(spark):
    # The invalid documents are synthetic.
    valid_docs = ['{"a": NaN}', ' \n{"end": false} ', "{}"]
    invalid_docs = [
        '{"a": 1',
        "{}{}",
        "{}, {}",
        '{}, "b": 1',
        '{"a": {"b": tru}}',
        "[{}]",
        "null",
        '{"a": 1,}',
        "",
        None,
    ]
    actual = evaluate(
        spark, documents.is_complete_object, valid_docs + invalid_docs, "string"
    )
    assert actual == [True] * len(valid_docs) + [False] * len(invalid_docs)


def test_array_quantile_interpolates_and_is_exact_for_ties(spark):
    values = [[9.0, 1.0, 4.0, 2.0], [0.1] * 4]
    actual = evaluate(
        spark,
        lambda array: arrays.array_quantile(array, 4, 0.95),
        values,
        "array<double>",
    )
    assert actual == [pytest.approx(8.25), 0.1]


@pytest.mark.parametrize("fraction", [0.1, 0.3, 0.5, 0.7, 0.95])
def test_array_quantile_includes_implicit_zeros(spark, fraction):
    values = [[9.0, -1.0, 4.0, -2.0], [3.0], [-3.0], []]
    actual = evaluate(
        spark,
        lambda array: arrays.array_quantile(array, 7, fraction),
        values,
        "array<double>",
    )
    assert actual == pytest.approx(
        [
            np.quantile(nonzero + [0.0] * (7 - len(nonzero)), fraction)
            for nonzero in values
        ]
    )


def test_reproducible_sum_ignores_row_order(spark):
    rng = Random(0)
    values = [rng.uniform(-1, 1) * 10 ** rng.randint(-3, 6) for _ in range(2000)]
    df = spark.createDataFrame([(value,) for value in values], "value double")
    sum_expr = numbers.reproducible_sum(F.col("value"))
    sums = {
        df.repartition(n).sortWithinPartitions(F.rand(n)).agg(sum_expr).first()[0]
        for n in (1, 3, 7)
    }
    assert list(sums) == [pytest.approx(math.fsum(values), rel=1e-15)]


def test_probabilities_and_loss_stay_finite_for_extreme_logits(spark):
    logits_df = spark.range(1).select(
        F.lit(1e308).alias("logit_normal"), F.lit(-1e308).alias("logit_congestion")
    )
    loss = scores.unscaled_loss(scores.scaled_cross_entropy(F.lit(1)))
    assert tuple(
        logits_df.select(*scores.softmax_columns().values(), loss).first()
    ) == (0, 1.0, 0.0, sys.float_info.max)


@settings(max_examples=40, deadline=None, database=None)
@given(st.integers(1, 90), st.integers(1, 90), st.floats(0, 0.15), st.integers(0, 1000))
def test_sparse_product_equals_dense_product(n_rows, n_columns, density, seed):
    rng = np.random.default_rng(seed)
    dense = rng.normal(size=(n_rows, n_columns)) * (
        rng.random((n_rows, n_columns)) < density
    )
    other = rng.normal(size=(n_columns, 3, 2))
    sparse = SparseMatrix.of(*dense.nonzero(), dense[dense != 0], dense.shape)
    np.testing.assert_allclose(
        sparse @ other, np.tensordot(dense, other, 1), atol=1e-12
    )


def test_matrix_round_trips_through_sliced_arrow_list():
    matrix = np.arange(12.0).reshape(4, 3)
    np.testing.assert_array_equal(to_matrix(to_lists(matrix)[1:3]), matrix[1:3])
