"""Tests for whitening against direct matrix products and SVD. Edge-case vectors are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quaylog.llm import queries
from quaylog.llm.whitening import bit_planes, cross_products, whiten_vectors
from tests.llm.support import (
    assert_passed_through,
    run_corpus_sql,
    make_embeddings,
    with_clashing_columns,
    write_corpus_table,
)
from tests.support import assert_same_rows, collect_as_dicts, rows


@settings(deadline=None)
@given(st.integers(1, 200), st.integers(0, 42), st.integers(-(1 << 42), 1 << 42))
def test_popcount_cross_products_are_exact(n_rows, n_bits, offset):
    points = offset + np.random.default_rng(n_rows).integers(
        0, 1 << n_bits, (n_rows, 3)
    )
    exact = points.astype(object)
    assert cross_products(points).tolist() == (exact.T @ exact).tolist()


def test_bit_planes_pack_64_rows_per_word():
    planes = bit_planes(np.tile([5, 2], (130, 1)))
    assert planes.shape == (3, 2, 3)
    assert np.bitwise_count(planes).sum(axis=2).tolist() == [
        [130, 0],
        [0, 130],
        [130, 0],
    ]


def test_fit_is_invariant_to_duplicates_partitioning_and_offset(spark):
    matrix = np.random.default_rng(0).normal(size=(150, 5))
    baseline = whiten_vectors(make_embeddings(spark, matrix), 3).model
    duplicated_df = make_embeddings(spark, [*matrix, *[matrix[0]] * 500]).repartition(7)
    shifted = whiten_vectors(duplicated_df, 3, offset=10**12).model
    assert baseline.n == shifted.n == 150 and baseline.axes.shape == (5, 3)
    assert np.array_equal(baseline.axes, shifted.axes)
    assert np.array_equal(baseline.variances, shifted.variances)


@pytest.mark.parametrize(
    "vectors, expected",
    [
        ([[1, 2, 3], [1, 2, 3]], [[], []]),
        ([[1, 2, 3], [], [0]], [[1.0], [-1.0], [-1.0]]),
        ([[3e38, 0], [-3e38, 0]], [[1.0], [-1.0]]),
    ],
)
def test_drops_zero_variance_components(spark, vectors, expected):
    input_df = with_clashing_columns(
        make_embeddings(spark, vectors), "point", "whitened"
    )
    actual = whiten_vectors(input_df)
    assert_passed_through(collect_as_dicts(actual.rows), "point", "whitened")
    assert_same_rows(actual.rows.select("vec_id", "whitened"), enumerate(expected))
    assert actual.identity_error() < 1e-12


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    folder = write_corpus_table(
        make_embeddings(spark, [[1e9], [-1e9]]), tmp_path, "embeddings"
    )
    actual = queries.whitened_embeddings(spark, folder).select("deviation", "whitened")
    assert_same_rows(actual, [(None, 1.0), (None, -1.0)])


def test_returns_no_rows_without_valid_vectors(spark, tmp_path):
    folder = write_corpus_table(make_embeddings(spark, [None]), tmp_path, "embeddings")
    actual = queries.whitened_embeddings(spark, folder)
    assert rows(actual) == []
    assert [dtype for _, dtype in actual.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 2,
        *["double"] * 3,
    ]
