"""Tests for product quantization against plain Lloyd's k-means. Edge-case vectors are synthetic."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quaylog.llm import queries, queries_sql, vector_codes
from quaylog.llm.vector_codes import compress_vectors, nearest_entries, reassign_codes
from tests.llm.support import (
    assert_passed_through,
    run_corpus_sql,
    make_embeddings,
    make_edge_case_embeddings,
    sample_dir,
    with_clashing_columns,
    write_corpus_table,
)
from tests.support import assert_same_rows, column_types, collect_as_dicts, rows


def nearest(subvector: list[int], codebook: list[list[int]]) -> tuple[int, int]:
    return min(
        (sum((x - y) ** 2 for x, y in zip(subvector, centroid)), i)
        for i, centroid in enumerate(codebook)
    )


def lloyd_kmeans(
    subvectors: list[list[int]], n_centroids: int, n_iterations: int
) -> tuple[list, list]:
    codebook = subvectors[:n_centroids]
    for _ in range(n_iterations):
        codes = [nearest(subvector, codebook)[1] for subvector in subvectors]
        for cluster_id in set(codes):
            members = [
                subvector
                for subvector, code in zip(subvectors, codes)
                if code == cluster_id
            ]
            codebook[cluster_id] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return codebook, [nearest(subvector, codebook) for subvector in subvectors]


@settings(deadline=None)
@given(st.integers(0, 1 << 32), st.sampled_from([0, 1 << 29]))
def test_incremental_reassignment_matches_full_scan(seed, offset):
    rng = np.random.default_rng(seed)
    subvectors, codebook, new_centroids = (
        offset + rng.integers(-2, 3, (size, 2)) for size in (40, 6, 6)
    )
    codes, distances = nearest_entries(subvectors, codebook)
    moved = rng.random(len(codebook)) < rng.random()
    codebook[moved] = new_centroids[moved]
    reassign_codes(subvectors, codebook, moved, codes, distances)
    assert list(zip(distances, codes)) == [
        nearest(v, codebook.tolist()) for v in subvectors.tolist()
    ]


def test_full_scan_is_limited_to_subvectors_of_moved_centroids(monkeypatch):
    subvectors = np.arange(100)[:, None]
    codebook = np.arange(5, 100, 10)[:, None]
    codes, distances = nearest_entries(subvectors, codebook)
    scans = []

    def spy_nearest_entries(batch, centroids):
        scans.append((len(batch), len(centroids)))
        return nearest_entries(batch, centroids)

    monkeypatch.setattr(vector_codes, "nearest_entries", spy_nearest_entries)
    codebook[3] += 2
    reassign_codes(subvectors, codebook, np.arange(10) == 3, codes, distances)
    assert scans == [(10, 10), (90, 1)]


@pytest.mark.parametrize("rounds, partitions", [(0, 1), (6, 5)])
def test_codes_match_brute_force_regardless_of_partitioning(spark, rounds, partitions):
    matrix = np.random.default_rng(1).normal(0, 0.02, (300, 6)).astype(np.float32)
    points = [[math.floor(256 * x) for x in row] for row in matrix.tolist()]
    subspaces = ([point[start : start + 2] for point in points] for start in (0, 2, 4))
    codebooks, assignments = zip(
        *(lloyd_kmeans(subvectors, 20, rounds) for subvectors in subspaces)
    )
    expected = [
        (
            vec_id,
            bytes(code for _, code in matches),
            sum(distance for distance, _ in matches),
        )
        for vec_id, matches in enumerate(zip(*assignments))
    ]
    actual = compress_vectors(
        make_embeddings(spark, matrix).repartition(partitions), 3, 20, rounds
    )
    assert actual.codebooks.tolist() == list(codebooks)
    assert_same_rows(actual.rows.drop("label"), expected)


def test_small_input_with_short_and_empty_vectors_decodes_to_bin_centers(spark):
    input_df = with_clashing_columns(
        make_embeddings(spark, [[0.5, -0.25, 1], [-1], []]), "code", "error"
    )
    actual = collect_as_dicts(
        compress_vectors(input_df, parts=2).decoded().sort("vec_id")
    )
    assert_passed_through(actual, "code", "error")
    padded = np.array([[0.5, -0.25, 1, 0], [-1, 0, 0, 0], [0, 0, 0, 0]])
    assert [row["embedding"] for row in actual] == (padded + 1 / 512).tolist()
    assert [(row["code"], row["error"]) for row in actual] == [
        (bytes(code), 0) for code in ([0, 0], [1, 1], [2, 1])
    ]


def test_clips_large_components_to_prevent_error_overflow(spark):
    actual = compress_vectors(
        make_embeddings(spark, [[3e38] * 16, [-3e38] * 16]), entries=1, rounds=0
    )
    limit = int(actual.codebooks.max())
    assert_same_rows(actual.rows.select("error"), [(0,), (16 * (2 * limit) ** 2,)])


def test_rejects_more_than_256_codebook_entries(spark):
    with pytest.raises(ValueError, match="256"):
        compress_vectors(make_embeddings(spark, []), entries=257)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_embedding_codes_match_reference_sql(spark, tmp_path, tables):
    input_df = (
        make_edge_case_embeddings(spark)
        if tables == "odd"
        else make_embeddings(spark, [])
    )
    folder = write_corpus_table(input_df, tmp_path, "embeddings")
    folder = sample_dir() if tables == "sample" else folder
    actual = queries.embedding_codes(spark, folder).toArrow()
    expected = run_corpus_sql(folder, queries_sql.PRODUCT_QUANTIZATION_CODES)
    assert column_types(actual) == column_types(expected)
    assert_same_rows(actual, rows(expected))
