"""Test the HNSW index and embedding deduplication against brute-force results."""

from collections import Counter

import numpy as np
import pyarrow.parquet
import pytest

from quaylog.llm import queries
from quaylog.llm.embedding_dedup import find_embedding_duplicates
from quaylog.llm.hnsw import Graph
from quaylog.llm.queries_sql import EMBEDDING_COMPONENTS
from quaylog.sources.tables import table_path
from tests.llm.support import run_corpus_sql, sample_dir, with_clashing_columns
from tests.support import assert_same_rows, column_types, create_dataframe, rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_embeddings(spark, records):
    return create_dataframe(
        spark,
        EMBEDDINGS_SCHEMA,
        *(dict(zip(["vec_id", "embedding", "label"], record)) for record in records)
    )


def test_recall_increases_with_beam_width():
    rng = np.random.default_rng(0)
    vectors, query_vectors = (
        l2_normalize(rng.normal(size=(count, 48))) for count in (3000, 200)
    )
    graph = Graph.build(vectors)
    assert [len(layer) for layer in graph.layers] == [3000, 187, 11]
    ground_truth = np.argsort(-query_vectors @ vectors.T, axis=1)[:, :10]

    def recall(beam_width: int) -> float:
        neighbors, _ = graph.nearest(query_vectors.astype(np.float32), beam_width)
        return np.mean(
            [
                np.isin(exact, approx).mean()
                for exact, approx in zip(ground_truth, neighbors)
            ]
        )

    assert recall(10) < recall(32) < recall(128) and recall(128) > 0.97


@pytest.mark.parametrize("shard_vectors", [5000, 300])
def test_edges_and_components_match_brute_force(spark, tmp_path, shard_vectors):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(900, 32)))
    borderline = base_vectors[:150] + rng.normal(scale=0.07, size=(150, 32))
    cluster = base_vectors[0] + rng.normal(scale=0.01, size=(200, 32))
    angles = np.arange(12) * 0.3
    chain = np.outer(np.cos(angles), np.eye(32)[0]) + np.outer(
        np.sin(angles), np.eye(32)[1]
    )
    vectors = np.vstack(
        [base_vectors, borderline, cluster, 3 * chain, base_vectors[[1] * 40]]
    )
    ids = rng.permutation(len(vectors)).tolist()
    embeddings_df = make_embeddings(
        spark, ((i, v.tolist(), int(i % 7 == 0)) for i, v in zip(ids, vectors))
    )
    pyarrow.parquet.write_table(
        embeddings_df.toArrow(), table_path(str(tmp_path), "embeddings")
    )
    result_df = find_embedding_duplicates(
        embeddings_df, shard_vectors=shard_vectors
    ).drop("beam")
    assert_same_rows(
        result_df, rows(run_corpus_sql(str(tmp_path), EMBEDDING_COMPONENTS))
    )


def test_recall_audit_widens_beam_for_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    # Dense clusters saturate a narrow beam, so the search misses the few vectors between them.
    clusters = rng.normal(size=(15, 64)).repeat(100, axis=0) + rng.normal(
        0, 0.05, (1500, 64)
    )
    vectors = [*rng.normal(size=(500, 8)), *clusters, *rng.normal(size=(300, 64))]
    records = ((i, vector.tolist(), 0) for i, vector in enumerate(vectors))
    result_df = find_embedding_duplicates(
        make_embeddings(spark, records), min_recall=1.0
    )
    (_, wide_beam), (_, narrow_beam) = sorted(
        rows(result_df.selectExpr("vec_id < 500", "beam").distinct())
    )
    assert narrow_beam < wide_beam < 1800


def test_invalid_vectors_are_unmatched_and_duplicate_rows_match(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    records = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors)]
    records += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 0),
    ]
    unmatched = [(vec_id, 0, vec_id, True) for vec_id, *_ in records]
    records += [(30, [1e-30, 0.0], 0), (30, [1e-30, 0.0], 0), (None, [1e30, 1.0], 0)]
    embeddings_df = with_clashing_columns(make_embeddings(spark, records), "kept")
    matched = [(30, 2, 30, True), (30, 2, 30, True), (None, 2, 30, False)]
    assert Counter(
        rows(find_embedding_duplicates(embeddings_df).drop("beam"))
    ) == Counter(unmatched + matched)


def test_empty_input_returns_no_rows(spark):
    assert rows(find_embedding_duplicates(make_embeddings(spark, []))) == []


def test_query_matches_reference_sql_on_sample_data(spark):
    actual = queries.near_duplicate_embeddings(spark, sample_dir()).toArrow()
    expected = run_corpus_sql(sample_dir(), EMBEDDING_COMPONENTS)
    assert column_types(actual) == column_types(expected)
    assert_same_rows(actual, rows(expected))
