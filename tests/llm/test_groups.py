"""Test connected components and the clustering of bucketed candidates by verified similarity."""

import itertools
import random

import numpy as np
import pytest

from quaylog.llm.components import connected_components
from quaylog.llm.matching import SimilarityVerifier, cluster_similar_nodes
from tests.llm.support import reference_connected_components
from tests.support import rows


@pytest.mark.parametrize("task_links", [10_000, 60])
def test_components_match_reference_for_chain_star_and_random_edges(spark, task_links):
    rng = random.Random(0)
    chain = rng.sample(range(-100, 200), 300)
    edges = [
        *itertools.pairwise(chain),
        *((1000, leaf) for leaf in range(900, 1200)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(120)
    ] * 2
    result_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), task_links
    )
    assert dict(rows(result_df)) == reference_connected_components(
        set(itertools.chain(*edges)), edges
    )
    assert result_df.count() == len(set(itertools.chain(*edges)))


def make_distance_verifier(
    max_distance: int, on_check=lambda: None
) -> SimilarityVerifier:
    def is_similar(x: int, y: int) -> bool:
        on_check()
        return abs(x - y) <= max_distance

    return SimilarityVerifier(
        prepare=lambda texts: [int(text) for text in texts.to_pylist()],
        screen=lambda items: np.abs(np.subtract.outer(items, items))
        <= 2 * max_distance,
        similar=is_similar,
    )


def run_similar_groups(
    spark, records: list[tuple], verifier: SimilarityVerifier, block_rows: int
) -> dict:
    nodes_df = spark.createDataFrame(
        records, "node long, keys array<long>, text string"
    )
    sized_df = nodes_df.selectExpr("*", "length(text) AS size")
    return dict(
        rows(cluster_similar_nodes(sized_df, lambda df: df, verifier, block_rows))
    )


@pytest.mark.parametrize("block_rows", [512, 7])
def test_clusters_match_brute_force_regardless_of_block_size(spark, block_rows):
    rng = random.Random(1)
    records = [
        (
            node,
            [rng.randrange(3), rng.randrange(60)],
            str(rng.randrange(900) * (node % 3 > 0)),
        )
        for node in range(300)
    ]
    edges = [
        (a, b)
        for (a, keys_a, x), (b, keys_b, y) in itertools.combinations(records, 2)
        if any(np.equal(keys_a, keys_b)) and abs(int(x) - int(y)) <= 8
    ]
    expected = reference_connected_components(set(itertools.chain(*edges)), edges)
    assert (
        run_similar_groups(spark, records, make_distance_verifier(8), block_rows)
        == expected
    )


def test_large_duplicate_cluster_needs_one_check_per_member(spark):
    check_count = spark.sparkContext.accumulator(0)
    records = [(node, [1, 2], "5") for node in range(3000)]
    actual = run_similar_groups(
        spark,
        records,
        make_distance_verifier(0, lambda: check_count.add(1)),
        block_rows=100,
    )
    assert actual == dict.fromkeys(range(3000), 0)
    assert check_count.value == 2999
