"""Tests for source mixing: token targets, sampling rates and rounding to copy counts."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quaylog.llm import queries
from quaylog.llm.frames import word_count
from quaylog.llm.mixing import mix_documents, plan_mix, weights_by_name
from quaylog.llm.queries_sql import SOURCE_TARGETS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    run_corpus_sql,
    make_documents,
    sample_dir,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_as_dicts, rows


def group_by_source(plan: list[dict]) -> dict[str | None, dict[str, np.ndarray]]:
    sorted_rows = sorted(plan, key=lambda row: str(row["source"]))
    groups = (
        (source, list(group))
        for source, group in itertools.groupby(sorted_rows, lambda r: r["source"])
    )
    return {
        source: {k: np.array([r[k] for r in group]) for k in group[0]}
        for source, group in groups
    }


def balanced_rates(sizes: np.ndarray, target: float) -> np.ndarray:
    """Use bisection to find the capped, exponentially tilted rates that meet the target."""
    low, high = -50.0, 50.0
    for _ in range(200):
        mid = (low + high) / 2
        rates = np.exp(np.minimum(mid * sizes, np.log(3)))
        low, high = (mid, high) if rates @ sizes < target else (low, mid)
    return rates * (sizes > 0)


def test_rates_match_dual_solution_and_round_to_copy_counts(spark):
    rng = random.Random(0)
    sizes = {
        "hot": [40] * 900 + [int(rng.lognormvariate(4, 1.5)) for _ in range(600)],
        "grown": [1, 20_000, *(rng.randint(2, 300) for _ in range(100))],
        "capped": [5, 50],
        None: [rng.randint(0, 200) for _ in range(300)],
        "wordless": [0, None],
        "unwanted": [100],
    }
    source_size_pairs = [
        (source, size) for source, group in sizes.items() for size in group
    ]
    input_rows = [(i // 2 or None, *row) for i, row in enumerate(source_size_pairs)]
    docs = spark.createDataFrame(input_rows, "doc_id long, source string, tokens long")
    weight = weights_by_name(
        {"hot": 1, "grown": 2, "capped": 1, None: 2, "wordless": 1}
    )
    plan = plan_mix(docs, F.col("tokens"), weight, rows_per_salt=400)
    plan_by_source = group_by_source(collect_as_dicts(plan))

    tokens_per_weight = (sum(size or 0 for _, size in source_size_pairs) - 165) / 5
    targets = {
        "hot": tokens_per_weight,
        "grown": 2 * tokens_per_weight,
        "capped": 165,
        None: 2 * tokens_per_weight,
    }
    for source, group in plan_by_source.items():
        target = targets.get(source, 0)
        assert group["target"] == pytest.approx(target) and len(group["size"]) == len(
            sizes[source]
        )
        assert group["rate"] == pytest.approx(
            balanced_rates(group["size"], target), abs=1e-4
        )
        assert (
            all(abs(group["copies"] - group["rate"]) < 1) and group["copies"].max() <= 3
        )
        assert group["copies"] @ group["size"] == pytest.approx(target, rel=0.01)
    assert not any(
        operator in get_physical_plan(plan)
        for operator in ("Python", "Arrow", "Cartesian")
    )
    repartitioned_plan = plan_mix(
        docs.repartition(3), F.col("tokens"), weight, rows_per_salt=400
    )
    assert Counter(rows(repartitioned_plan.drop("rate"))) == Counter(
        rows(plan.drop("rate"))
    )


def test_copy_counts_are_independent_of_salting(spark):
    source = F.when(F.col("id") % 3 == 0, "hot").otherwise("rest").alias("source")
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), source)
    weight = weights_by_name({"hot": 4, "rest": 3})
    unsalted, salted = (
        dict(
            rows(plan_mix(docs, F.lit(40), weight, rows_per_salt=n)["doc_id", "copies"])
        )
        for n in (1000, 7)
    )
    assert salted == unsalted and set(unsalted.values()) == {0, 1, 2}


def test_upsampling_repeats_rows_and_preserves_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 200_000, "one"]
    docs = with_clashing_columns(make_documents(spark, texts))
    mixed = collect_as_dicts(
        mix_documents(docs, word_count("text"), F.lit(1), budget_share=5.0)
    )
    nonblank_texts = (text for text in texts if (text or "").encode().split())
    assert Counter(row["text"] for row in mixed) == Counter([*nonblank_texts] * 3)
    assert list(mixed[0]) == docs.columns
    assert_passed_through(mixed)


def test_empty_input_returns_empty_mix(spark):
    assert (
        rows(mix_documents(make_documents(spark, []), word_count("text"), F.lit(1)))
        == []
    )


def test_sample_mix_is_within_tolerance_of_sql_targets(spark):
    mix = queries.source_mix(spark, sample_dir())
    expected = run_corpus_sql(sample_dir(), SOURCE_TARGETS)
    assert_same_rows(mix.select(expected.column_names), rows(expected))
    for group in group_by_source(collect_as_dicts(mix)).values():
        assert group["taken"].sum() == pytest.approx(group["target"][0], rel=0.02)
        assert all(group["taken"] <= 3 * group["size"])
