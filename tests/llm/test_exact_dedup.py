"""Test exact deduplication against a dict-based reference. All documents are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quaylog.llm import exact_dedup, queries, queries_sql
from quaylog.llm.exact_dedup import (
    drop_exact_duplicates,
    fold_case_and_spacing,
    mark_exact_duplicates,
)
from quaylog.workspace import stored
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    run_corpus_sql,
    make_documents,
    make_prose,
    sample_dir,
    with_clashing_columns,
    write_corpus_table,
)
from tests.support import (
    assert_same_rows,
    column_types,
    get_physical_plan,
    collect_as_dicts,
    rows,
)

RESULT_COLUMNS = ("keep_id", "group_size", "kept")


def make_edge_case_documents() -> tuple[list, list]:
    prefix = make_prose(0)
    long_text = make_prose(1, 200_000)
    texts = [
        *EDGE_CASE_TEXTS * 3,
        *[prefix] * 100,
        *(f"{prefix}{n % 70}" for n in range(170)),
    ]
    texts += [
        long_text,
        long_text,
        f"{long_text} ",
        f"{long_text[:-1]}!",
        "a",
        "a\x00",
        "é",
        "é",
    ]
    ids = random.Random(0).sample(range(-500, 500), len(texts))
    duplicates = [
        ("twice", 900),
        ("twice", 900),
        ("twice", None),
        ("no id", None),
        ("no id", None),
    ]
    return tuple(map(list, zip(*zip(texts, ids), *duplicates, ("same id", 900))))


def brute_force_dedup(texts: list, ids: list, select_id) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for text, doc_id in zip(texts, ids):
        ids_by_text[text or ""].append(doc_id)
    expected = []
    for doc_ids in ids_by_text.values():
        keep_id = select_id(
            (doc_id for doc_id in doc_ids if doc_id is not None), default=None
        )
        keep_index = doc_ids.index(keep_id)
        expected += [
            (doc_id, keep_id, len(doc_ids), i == keep_index)
            for i, doc_id in enumerate(doc_ids)
        ]
    return expected


@pytest.fixture
def stored_tables(monkeypatch):
    """Capture the DataFrames the operator materializes, with their original query plans."""
    captured = []
    monkeypatch.setattr(
        exact_dedup, "stored", lambda df: captured.append(df) or stored(df)
    )
    return captured


@pytest.mark.parametrize(
    "keep, best, ranges",
    [("smallest", min, 1), ("smallest", min, 37), ("largest", max, 8)],
)
def test_groups_match_brute_force_regardless_of_range_boundaries(
    spark, keep, best, ranges
):
    texts, ids = make_edge_case_documents()
    result_df = mark_exact_duplicates(
        make_documents(spark, texts, ids), keep=keep, ranges=ranges
    )
    assert_same_rows(
        result_df.select("doc_id", *RESULT_COLUMNS), brute_force_dedup(texts, ids, best)
    )
    assert Counter(rows(result_df.select("text", "doc_id"))) == Counter(zip(texts, ids))


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_stem", lambda content: F.lit("0"))
    texts, ids = make_edge_case_documents()
    result_df = mark_exact_duplicates(make_documents(spark, texts, ids), ranges=9)
    assert_same_rows(
        result_df.select("doc_id", *RESULT_COLUMNS), brute_force_dedup(texts, ids, min)
    )


def test_duplicates_and_shared_prefixes_shuffle_once_without_skew(spark, stored_tables):
    text = F.concat(
        F.lit(make_prose(0)), F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    )
    docs_df = spark.range(30_000).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    result_df = mark_exact_duplicates(docs_df, ranges=30)
    assert rows(
        result_df.filter("kept AND group_size > 1")["doc_id", "group_size"]
    ) == [(0, 10_000)]
    range_sizes = [size for _, size in rows(stored_tables[0].groupBy("range").count())]
    assert len(range_sizes) == 30 and max(range_sizes) < 1600
    plans = [get_physical_plan(df) for df in (stored_tables[0], result_df)]
    assert [len(re.findall(r"\bExchange ", plan)) for plan in plans] == [1, 0]
    assert not re.search("Python|Arrow", "".join(plans))


def test_drops_normalized_duplicates_and_preserves_remaining_rows(spark):
    docs_df = make_documents(spark, [" Tug  BOAT\n", "tug boat", "tugboat", " ", None])
    result_df = drop_exact_duplicates(docs_df, fold_case_and_spacing)
    assert_same_rows(result_df, rows(docs_df.filter("doc_id IN (0, 2, 3)")))


def test_other_columns_pass_through(spark):
    docs_df = with_clashing_columns(make_documents(spark, ["a", "a"]), *RESULT_COLUMNS)
    internal_cols = {
        name: F.lit("mine")
        for name in ("range", "run", "content", "id", "key", "starts")
    }
    actual = collect_as_dicts(mark_exact_duplicates(docs_df.withColumns(internal_cols)))
    assert_passed_through(actual, *RESULT_COLUMNS)
    assert [row[name] for row in actual for name in internal_cols] == ["mine"] * 12


def test_rejects_unknown_keep_strategy(spark):
    with pytest.raises(ValueError, match="smallest"):
        mark_exact_duplicates(make_documents(spark, []), keep="first")


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(spark, tmp_path, tables):
    docs_df = make_documents(
        spark, *(make_edge_case_documents() if tables == "odd" else [[]])
    )
    input_dir = write_corpus_table(docs_df, tmp_path, "documents")
    input_dir = sample_dir() if tables == "sample" else input_dir
    actual = queries.exact_duplicate_documents(spark, input_dir).toArrow()
    expected = run_corpus_sql(input_dir, queries_sql.IDENTICAL_TEXTS)
    assert column_types(actual) == column_types(expected)
    assert_same_rows(actual, rows(expected))
