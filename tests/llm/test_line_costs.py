"""Test that line deduplication avoids unnecessary sorting and allocation on full documents."""

import tracemalloc

import pyarrow as pa

from quaylog.llm import simhash
from quaylog.llm.line_dedup import dedupe_lines
from quaylog.session import setting
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, make_prose
from tests.support import collect_as_dicts


def test_avoids_sort_merge_join_on_documents_and_counts_removed_chars(spark, capsys):
    texts = ["a b\n부두", "부두\nc d\na b", "a b\n부두", "a b\n", *EDGE_CASE_TEXTS * 2]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        result_df = dedupe_lines(make_documents(spark, texts))
        result_df.explain()
        actual = collect_as_dicts(result_df.sort("doc_id"))
    assert "SortMergeJoin [doc" not in capsys.readouterr().out
    assert [row["text"] for row in actual[:4]] == ["a b\n부두", "c d", "", ""]
    assert [row["n_removed_chars"] for row in actual] == [
        len(text or "") - len(row["text"] or "")
        for text, row in zip(texts, actual, strict=True)
    ]


def test_normalization_peak_memory_is_bounded():
    texts = pa.array([make_prose(seed) for seed in range(1000)])
    simhash.normalize(texts)
    tracemalloc.start()
    try:
        simhash.normalize(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 13 * texts.nbytes
