"""End-to-end pipeline tests on synthetic documents that exercise all five stages."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet
import pytest

import corpus_pipeline
from quaylog.sources.tables import table_path
from quaylog.workspace import stored
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_passed_through,
    make_documents,
    replace_words,
    make_prose,
    with_clashing_columns,
)
from tests.support import create_dataframe, collect_as_dicts, rows


def test_each_stage_processes_previous_stage_output(spark):
    footer = make_prose(100, 12)
    paragraphs = [make_prose(seed, 60) for seed in (101, 102, 103)]
    texts = {
        doc_id: f"{make_prose(doc_id)}\nHome | Shop | Help\n{footer}"
        for doc_id in range(30)
    }
    texts |= {
        30: "\n".join(paragraphs),
        31: replace_words(" ".join(paragraphs), 0, 1) + ".",
        32: texts[0],
    }
    texts |= {
        33: make_prose(104, 6000),
        34: make_prose(105).replace(" ", "!! "),
        **dict(enumerate(EDGE_CASE_TEXTS, 40)),
    }
    input_rows = [
        {"doc_id": i, "text": t, "source": ["a", "b", None][i % 3]}
        for i, t in texts.items()
    ]
    docs = with_clashing_columns(
        create_dataframe(spark, DOCUMENTS_SCHEMA, *input_rows, input_rows[1])
    )

    outputs, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stored(stage(spark, docs, ""))
        outputs[name] = collect_as_dicts(docs)
    id_counts = {
        name: Counter(row["doc_id"] for row in output)
        for name, output in outputs.items()
    }

    assert id_counts["quality_rules"] == Counter([*range(34), 1])
    assert not any("|" in row["text"] for row in outputs["quality_rules"])
    assert id_counts["line_dedup"] == id_counts["quality_rules"] - Counter([32])
    assert [
        row["doc_id"] for row in outputs["line_dedup"] if footer in row["text"]
    ] == [0]
    assert id_counts["near_dedup"] == Counter([*range(31), 33])
    assert all(id_counts["mixing"][doc_id] == 3 for doc_id in range(30) if doc_id % 3)
    assert_passed_through(outputs["mixing"])
    assert (
        Counter(row["doc_id"] for row in outputs["packing"] if row["start"] == 0)
        == id_counts["mixing"]
    )
    assert all(row["offset"] + row["length"] <= 4096 for row in outputs["packing"])


def test_fully_removes_near_duplicate_with_edits_in_every_line(spark):
    # Synthetic near-duplicate: three words replaced in each line, and many more in the last.
    lines = [make_prose(seed, 60) for seed in range(12)]
    edited_lines = [
        replace_words(line.removesuffix("."), seed, 3) + "."
        for seed, line in enumerate(lines)
    ]
    edited_lines[-1] = replace_words(edited_lines[-1].removesuffix("."), 0, 20) + "."
    docs, ids = make_documents(spark, ["\n".join(lines), "\n".join(edited_lines)]), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""))
        ids[name] = {doc_id for (doc_id,) in rows(docs.select("doc_id"))}
    assert ids["quality_rules"] == {0, 1}
    assert ids["line_dedup"] == ids["packing"] == {0}


@pytest.mark.parametrize(
    "name, expected",
    [
        ("quality_rules", {2, 3}),
        ("line_dedup", {2, 3}),
        ("near_dedup", {0, 2, 3}),
        ("mixing", {2, 3}),
        ("packing", {0, 1, 2, 3}),
    ],
)
def test_each_stage_handles_null_empty_long_and_duplicate_rows(spark, name, expected):
    docs = make_documents(
        spark,
        [None, "", make_prose(1, 20_000), make_prose(2), make_prose(2)],
        [0, 1, 2, 3, 3],
    )
    id_counts = Counter(
        rows(dict(corpus_pipeline.STAGES)[name](spark, docs, "").select("doc_id"))
    )
    assert id_counts.keys() == set(zip(expected)) and id_counts[3,] == 2 - (
        name == "near_dedup"
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    empty_table = make_documents(spark, []).toArrow()
    pyarrow.parquet.write_table(empty_table, table_path(str(tmp_path), "documents"))
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_documentation_example_runs(spark):
    guide = (
        Path(__file__)
        .parents[2]
        .joinpath("docs/training_data.md")
        .read_text(encoding="utf-8")
    )
    namespace = {
        "spark": spark,
        "key": "made-up",
        "docs": make_documents(spark, [make_prose(1), make_prose(2)]),
    }
    exec(re.search(r"```python\n(.*?)```", guide, re.DOTALL)[1], namespace)
    assert rows(namespace["sequences"].selectExpr("array_sort(doc_ids)")) == [([0, 1],)]
