"""Tests for line- and document-level quality filters. All menus, notices and spam are synthetic."""

import re
from collections import Counter

import pyarrow.parquet
import pytest

from quaylog.llm import queries
from quaylog.llm.quality import (
    BOILERPLATE,
    LINE_RULES,
    MENU_LABEL,
    MENU_SEPARATOR,
    SENTENCE_END,
    assess_quality,
    clean_documents,
)
from quaylog.llm.queries_sql import BASE_QUALITY_MEASURES
from quaylog.sources.tables import table_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    run_corpus_sql,
    make_documents,
    make_prose,
    sample_dir,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_as_dicts, rows

FAILED_RULE_BY_LINE = {
    "Home | News | Shop | Contact.": "navigation",
    "Start » Tools » Cranes": "navigation",
    "  Skip to main content.": "navigation",
    "© 2025 Example Ltd. All rights reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "a heading without an end": "punctuation",
    "Hi. then a long run of words that never comes to an end": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win$$$ big*** money### today.": "punctuation",
    "Really?": None,
    'She said, "We sail at dawn."\r': None,
    "起重机坏了。": None,
    "The barge left on time and nobody was hurt. Mostly": None,
    "Fuel rose by 5% and now costs $3 a litre.": None,
    f"The court read the privacy policy and {make_prose(0, 40)}": None,
    " ": None,
}


def split_words(text: str) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text)


def line_fails(line: str) -> bool:
    n_words = len(split_words(line))
    last_sentence_end = max(
        (match.end() for match in re.finditer(SENTENCE_END, line, re.ASCII)), default=0
    )
    tail = line[last_sentence_end:]
    return n_words > 0 and bool(
        len(re.findall(MENU_SEPARATOR, line, re.ASCII)) >= 0.2 * n_words
        or re.search(MENU_LABEL, line, re.ASCII)
        or (n_words <= 30 and re.search(BOILERPLATE, line))
        or (split_words(tail) and len(tail) > len(line) / 2)
        or len(re.findall("[#*$%&|<>!?]", line)) - 1 > n_words / 2
    )


def reference_assessment(text: str) -> dict:
    """Compute a text's quality metrics and keep/drop decision line by line in plain Python."""
    words, lines = split_words(text), text.split("\n")
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    nonblank_lines = [line for line in lines if split_words(line)]
    clean_text = "\n".join(line for line in lines if not line_fails(line))
    chars, clean_chars = (
        len("".join(word_list)) for word_list in (words, split_words(clean_text))
    )
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return {
        "n_words": len(words),
        "word_chars": chars,
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(nonblank_lines) - len(set(nonblank_lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": base_failed,
        "kept": not base_failed and (chars - clean_chars) / chars <= 0.4,
        "clean_text": clean_text,
    }


def test_each_rule_removes_only_matching_lines(spark):
    texts = [
        f"{make_prose(1)}\n{line}\n{make_prose(2)}" for line in FAILED_RULE_BY_LINE
    ]
    assessed_df = assess_quality(make_documents(spark, texts))
    for row, failed_rule in zip(
        collect_as_dicts(assessed_df.sort("doc_id")),
        FAILED_RULE_BY_LINE.values(),
        strict=True,
    ):
        assert [row[f"n_{rule}_lines"] for rule in LINE_RULES] == [
            r == failed_rule for r in LINE_RULES
        ]
        assert row["clean_text"] == (
            f"{make_prose(1)}\n{make_prose(2)}" if failed_rule else row["text"]
        )
        assert row["kept"] and (row["lost_share"] > 0) == bool(failed_rule)
    plan = get_physical_plan(assessed_df.filter("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_drops_heavily_filtered_short_and_repetitive_documents(spark):
    def make_menu(n_items: int) -> str:
        return make_prose(3, n_items).replace(" ", " | ")

    valid_text = f"{make_menu(10)}\n{make_prose(1)}"
    texts = [
        valid_text,
        valid_text,
        f"{make_menu(80)}\n{make_prose(1)}",
        make_prose(1, 49),
        make_prose(1, 30) * 3,
        *EDGE_CASE_TEXTS,
    ]
    docs = with_clashing_columns(
        make_documents(spark, texts, [None] * len(texts)), "kept", "clean_text"
    )
    cleaned_rows = collect_as_dicts(clean_documents(docs))
    assert [(row["text"], row["n_chars"]) for row in cleaned_rows] == [
        (make_prose(1), len(make_prose(1)))
    ] * 2
    assert list(cleaned_rows[0]) == docs.columns
    assert_passed_through(collect_as_dicts(assess_quality(docs)), "kept", "clean_text")


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_base_metrics_match_reference_sql(spark, tmp_path, tables):
    folder = sample_dir() if tables == "sample" else str(tmp_path)
    if tables != "sample":
        repetition_cases = [
            "a a a",
            "a a a a",
            "a b\nc x a b c",
            "x\n\nx\n \n \nx ",
            "a b",
            "c a b",
            "c <#>",
        ]
        texts = [
            *EDGE_CASE_TEXTS,
            *repetition_cases,
            make_prose(1, 50),
            f"{make_prose(2, 150_000)} {make_prose(2, 70)}",
        ]
        table = make_documents(spark, texts if tables == "odd" else []).toArrow()
        pyarrow.parquet.write_table(table, table_path(folder, "documents"))
    expected = run_corpus_sql(folder, BASE_QUALITY_MEASURES)
    actual = queries.document_quality(spark, folder).toArrow()
    assert_same_rows(actual.select(expected.column_names), rows(expected))
    assert (True, True) not in rows(actual.select(["base_failed", "kept"]))
