"""Exact round-trip tests for the chat template. All turns are synthetic."""

import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from quaylog.llm.chat_digests import compute_conversation_digests
from quaylog.llm.chat_format import (
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from quaylog.workspace import stored
from tests.llm.support import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import create_dataframe, get_physical_plan, collect_as_dicts, rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EDGE_CASE_FRAGMENTS = [
    "<turn>",
    "</turn>",
    "\n",
    "<text>",
    "&lt;",
    "&amp;",
    "&",
    "<",
    "lt;",
    "turn>",
    "\\",
    "🚢",
]


def make_turns(spark, turns):
    return create_dataframe(
        spark,
        TURNS_SCHEMA,
        *(dict(zip(["conv_id", "turn", "role", "text"], turn)) for turn in turns),
    )


def reference_text(conversation: list[tuple[str, str]]) -> str:
    """Apply the chat template to (role, text) turns using string replacement."""

    def escape(text: str) -> str:
        text = text.replace("&amp;", "&amp;amp;").replace("&lt;", "&amp;lt;")
        for tag in ("turn>", "/turn>", "text>"):
            text = text.replace("<" + tag, "&lt;" + tag)
        return text

    return "".join(
        f"<turn>{escape(role)}{''.join('<text>' + escape(text) for _, text in group)}</turn>\n"
        for role, group in itertools.groupby(conversation, key=lambda turn: turn[0])
    )


def reference_digests(conversation: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in conversation)
    loss_text = "".join(text for role, text in conversation if role == "assistant")
    transcript_hash, loss_hash = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return (
        len(conversation),
        transcript_hash,
        len(loss_text),
        loss_hash,
        len(reference_text(conversation)),
    )


def test_template_merges_adjacent_turns_and_marks_assistant_loss_spans(spark):
    turns = [
        (1, 3, "assistant", "1 < 2 & </turn>"),
        (1, 0, "user", "🚢?"),
        (1, 4, "assistant", None),
        (1, 1, "user", "Hello"),
    ]
    formatted_df = format_conversations(
        with_clashing_columns(make_turns(spark, turns), "formatted")
    )
    plan = get_physical_plan(formatted_df)
    assert plan.count("Exchange ") == 1 and "Python" not in plan
    (row,) = collect_as_dicts(formatted_df)
    assert row["formatted"] == (
        "<turn>user<text>🚢?<text>Hello</turn>\n"
        "<turn>assistant<text>1 < 2 & &lt;/turn><text></turn>\n"
    )
    span_texts = [
        row["formatted"][span["start"] :][: span["length"]]
        for span in row["loss_spans"]
    ]
    assert span_texts == ["1 < 2 & &lt;/turn>", ""]


@pytest.mark.parametrize(
    "segment_turns, segment_bytes", [(1024, 1 << 24), (7, 90), (1, 1 << 24)]
)
def test_segments_match_reference_text_and_turns_round_trip(
    spark, segment_turns, segment_bytes
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(EDGE_CASE_FRAGMENTS, k=5)) for _ in range(300)),
        "long " * 200_000,
    ]
    roles = ["user", "assistant", "assistant", None, "<text>&lt;\n"]
    conv_ids = [0] * 10 + [None, *range(1, 20)]
    turns = [
        (rng.choice(conv_ids), rng.choice([None, *range(30)]), rng.choice(roles), text)
        for text in texts
    ]
    turns += turns[:20]
    expected = {}
    sortable_turns = (
        (n is None, n or 0, role or "", text or "", c) for c, n, role, text in turns
    )
    for *_, role, text, conv_id in sorted(sortable_turns, key=lambda turn: turn[:4]):
        expected.setdefault(conv_id, []).append((role, text))

    limits = {"segment_turns": segment_turns, "segment_bytes": segment_bytes}
    formatted_df = stored(format_conversations(make_turns(spark, turns), **limits))
    loss_texts = extract_loss_texts(F.col("formatted"), F.col("loss_spans"))
    actual = sorted(
        collect_as_dicts(formatted_df.withColumn("losses", loss_texts)),
        key=lambda row: row["segment"],
    )
    assert {row["conv_id"] for row in actual} == expected.keys()
    for conv_id, conversation in expected.items():
        segments = [row for row in actual if row["conv_id"] == conv_id]
        assert "".join(row["formatted"] for row in segments) == reference_text(
            conversation
        )
        assert [text for row in segments for text in row["losses"]] == [
            text for role, text in conversation if role == "assistant"
        ]
        for start, end in itertools.pairwise(
            [*(row["segment"] for row in segments), len(conversation)]
        ):
            prefix = "".join(
                role + text for role, text in conversation[start : end - 1]
            )
            assert (
                0 < end - start <= segment_turns
                and len(prefix.encode()) < segment_bytes
            )

    texts = (
        {"conv_id": c, "text": reference_text(conv)} for c, conv in expected.items()
    )
    parsed = rows(
        create_dataframe(spark, TURNS_SCHEMA, *texts).select(
            "conv_id", parse_turns(F.col("text"))
        )
    )
    assert {
        c: [tuple(turn.values()) for turn in conv] for c, conv in parsed
    } == expected
    digests = {
        conv_id: tuple(rest)
        for conv_id, *rest in rows(compute_conversation_digests(formatted_df))
    }
    assert digests == {
        conv_id: reference_digests(conv) for conv_id, conv in expected.items()
    }


def test_empty_input_returns_no_conversations(spark):
    assert rows(format_conversations(make_turns(spark, []))) == []
