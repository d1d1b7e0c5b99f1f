"""Tests for the chat store, briefings and reports. All chat messages are synthetic."""

import datetime

import pytest

from quaylog.operators import briefings, chat, chat_kpi
from quaylog.plans import reports
from quaylog.plans.chat_store import ChatStore
from quaylog.schemas import CHAT_LOG, column_names
from tests.made_up_tables import chat_row
from tests.support import (
    assert_same_rows,
    read_csv_records,
    list_data_files,
    create_dataframe,
    get_physical_plan,
    collect_as_dicts,
    rows,
    snapshot_files,
)

EXPECTED_BRIEFING = """\
# 2025-01-10 아침 회의 보고서 (Yard)

## 1. 전날 주요 업무
- m1

## 2. 오늘 할 일
- m2
- m4
- m5

## 3. 중요 이슈

## 4. 급한 일 (URGENT)
- m1
- m2

## 5. 놓친 일 / 미처리 건
- m2
"""


def chat_log(spark, *records):
    return create_dataframe(spark, CHAT_LOG, *records)


def collect_sorted_seqs(df) -> list[int]:
    return sorted(seq for (seq,) in rows(df.select("seq")))


def texts(folder: str) -> list[str]:
    return [path.read_text(encoding="utf-8") for path in list_data_files(folder, ".md")]


def test_normalize_chat_adds_missing_columns(spark):
    batch_df = chat_log(spark, chat_row(1)).select(*chat.BATCH_COLUMNS, "message")
    (normalized,) = collect_as_dicts(chat.normalize_chat(batch_df))
    assert list(normalized) == column_names(CHAT_LOG) and normalized["msg_id"]
    assert [normalized[name] for name in ("tags", "attachments", "sla_breach")] == [
        "",
        "",
        0,
    ]


def test_message_ids_are_derived_from_key_fields(spark):
    duplicates = [
        {"message": "x" * 64 + suffix, "sender": sender}
        for suffix, sender in [("1", ""), ("2", None)]
    ]
    distinct = [{"sender": "a:1", "message": "b"}, {"sender": "a", "message": "1:b"}]
    batch_df = chat_log(
        spark,
        *(chat_row(seq, **fields) for seq, fields in enumerate(duplicates + distinct))
    )
    ids = [row["msg_id"] for row in collect_as_dicts(chat.normalize_chat(batch_df))]
    assert ids[0] == ids[1] and len(set(ids)) == 3


def test_chat_store_filters_by_date_group_and_period(spark, root):
    store = ChatStore(spark, root)
    store.save(chat_log(spark, chat_row(1), chat_row(2, group_name="Yard B")), "first")
    files_before = snapshot_files(root)
    store.save(
        chat_log(spark, chat_row(3, save_period="weekly"), chat_row(4, "2025-01-11")),
        "next",
    )
    assert files_before.items() <= snapshot_files(root).items()
    assert collect_sorted_seqs(store.read(end="2025-01-10", group="Yard")) == [1, 3]
    assert collect_sorted_seqs(store.read(period="daily")) == [1, 2, 4]
    assert "PartitionFilters: [isnotnull(save_date" in get_physical_plan(
        store.read("2025-01-11")
    )
    header, csv_records = read_csv_records(store.csv_path)
    assert header == column_names(CHAT_LOG) and len(csv_records) == 4


def test_literal_and_wildcard_search_differ(spark):
    chat_df = chat_log(
        spark,
        chat_row(1, message="ABC"),
        chat_row(2, message="A_C", save_period="weekly"),
        chat_row(3, message="a_c", msg_date="2024-01-01"),
        chat_row(4, message="a_c", group_name="Other"),
    )
    search_args = (chat_df, ["a_c"], "2025-01-01", "2025-01-10", "Yard")
    assert collect_sorted_seqs(chat.find_keywords(*search_args)) == [2, 3]
    assert collect_sorted_seqs(chat.find_patterns(*search_args)) == [1, 2]
    assert collect_sorted_seqs(
        chat.find_patterns(*search_args, daily_batch="2025-01-10")
    ) == [1]


def test_tags_match_as_case_sensitive_substrings(spark):
    records = (
        chat_row(seq, tags=tags)
        for seq, tags in enumerate(["NONURGENT", "urgent", None])
    )
    assert collect_sorted_seqs(chat_log(spark, *records).filter(chat.is_urgent())) == [
        0
    ]


def test_briefing_window_ends_at_meeting_time(spark, root):
    chat_df = chat_log(
        spark,
        chat_row(2, msg_time="07:00", tags="ACTION, URGENT", sla_breach=1),
        chat_row(1, "2025-01-09", msg_time="23:00", tags="NONURGENT", sla_breach=2),
        chat_row(3, msg_time="07:01", tags="ACTION"),
        chat_row(4, msg_time="noon", tags="ACTION"),
        chat_row(5, msg_date="soon", tags="ACTION"),
        chat_row(6, msg_date="2025-01-11", tags="ACTION"),
        chat_row(7, "2025-01-08", tags="ACTION"),
        chat_row(8, group_name="Other", tags="ACTION"),
    )
    reports.write_briefings(chat_df, root, "2025-01-10", "Yard")
    assert texts(root) == [EXPECTED_BRIEFING]


def test_rerun_overwrites_only_selected_briefings(spark, root):
    same_slug_groups = ["부두", "창고"]
    first_batch = (
        chat_row(1, group_name=name, tags="ACTION") for name in same_slug_groups
    )
    reports.write_briefings(chat_log(spark, *first_batch), root, windowed=False)
    second_batch = (
        chat_row(2, group_name=name, tags="ACTION") for name in same_slug_groups
    )
    reports.write_briefings(
        chat_log(spark, *second_batch), root, group="부두", windowed=False
    )
    assert sorted(("부두" in text, "- m2" in text) for text in texts(root)) == [
        (0, 0),
        (1, 1),
    ]


def test_long_briefing_is_rendered_in_parts_and_merged_into_one_file(spark, root):
    urgent_records = (chat_row(seq, tags="ACTION, URGENT") for seq in range(40))
    chat_df = chat_log(spark, *urgent_records, chat_row(99, group_name="Quiet"))
    parts_df = reports.write_briefings(chat_df, root, windowed=False, max_lines=30)
    assert parts_df.count() == 4
    unsplit_df = briefings.render_parts(briefings.assign_by_save_date(chat_df)).drop(
        "part"
    )
    assert_same_rows(briefings.merge_parts(parts_df), rows(unsplit_df))
    assert sorted(texts(root)) == sorted(document for *_, document in rows(unsplit_df))
    reports.write_briefings(
        chat_df.filter("seq < 3"), root, windowed=False, max_lines=30
    )
    assert len(texts(root)) == 2 and not any("m39" in text for text in texts(root))


def test_kpi_history_keeps_latest_row_per_period(spark, root):
    for period, message_count in [("weekly", 1), ("monthly", 1), ("weekly", 2)]:
        chat_df = chat_log(spark, *map(chat_row, range(message_count)))
        reports.write_period_reports(chat_df, root, period)
    history_df = (
        reports.kpi_history(spark, root).read().select("period", "total_messages")
    )
    assert_same_rows(history_df, [("weekly", 2), ("monthly", 1)])
    assert [text.splitlines()[3] for text in texts(root)] == [
        "총 메시지 수: 1",
        "총 메시지 수: 2",
    ]


def test_weekly_group_report_can_start_on_any_day(spark, root):
    chat_df = chat_log(
        spark,
        chat_row(1, "2025-01-08"),
        chat_row(
            2,
            "2025-01-09",
            message="Crane crane, ok 지연 tug",
            tags="URGENT",
            sla_breach=2,
        ),
        chat_row(3, "2025-01-15", message="barge", sender=None, sla_breach=None),
        chat_row(4, "2025-01-16"),
        chat_row(5, group_name="Other"),
    )
    reports.write_period_reports(chat_df, root, "weekly", "2025-01-09", "Yard")
    assert texts(root) == [
        "# Yard 주간 보고서\n\n기간: 2025-01-09 ~ 2025-01-15\n총 메시지 수: 2\nURGENT 건수: 1\n"
        "SLA 위반 건수: 2\n상위 키워드: crane, barge, tug\n상위 발신자: Ada\n"
    ]


def test_period_kpi_returns_zeros_for_requested_group_without_messages(spark):
    kpi_df = chat_kpi.period_kpi(
        chat_log(spark, chat_row(1)), ["monthly"], "2025-01-31", "Yard"
    )
    last_day = datetime.date(2025, 1, 31)
    assert rows(kpi_df) == [("monthly", last_day, last_day, "Yard", 0, 0, 0, "", "")]


@pytest.mark.parametrize(
    "as_of, weekly, monthly", [("2025-01-01", 2, 2), ("2025-01-31", 1, 2)]
)
def test_kpi_by_message_date_uses_periods_containing_as_of_date(
    spark, as_of, weekly, monthly
):
    days = ["2024-12-29", "2024-12-30", "2025-01-01", "2025-01-31"]
    chat_df = chat_log(spark, *(chat_row(1, msg_date=day) for day in days))
    kpi_df = chat_kpi.period_kpi_by_message_date(chat_df, as_of=as_of, group="Yard")
    expected = [("weekly", weekly), ("monthly", monthly)]
    assert_same_rows(kpi_df.select("period", "total_messages"), expected)


def test_written_pdf_reports_match_manifest(spark, root):
    manifest_df = reports.write_pdf_reports(chat_log(spark, chat_row(1)), root)
    files = list_data_files(root, ".pdf")
    written_files = [
        (str(path.relative_to(root)), path.stat().st_size) for path in files
    ]
    assert_same_rows(manifest_df.select("file_path", "size_bytes"), written_files)
    assert [path.read_bytes()[:5] for path in files] == [b"%PDF-"] * 2
