"""Tests for query plans: predicate pushdown, column pruning, shuffle counts and result ordering."""

import re

import pytest

from quaylog.__main__ import discover_queries, main, parse_options
from quaylog.operators import chat_kpi
from quaylog.queries import chat, kpi, monitoring, search, sla
from quaylog.sources.tables import read_table
from tests.support import assert_same_rows, get_physical_plan, rows, settings


def get_untruncated_plan(df) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return get_physical_plan(df)


@pytest.mark.parametrize(
    "query, pushed",
    [
        (kpi.query_kpi, "StringContains(group_name,North)"),
        (kpi.query_kpi, "GreaterThanOrEqual(date_gst,"),
        (kpi.kpi_by_ingest_time, "LessThanOrEqual(created_at,2025-01-31)"),
        (chat.search_chat, "GreaterThanOrEqual(save_date,2025-01-01)"),
        (chat.search_chat_like, "GreaterThanOrEqual(msg_date,2025-01-01)"),
        (sla.breach_details, "GreaterThan(sla_breaches,0)"),
        (search.vector_top_k, "In(row_id,"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small_dir, query, pushed):
    assert pushed in get_untruncated_plan(query(spark, small_dir))


@pytest.mark.parametrize(
    "query, first, last",
    [
        (chat.load_chat_range, "2024-12-30", "2025-01-15"),
        (kpi.kpi_from_stored_silver, "2025-01-09", "2025-01-22"),
    ],
)
def test_date_range_prunes_partitions(spark, small_dir, query, first, last):
    (partition_filters,) = re.findall(
        r"PartitionFilters: \[(.*?)\]", get_untruncated_plan(query(spark, small_dir))
    )
    assert f">= {first})" in partition_filters and f"<= {last})" in partition_filters


def test_retry_queue_view_is_sorted_once(spark, small_dir):
    plan = get_physical_plan(monitoring.retry_queue_view(spark, small_dir))
    assert plan.count("rangepartitioning") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    "query, columns",
    [
        (kpi.query_kpi, "date_gst group_name sla_breaches"),
        (kpi.logs_per_day, "line_text"),
        (chat.mask_personal_data, "seq message"),
        (search.keyword_match, "row_id id group_name body"),
    ],
)
def test_unused_columns_are_pruned(spark, small_dir, query, columns):
    (read_schema,) = re.findall(
        "ReadSchema: struct<(.*)>", get_untruncated_plan(query(spark, small_dir))
    )
    assert re.findall(r"(\w+):", read_schema) == columns.split()


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (chat.mask_personal_data, 0),
        (chat.search_chat, 0),
        (monitoring.recent_logs, 0),
        (monitoring.job_status, 1),
        (chat.dedupe_chat_saves, 1),
        (search.keyword_match, 2),
        (sla.breaches_by_group, 1),
        (chat.load_chat_range, 0),
    ],
)
def test_query_runs_in_jvm_with_expected_shuffle_count(
    spark, small_dir, query, shuffles
):
    plan = get_physical_plan(query(spark, small_dir))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_json_is_parsed_once_per_line(spark, small_dir):
    assert (
        get_physical_plan(kpi.kpi_daily_keywords(spark, small_dir)).count("parseJson")
        == 1
    )


def test_chat_kpis_scan_once_and_apply_top_n_before_shuffle(spark, small_dir):
    chat_df = read_table(spark, small_dir, "chat_log")
    plan = get_physical_plan(chat_kpi.period_kpi(chat_df, chat_kpi.PERIODS))
    assert (
        plan.count("FileScan") == plan.count("regexp_extract_all") == 1
        and "Join" not in plan
    )
    assert re.search("WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    "query, column",
    [
        (kpi.query_kpi, "date"),
        (kpi.kpi_daily_report, "date"),
        (kpi.kpi_by_ingest_time, "date"),
        (kpi.logs_per_day, "date"),
        (kpi.kpi_from_published_view, "date"),
        (kpi.kpi_from_stored_silver, "date"),
        (sla.daily_breach_trend, "day"),
        (sla.group_comparison, "breach_pct"),
        (sla.keyword_frequency, "keyword_count"),
        (sla.sender_contribution, "log_count"),
        (sla.breach_details, "date_gst"),
        (monitoring.retry_queue_view, "next_try_at_gst"),
    ],
)
def test_results_are_sorted_descending_with_nulls_last(spark, small_dir, query, column):
    values = query(spark, small_dir).toArrow()[column].to_pylist()
    assert values == sorted(
        values, key=lambda value: (value is not None, value), reverse=True
    )


def test_cli_runs_query_with_options(spark, small_dir, tmp_path):
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        main(
            [
                "search_chat",
                small_dir,
                "keywords=tug,barge",
                "--save",
                str(tmp_path / "found"),
            ]
        )
    expected = rows(chat.search_chat(spark, small_dir, ["tug", "barge"]))
    assert_same_rows(spark.read.parquet(str(tmp_path / "found")), expected)


def test_cli_options_are_parsed_using_query_signature():
    query = discover_queries()["recent_logs"]
    assert parse_options(query, ["limit=3", "group=a=b"]) == {
        "limit": 3,
        "group": "a=b",
    }
    with pytest.raises(ValueError, match="takes"):
        parse_options(query, ["colour=red"])
