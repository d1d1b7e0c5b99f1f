"""Tests for the files that queries write to an explicit output directory, including on reruns."""

import pytest
from quaylog.plans.kpi import KPI_VIEW, read_published_kpi
from quaylog.plans.reports import kpi_history
from quaylog.queries import chat, kpi, reports, search
from tests.support import (
    assert_same_rows,
    read_csv_records,
    list_data_files,
    rows,
    snapshot_files,
)


@pytest.mark.parametrize("query", [chat.save_chat_log])
def test_append_query_preserves_existing_rows(spark, small_dir, root, query):
    first_run_rows = rows(query(spark, small_dir, output=root))
    assert_same_rows(query(spark, small_dir, output=root), first_run_rows * 2)


def test_daily_kpi_is_published_and_exported(spark, small_dir, root):
    result_df = kpi.kpi_daily(spark, small_dir, output=root)
    assert_same_rows(spark.table(KPI_VIEW), rows(result_df))
    header, csv_records = read_csv_records(root)
    assert header == result_df.columns and len(csv_records) == result_df.count()
    files_before = snapshot_files(root)
    assert (
        kpi.recent_kpi(spark, small_dir, output=root).count() == 10
        and snapshot_files(root) == files_before
    )
    assert_same_rows(
        read_published_kpi(spark.newSession(), f"{root}/kpi"), rows(result_df)
    )


def test_weekly_and_monthly_reports_share_kpi_history(spark, small_dir, root):
    queries = (reports.weekly_reports, reports.monthly_reports)
    report_rows = [
        row for query in queries for row in rows(query(spark, small_dir, output=root))
    ]
    history_df = kpi_history(spark, f"{root}/reports").read().drop("recorded_at")
    assert_same_rows(history_df, [row[:-1] for row in report_rows])
    documents = [path.read_bytes().decode() for path in list_data_files(root, ".md")]
    assert sorted(documents) == sorted(row[-1] for row in report_rows)
