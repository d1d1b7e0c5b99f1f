"""Queries for briefings, weekly and monthly reports, and other chat metrics."""

from pyspark.sql import DataFrame, SparkSession

from quaylog.operators import briefings, chat_kpi, sketches
from quaylog.plans import reports
from quaylog.sinks.parquet import replace_table
from quaylog.sources.tables import read_table
from quaylog.streaming.chat import LiveWeeklyKpi
from quaylog.streaming.replay import replay
from quaylog.workspace import job_folder


def morning_briefings(
    spark: SparkSession,
    data_dir: str,
    day: str | None = None,
    group: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write each group's morning briefing for every day, covering messages up to 07:00."""
    chat_df = read_table(spark, data_dir, "chat_log")
    parts_df = reports.write_briefings(
        chat_df, job_folder(spark, "reports", output), day, group
    )
    return briefings.merge_parts(parts_df)


def briefing_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each saved batch's messages into the five briefing sections, one row per item."""
    return briefings.section_items(
        briefings.assign_by_save_date(read_table(spark, data_dir, "chat_log"))
    )


def batch_briefings(
    spark: SparkSession,
    data_dir: str,
    day: str | None = None,
    group: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write a five-section briefing for each saved batch, with no time window."""
    chat_df = read_table(spark, data_dir, "chat_log")
    root = job_folder(spark, "batch-reports", output)
    parts_df = reports.write_briefings(chat_df, root, day, group, windowed=False)
    return briefings.merge_parts(parts_df)


def weekly_reports(
    spark: SparkSession,
    data_dir: str,
    week_start: str | None = None,
    group: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Save each group's weekly chat KPIs to the history and write the Markdown reports."""
    chat_df = read_table(spark, data_dir, "chat_log")
    root = job_folder(spark, "reports", output)
    return reports.write_period_reports(chat_df, root, "weekly", week_start, group)


def monthly_reports(
    spark: SparkSession,
    data_dir: str,
    month_start: str | None = None,
    group: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Save each group's monthly chat KPIs to the history and write the Markdown reports."""
    chat_df = read_table(spark, data_dir, "chat_log")
    root = job_folder(spark, "reports", output)
    return reports.write_period_reports(chat_df, root, "monthly", month_start, group)


def period_reports_by_message_date(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write weekly and monthly reports by message date, with top words in any writing system."""
    root = job_folder(spark, "message-date-reports", output)
    kpi_df = chat_kpi.period_kpi_by_message_date(
        read_table(spark, data_dir, "chat_log")
    )
    return reports.write_markdown_reports(
        replace_table(kpi_df, f"{root}/kpi"), root
    ).drop("document")


def period_reports_pdf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each group's weekly and monthly reports as A4 PDFs and return the file listing."""
    chat_df = read_table(spark, data_dir, "chat_log")
    return reports.write_pdf_reports(chat_df, job_folder(spark, "reports", output))


def chat_kpi_for_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-01-09",
    end: str = "2025-01-15",
) -> DataFrame:
    """Compute chat KPIs per group for a save date range, including groups with no messages."""
    return chat_kpi.range_kpi(read_table(spark, data_dir, "chat_log"), start, end)


def weekly_kpi_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week changes in each group's counts and rank groups by breaches."""
    return chat_kpi.week_over_week(read_table(spark, data_dir, "chat_log"))


def weekly_chat_kpi_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream saved chat batches and return the updated table of weekly counts and top senders."""
    pipeline = LiveWeeklyKpi(spark, job_folder(spark, "live-weeks"))
    chat_df = read_table(spark, data_dir, "chat_log")
    input_df = chat_df.select(
        "seq", "group_name", "msg_date", "sender", "tags", "sla_breach"
    )
    replay(input_df, "seq", pipeline.follow)
    return pipeline.table.read()


def approx_distinct_keywords(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct keywords and senders per group, week and month from saved daily sketches."""
    sketches_df = sketches.daily_sketches(read_table(spark, data_dir, "chat_log"))
    stored_df = replace_table(sketches_df, job_folder(spark, "daily-sketches", output))
    return sketches.distinct_counts(stored_df)


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's most frequent keywords across all groups, using bounded memory."""
    return sketches.frequent_keywords(read_table(spark, data_dir, "chat_log"))
