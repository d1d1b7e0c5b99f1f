"""Write briefings and reports, and maintain the chat KPI history table.

Output files are named by the group's `file_key`, so paths never collide across groups and a rerun
overwrites only the documents that it regenerates.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylog.functions.filters import Day, as_date, within
from quaylog.functions.text import file_key
from quaylog.operators import briefings, chat_kpi
from quaylog.operators.chat import filter_by_save_date
from quaylog.operators.reports import with_report_text
from quaylog.sinks.files import write_files
from quaylog.sinks.pdf import to_pdf
from quaylog.sinks.tables import UpsertTable
from quaylog.workspace import materialize

_HISTORY_SCHEMA = """
    period string, start_date date, end_date date, group_name string, total_messages bigint,
    urgent_count bigint, sla_breach_count bigint, top_keywords string, top_senders string,
    recorded_at timestamp"""


def write_briefings(
    chat: DataFrame,
    root: str,
    day: Day | None = None,
    group: str | None = None,
    windowed: bool = True,
    max_lines: int = briefings.MAX_LINES_PER_PART,
) -> DataFrame:
    """Write and return ``morning/<day>/<group>.md`` briefings, optionally for one day or group.

    If `windowed` is False, a briefing covers the day's full batch instead of the window ending at
    the meeting cutoff. Documents longer than `max_lines` are rendered in parallel and returned in
    parts. The parts are streamed to one file in order, so no task holds the full text in memory.
    """
    target_date = day and as_date(day)
    messages = filter_by_save_date(
        chat,
        target_date and target_date - datetime.timedelta(days=1),
        target_date,
        group,
    )
    assigned = (
        briefings.assign_by_cutoff(messages)
        if windowed
        else briefings.assign_by_save_date(messages)
    )
    filtered = assigned.filter(within(F.col("day"), target_date, target_date))
    parts = materialize(briefings.render_parts(filtered, max_lines))

    file_name = F.concat(file_key(F.col("group_name")), F.lit(".md"))
    files = parts.withColumn(
        "file_path", F.concat_ws("/", F.lit("morning"), "day", file_name)
    )
    multipart = files.dropna(subset="part").repartition("file_path")
    sorted_parts = multipart.sortWithinPartitions("file_path", "part")
    write_files(
        files.filter(F.col("part").isNull()).union(sorted_parts),
        root,
        F.col("document"),
    )
    return parts


def kpi_history(spark: SparkSession, root: str) -> UpsertTable:
    """Return the history table of weekly and monthly KPIs. Reruns upsert the rows they cover."""
    key_columns = ["period", "start_date", "group_name"]
    return UpsertTable(
        spark, f"{root}/kpi_history", _HISTORY_SCHEMA, key_columns, by_day="start_date"
    )


def write_period_reports(
    chat: DataFrame,
    root: str,
    period: str,
    start: Day | None = None,
    group: str | None = None,
) -> DataFrame:
    """Upsert the "weekly" or "monthly" KPI history and write ``<period>/<start_date>/<group>.md``.

    Covers all periods and groups by default. Returns the KPIs with their rendered reports.
    """
    kpi_df = materialize(chat_kpi.period_kpi(chat, [period], start, group))
    history = kpi_history(chat.sparkSession, root)
    history.upsert(kpi_df.withColumn("recorded_at", F.current_timestamp()))
    return write_markdown_reports(kpi_df, root)


def write_markdown_reports(kpi_df: DataFrame, root: str) -> DataFrame:
    """Write a Markdown report for each KPI row, and return the rows with their rendered reports."""
    reports = with_report_text(kpi_df)
    write_files(_with_path(reports, "md"), root, F.col("document"))
    return reports


def write_pdf_reports(
    chat: DataFrame,
    root: str,
    periods: Sequence[str] = chat_kpi.PERIODS,
    start: Day | None = None,
    group: str | None = None,
) -> DataFrame:
    """Write ``<period>/<start_date>/<group>.pdf``, and return each file's path and size."""
    reports = _with_path(
        with_report_text(chat_kpi.period_kpi(chat, periods, start, group)), "pdf"
    )
    output_columns = [*chat_kpi.PERIOD_KEYS, "file_path"]
    files = materialize(
        reports.select(*output_columns, to_pdf(F.col("document")).alias("pdf"))
    )
    write_files(files, root, F.col("pdf"))
    return files.select(
        *output_columns, F.length("pdf").cast("bigint").alias("size_bytes")
    )


def _with_path(reports: DataFrame, extension: str) -> DataFrame:
    file_name = F.concat(file_key(F.col("group_name")), F.lit(f".{extension}"))
    return reports.withColumn(
        "file_path", F.concat_ws("/", "period", "start_date", file_name)
    )
