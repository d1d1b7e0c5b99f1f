"""Analyses of SLA breaches and their associated keywords and senders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylog.functions.lists import to_comma_list
from quaylog.operators import sla
from quaylog.operators.columns import decode_lists
from quaylog.operators.layers import SUMMARY_LIST_COLUMNS, silver_logs, sla_logs
from quaylog.sources.tables import read_table


def daily_breach_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily breach counts and rates per 100 logs across all groups, newest first."""
    return sla.breach_trend(sla_logs(read_table(spark, data_dir, "raw_logs")))


def group_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank groups by breaches per 100 logs, highest first."""
    return sla.compare_groups(sla_logs(read_table(spark, data_dir, "raw_logs")))


def rolling_breach_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's rolling 7-day breaches per 100 logs as a gap-filled daily series."""
    return sla.weekly_rolling_rate(sla_logs(read_table(spark, data_dir, "raw_logs")))


def keyword_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each log keyword, without normalization."""
    return sla.keyword_counts(sla_logs(read_table(spark, data_dir, "raw_logs")))


def breaches_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum breaches per group from the silver layer, omitting groups with none."""
    lines = read_table(spark, data_dir, "bronze_lines")
    return sla.breaching_groups(silver_logs(lines))


def breach_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chat summaries that report a breach, newest first."""
    return sla.breaching_summaries(read_table(spark, data_dir, "chat_summaries"))


def sender_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each sender in chat summaries, without normalization."""
    return sla.sender_counts(read_table(spark, data_dir, "chat_summaries"))


def top_summary_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent summary senders per group, regardless of list encoding."""
    return sla.top_senders_by_group(read_table(spark, data_dir, "chat_summaries"))


def keyword_breach_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's share of breaching summaries, regardless of list encoding and case."""
    return sla.breach_share_by_keyword(read_table(spark, data_dir, "chat_summaries"))


def normalize_summary_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse chat summary list columns into arrays and add a comma-separated keyword string."""
    summaries = decode_lists(
        read_table(spark, data_dir, "chat_summaries"), SUMMARY_LIST_COLUMNS
    )
    keywords_text = to_comma_list(F.col("top_keywords")).alias("keywords_text")
    return summaries.select(
        "date_gst", "group_name", *SUMMARY_LIST_COLUMNS, keywords_text
    )
