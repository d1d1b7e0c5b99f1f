"""Compute daily KPIs (log and SLA breach counts per date and group) from each supported layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaylog.functions.filters import (
    Day,
    equals,
    contains_like_pattern,
    within,
    in_date_range,
)
from quaylog.operators.ranking import global_top_n

DAILY_KPI_SCHEMA = (
    "date date, group_name string, logs_count bigint, total_sla_breaches bigint"
)
STORE_KPI_SCHEMA = "date string, group_name string, logs bigint, sla_breaches bigint"


def newest_first() -> list[Column]:
    """Return the KPI sort order: date descending, then group name with nulls last."""
    return [F.desc("date"), F.asc_nulls_last("group_name")]


def event_date() -> Column:
    """Return the event date of a raw or SLA log."""
    return F.col("date_gst").cast("date").alias("date")


def breach_total() -> Column:
    """Sum sla_breaches, treating null as 0."""
    return F.sum(F.coalesce("sla_breaches", F.lit(0)))


def _measures() -> list[Column]:
    return [
        F.count("*").alias("logs_count"),
        breach_total().alias("total_sla_breaches"),
    ]


def _event_date_string() -> Column:
    return F.substring("date_gst", 1, 10).alias("date")


def _kpi_filter(since: Day | None, until: Day | None, group: str | None) -> Column:
    return in_date_range(F.col("date"), since, until) & contains_like_pattern(
        F.col("group_name"), group
    )


def daily_kpi(sla_df: DataFrame) -> DataFrame:
    """Compute daily KPIs from SLA logs."""
    return sla_df.groupBy(event_date(), "group_name").agg(*_measures())


def daily_report(sla_df: DataFrame) -> DataFrame:
    """Compute daily report KPIs, newest first. The breach total is null if all inputs are null."""
    measures = F.count("*").alias("logs"), F.sum("sla_breaches").alias("sla_breaches")
    return (
        sla_df.groupBy(event_date(), "group_name")
        .agg(*measures)
        .orderBy(*newest_first())
    )


def silver_kpi(silver_df: DataFrame) -> DataFrame:
    """Compute daily KPIs from a table or stream of silver logs."""
    return silver_df.groupBy("date", "group_name").agg(*_measures())


def filter_kpi(
    kpi_df: DataFrame,
    since: Day | None = None,
    until: Day | None = None,
    group: str | None = None,
) -> DataFrame:
    """Filter KPI rows by date range and by group names containing `group` (case-sensitive)."""
    return kpi_df.filter(_kpi_filter(since, until, group)).orderBy(*newest_first())


def latest_kpi(kpi_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the latest `n` KPI rows with their rank."""
    return global_top_n(kpi_df, newest_first(), n).select("rank", *kpi_df.columns)


def silver_kpi_with_keywords(
    silver_df: DataFrame,
    since: Day | None = None,
    until: Day | None = None,
    group: str | None = None,
    per_keyword: bool = False,
) -> DataFrame:
    """Compute daily KPIs from filtered silver logs, with a count of distinct keyword lists.

    With `per_keyword`, count distinct keywords instead. Breaches are null if all inputs are null.
    """
    logs_df = silver_df.filter(_kpi_filter(since, until, group))
    is_first_row = F.lit(True)
    keyword_col = F.col("top_keywords")
    if per_keyword:
        logs_df = logs_df.select(
            "*", F.posexplode_outer("top_keywords").alias("place", "keyword")
        )
        is_first_row = F.coalesce("place", F.lit(0)) == 0
        keyword_col = F.col("keyword")
    kpi_df = logs_df.groupBy("date", "group_name").agg(
        F.count_if(is_first_row).alias("logs_count"),
        F.sum(F.when(is_first_row, F.col("sla_breaches"))).alias("total_sla_breaches"),
        F.count_distinct(keyword_col).alias("unique_keywords_count"),
    )
    return kpi_df.orderBy(*newest_first())


def store_kpi_by_arrival(
    logs_df: DataFrame,
    since: str | None = None,
    until: str | None = None,
    group: str | None = None,
) -> DataFrame:
    """Compute KPIs by event date for stored logs whose created_at is within the string bounds.

    `group` is a case-insensitive partial match on the name. The store does not count keywords.
    """
    in_range_df = logs_df.filter(within(F.col("created_at"), since, until))
    filtered_df = in_range_df.filter(
        contains_like_pattern(F.col("group_name"), group, ignore_case=True)
    )
    kpi_df = filtered_df.groupBy(_event_date_string(), "group_name").agg(*_measures())
    return pad_keyword_count(kpi_df).orderBy(*newest_first())


def pad_keyword_count(kpi_df: DataFrame) -> DataFrame:
    """Add a null unique_keywords_count to match the schema of `silver_kpi_with_keywords`."""
    return kpi_df.withColumn("unique_keywords_count", F.lit(None).cast("bigint"))


def store_kpi(
    logs_df: DataFrame,
    since: str | None = None,
    group: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Compute KPIs from stored logs with date_gst >= `since` as strings, for one or all groups."""
    filtered_df = logs_df.filter(
        within(F.col("date_gst"), since) & equals(F.col("group_name"), group)
    )
    kpi_df = filtered_df.groupBy(_event_date_string(), "group_name").agg(
        F.count("*").alias("logs"), breach_total().alias("sla_breaches")
    )
    sorted_df = kpi_df.orderBy(*newest_first())
    return sorted_df if limit is None else sorted_df.limit(limit)


def daily_log_counts(silver_df: DataFrame) -> DataFrame:
    """Count logs per date across all groups, newest first."""
    return (
        silver_df.groupBy("date")
        .agg(F.count("*").alias("logs"))
        .orderBy(F.desc("date"))
    )
