"""SLA breach metrics by day, group, keyword and sender."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaylog.functions.lists import from_any_list
from quaylog.operators.kpi import daily_kpi, event_date
from quaylog.operators.ranking import top_n


def breach_trend(sla: DataFrame) -> DataFrame:
    """Return log counts, breach counts and breaches per 100 logs by day, newest first."""
    return _breach_rates(sla, event_date().alias("day")).orderBy(F.desc("day"))


def compare_groups(sla: DataFrame) -> DataFrame:
    """Return log counts, breach counts and breaches per 100 logs by group, highest rate first."""
    rates = _breach_rates(sla, F.col("group_name"))
    return rates.orderBy(
        F.desc_nulls_last("breach_pct"), F.asc_nulls_last("group_name")
    )


def _breach_rates(sla: DataFrame, key: Column) -> DataFrame:
    totals = sla.groupBy(key).agg(
        F.count("*").alias("total_logs"), F.sum("sla_breaches").alias("total_breaches")
    )
    return totals.withColumn(
        "breach_pct", _percent(F.col("total_breaches"), F.col("total_logs"))
    )


def _percent(numerator: Column, denominator: Column) -> Column:
    """Compute a percentage to two decimal places, rounding half away from zero.

    Uses integer arithmetic so that ties are detected exactly.
    """
    scaled = F.abs(numerator.cast("decimal(28, 0)")) * 20_000
    basis_points = F.call_function("div", scaled + denominator, denominator * 2)
    return F.when(numerator < 0, -basis_points).otherwise(basis_points) / 100.0


def weekly_rolling_rate(sla: DataFrame) -> DataFrame:
    """Compute rolling 7-day breaches per 100 logs for each day from a group's first to last log.

    The windows run over daily aggregates, so they hold at most one row per group and day.
    """
    window = Window.partitionBy("group_name").orderBy("date")
    gap_end_date = F.coalesce(F.date_sub(F.lead("date").over(window), 1), F.col("date"))
    intervals = (
        daily_kpi(sla)
        .withColumn("until", gap_end_date)
        .withColumnRenamed("date", "since")
    )
    date_spine = intervals.withColumn("date", F.explode(F.sequence("since", "until")))

    def rolling_sum_7d(measure: str) -> Column:
        daily_value = F.when(F.col("date") == F.col("since"), F.col(measure)).otherwise(
            0
        )
        return F.sum(daily_value).over(window.rowsBetween(-6, 0))

    totals = date_spine.select(
        "group_name",
        "date",
        rolling_sum_7d("logs_count").alias("logs_7d"),
        rolling_sum_7d("total_sla_breaches").alias("breaches_7d"),
    )
    return totals.withColumn(
        "breach_pct_7d", F.try_divide(F.col("breaches_7d") * 100.0, "logs_7d")
    )


def breaching_groups(silver: DataFrame) -> DataFrame:
    """Return total breaches for each group with at least one, ignoring negative counts."""
    breaching = silver.filter(F.col("sla_breaches") > 0)
    return breaching.groupBy("group_name").agg(
        F.sum("sla_breaches").alias("total_breaches")
    )


def breaching_summaries(summaries: DataFrame) -> DataFrame:
    """Return the chat summaries that report a breach, newest first."""
    columns = [
        "date_gst",
        "group_name",
        "summary",
        "sla_breaches",
        "top_keywords",
        "top_senders",
    ]
    breaching = summaries.filter(F.col("sla_breaches") > 0)
    return breaching.select(*columns).orderBy(
        F.desc_nulls_last("date_gst"), "group_name"
    )


def keyword_counts(logs: DataFrame, trim: bool = False) -> DataFrame:
    """Count each comma-separated item in `top_keywords`, most frequent first."""
    return _count_list_items(logs, "top_keywords", trim).toDF(
        "keyword", "keyword_count"
    )


def sender_counts(summaries: DataFrame, trim: bool = False) -> DataFrame:
    """Count each comma-separated item in `top_senders`, most frequent first."""
    return _count_list_items(summaries, "top_senders", trim).toDF("sender", "log_count")


def _count_list_items(df: DataFrame, column_name: str, trim: bool) -> DataFrame:
    items = df.select(F.explode(F.split(column_name, ",")).alias("piece"))
    if trim:
        items = items.select(F.trim("piece").alias("piece"))
    return items.groupBy("piece").count().orderBy(F.desc("count"), "piece")


def breach_share_by_keyword(summaries: DataFrame) -> DataFrame:
    """Count summaries per lowercased keyword, with the number and share that report a breach."""
    lowercased = F.transform(
        from_any_list(F.col("top_keywords")), lambda item: F.lower(item)
    )
    mentions = summaries.select(
        F.explode(F.array_distinct(lowercased)).alias("keyword"), "sla_breaches"
    )
    counts = mentions.groupBy("keyword").agg(
        F.count("*").alias("summaries"),
        F.count_if(F.col("sla_breaches") > 0).alias("breaching_summaries"),
    )
    return counts.withColumn(
        "breach_share", F.col("breaching_summaries") / F.col("summaries")
    )


def top_senders_by_group(summaries: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` most frequently listed senders in each group's summaries."""
    senders = from_any_list(F.col("top_senders"))
    mentions = summaries.select("group_name", F.explode(senders).alias("sender"))
    counts = mentions.groupBy("group_name", "sender").agg(
        F.count("*").alias("log_count")
    )
    ranked = top_n(counts, ["group_name"], [F.desc("log_count"), "sender"], n)
    return ranked.select("group_name", "rank", "sender", "log_count")
