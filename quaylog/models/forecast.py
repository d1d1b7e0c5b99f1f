"""Forecast daily log and breach counts for each group.

Expected logs are the group's exponentially weighted level times a weekday factor shared by all
groups. Expected breaches are those logs times the group's breach rate, shrunk towards the global
rate. Pooling makes the forecast useful for small groups, whose own daily counts are mostly noise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaylog.functions.filters import Day, as_date
from quaylog.operators.kpi import daily_kpi, event_date
from quaylog.workspace import materialize

HALF_LIFE_DAYS = 7.0

# Log count at which a group's own breach rate and the global rate have equal weight.
RATE_PRIOR_LOGS = 150


def forecast_kpi(
    raw_df: DataFrame, start_date: Day, horizon_days: int = 7
) -> DataFrame:
    """Forecast daily expected_logs and expected_breaches using only logs before `start_date`."""
    start = F.lit(as_date(start_date))
    history_df = raw_df.filter(F.col("group_name").isNotNull() & (event_date() < start))
    daily_df = materialize(
        daily_kpi(history_df).withColumn("age", F.datediff(start, "date") - 1)
    )
    weekday_factors, global_rate = _fit_global_baseline(daily_df)

    group_stats_df = daily_df.groupBy("group_name").agg(
        F.sum(F.col("logs_count") * _decay_weight(F.col("age"))).alias("weighted_logs"),
        F.max("age").alias("oldest"),
        F.sum("logs_count").alias("logs"),
        F.sum("total_sla_breaches").alias("breaches"),
    )
    level = F.col("weighted_logs") / _weighted_days(F.col("oldest"), weekday_factors)
    breach_rate = (F.col("breaches") + global_rate * RATE_PRIOR_LOGS) / (
        F.col("logs") + RATE_PRIOR_LOGS
    )
    horizon_df = group_stats_df.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
    )
    expected_logs = level * F.lit(weekday_factors)[F.pmod(-1 - F.col("step"), F.lit(7))]
    return horizon_df.select(
        "group_name",
        F.date_add(start, "step").alias("date"),
        expected_logs.alias("expected_logs"),
        (expected_logs * F.greatest(breach_rate, F.lit(0.0))).alias(
            "expected_breaches"
        ),
    )


def _decay_weight(age: Column) -> Column:
    return F.pow(0.5, age / HALF_LIFE_DAYS)


def _fit_global_baseline(daily_df: DataFrame) -> tuple[list[float], float]:
    """Return the weekday factors, indexed by age in days modulo 7, and global breaches per log."""
    weekday_df = daily_df.groupBy((F.col("age") % 7).alias("weekday")).agg(
        F.count_distinct("date").alias("days"),
        F.sum("logs_count").alias("logs"),
        F.sum("total_sla_breaches").alias("breaches"),
    )
    weekday_rows = weekday_df.collect()
    weekday_factors = [1.0] * 7
    total_logs = sum(row.logs for row in weekday_rows)
    for row in weekday_rows:
        mean_daily_logs = total_logs / sum(r.days for r in weekday_rows)
        weekday_factors[row.weekday] = (row.logs / mean_daily_logs + 1) / (row.days + 1)
    return weekday_factors, sum(row.breaches for row in weekday_rows) / max(
        total_logs, 1
    )


def _weighted_days(max_age: Column, weekday_factors: list[float]) -> Column:
    """Sum decay weight times weekday factor over a group's history, including inactive days.

    Each weekday forms a geometric series, so days without logs do not need a row.
    """
    total = F.lit(0.0)
    for weekday, factor in enumerate(weekday_factors):
        num_weeks = F.floor((max_age - weekday) / 7) + 1
        total += (
            factor * _decay_weight(F.lit(weekday)) * (1 - _decay_weight(7 * num_weeks))
        )
    return total / (1 - _decay_weight(F.lit(7)))
