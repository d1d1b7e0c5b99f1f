"""Streaming jobs for saved chat batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quaylog.functions.times import parse_date
from quaylog.operators.chat import filter_alerts
from quaylog.operators.chat_kpi import (
    merge_partial_counts,
    summarize,
    compute_partial_counts,
)
from quaylog.operators.merges import first_per_key
from quaylog.sinks.tables import AppendTable, UpsertTable
from quaylog.streaming.batches import for_each_load, for_each_load_with_known_keys
from quaylog.streaming.tables import update_from_partial_aggregates

_ALERTS_SCHEMA = """
    message_key string, seq bigint, group_name string, msg_date string, msg_time string,
    sender string, message string, is_urgent boolean, is_missed boolean"""
_WEEK_KEY_COLUMNS = ["group_name", "start_date"]
_WEEK_KEY_SCHEMA = "group_name string, start_date date"
_WEEK_KPI_SCHEMA = """
    total_messages bigint, urgent_count bigint, sla_breach_count bigint, top_senders string"""


class Alerts:
    """One alert per urgent or SLA-breaching message, regardless of duplicates or late arrival."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self._alerts = AppendTable(spark, f"{root}/alerts", _ALERTS_SCHEMA)

    def follow(self, chat_df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends an alert for each qualifying message that has none yet."""
        alerts_df = filter_alerts(chat_df)
        return for_each_load_with_known_keys(
            alerts_df, self.root, self._raise_new, F.col("message_key")
        )

    def read(self) -> DataFrame:
        """Read all alerts raised so far."""
        return self._alerts.read().drop("message_key")

    def compact(self) -> None:
        """Compact the small per-batch loads. Run this only while the stream is stopped."""
        self._alerts.compact()

    def _raise_new(
        self, alerts_df: DataFrame, known_keys_df: DataFrame, load_id: str
    ) -> None:
        deduped_df = first_per_key(alerts_df, ["message_key"], ["seq"])
        alerted_keys_df = known_keys_df.select(F.col("key").alias("message_key"))
        self._alerts.append(
            deduped_df.join(alerted_keys_df, "message_key", "anti"), load_id
        )


class LiveWeeklyKpi:
    """Weekly message counts and top senders per group, based on the date messages were sent."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        schema = f"{_WEEK_KEY_SCHEMA}, {_WEEK_KPI_SCHEMA}"
        self.table = UpsertTable(
            spark, f"{root}/weeks", schema, _WEEK_KEY_COLUMNS, by_day="start_date"
        )

    def follow(self, chat_df: DataFrame) -> DataStreamWriter:
        """Return a writer that updates the weeks affected by each micro-batch."""
        return for_each_load(chat_df, self.root, self._count)

    def _count(self, batch_df: DataFrame, load_id: str) -> None:
        with_week_df = batch_df.withColumn(
            "start_date", F.trunc(parse_date(F.col("msg_date")), "week")
        )
        partials_df = compute_partial_counts(
            with_week_df.dropna(subset="start_date"), _WEEK_KEY_COLUMNS, tokenizer=None
        )
        update_from_partial_aggregates(
            self.table,
            f"{self.root}/tallies",
            partials_df,
            _compute_weekly_kpi,
            load_id,
        )


def _compute_weekly_kpi(tallies: DataFrame) -> DataFrame:
    return summarize(
        merge_partial_counts(tallies, _WEEK_KEY_COLUMNS), _WEEK_KEY_COLUMNS
    ).drop("top_keywords")
