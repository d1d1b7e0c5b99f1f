"""Save, clean, search and score chat messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylog.functions.filters import as_date
from quaylog.functions.text import mask_contacts
from quaylog.models import breach_risk, tags
from quaylog.operators import chat
from quaylog.plans.chat_store import ChatStore
from quaylog.sinks.loads import content_load_id, generate_load_id
from quaylog.sinks.parquet import replace_table
from quaylog.sources.tables import read_table
from quaylog.streaming.chat import Alerts
from quaylog.streaming.replay import replay
from quaylog.workspace import job_folder

_EXCLUDED_COLUMNS = ["save_period", "sender_role", "attachments"]


def save_chat_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalise the chat batches, assign message IDs, and save them with a CSV copy."""
    store = ChatStore(spark, job_folder(spark, "chat-store", output))
    store.save(read_table(spark, data_dir, "chat_log"), generate_load_id())
    return store.read()


def load_chat_range(
    spark: SparkSession,
    data_dir: str,
    group: str = "[Ops] Velmarru North Quay",
    start: str = "2024-12-30",
    end: str = "2025-01-15",
    output: str | None = None,
) -> DataFrame:
    """Save all chat batches idempotently, then read one group's messages for a save date range."""
    store = ChatStore(spark, job_folder(spark, "chat-archive", output))
    batches = read_table(spark, data_dir, "chat_log")
    store.save(batches, content_load_id(batches))
    return store.read(start, end, group)


def mask_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask phone numbers and email addresses in every message."""
    messages = read_table(spark, data_dir, "chat_log")
    masked = messages.withColumn("masked", mask_contacts(F.col("message")))
    is_changed = ~F.col("masked").eqNullSafe(F.col("message"))
    return masked.select("seq", "masked", is_changed.alias("changed"))


def dedupe_chat_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages across batches, keeping the latest version of each."""
    messages = read_table(spark, data_dir, "chat_log")
    return chat.latest_versions(messages.drop(*_EXCLUDED_COLUMNS)).drop("save_date")


def group_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's three filename slugs and the number of groups sharing each slug."""
    return chat.slug_collisions(read_table(spark, data_dir, "chat_log"))


def search_chat(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = ("CRANE", "크레인", "80%", "lot_1"),
    start: str = "2025-01-01",
    end: str = "2025-01-31",
    group: str | None = None,
) -> DataFrame:
    """Find messages saved in a date range that contain a literal keyword, ignoring case."""
    return chat.find_keywords(
        read_table(spark, data_dir, "chat_log"), keywords, start, end, group
    )


def search_chat_like(
    spark: SparkSession,
    data_dir: str,
    patterns: Sequence[str] = ("CRANE", "80%", "stuck%gate_1"),
    start: str = "2025-01-01",
    end: str = "2025-01-31",
    group: str | None = None,
    daily_batch: str | None = None,
) -> DataFrame:
    """Find messages sent in a date range that match a LIKE pattern with % and _ wildcards."""
    messages = read_table(spark, data_dir, "chat_log")
    return chat.find_patterns(messages, patterns, start, end, group, daily_batch)


def urgent_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each urgent message to the group's next message by another sender."""
    return chat.urgent_wait_times(read_table(spark, data_dir, "chat_log"))


def urgent_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay chat batches as a stream and return one alert per urgent or SLA-breaching message."""
    alerts = Alerts(spark, job_folder(spark, "alerts"))
    messages = read_table(spark, data_dir, "chat_log")
    replay(messages.drop(*_EXCLUDED_COLUMNS, "save_date"), "seq", alerts.follow)
    return alerts.read()


def predict_sla_breach(
    spark: SparkSession,
    data_dir: str,
    score_from: str = "2025-01-27",
    output: str | None = None,
) -> DataFrame:
    """Train on messages saved before `score_from` and predict SLA breach risk from that date on."""
    root = job_folder(spark, "breach-model", output)
    train_df, test_df = _split_by_date(
        read_table(spark, data_dir, "chat_log"), score_from
    )
    breach_risk.train_breach_model(train_df, root)
    predictions = breach_risk.with_breach_risk(test_df, root).select(
        "seq", "risk", "sla_breach"
    )
    scored = replace_table(predictions, f"{root}/risks")
    breach_risk.report_auc(scored, root)
    return scored.select("seq", "risk")


def suggest_message_tags(
    spark: SparkSession,
    data_dir: str,
    score_from: str = "2025-01-27",
    output: str | None = None,
) -> DataFrame:
    """Train on messages saved before `score_from` and predict tag probabilities from that date on."""
    root = job_folder(spark, "tag-model", output)
    train_df, test_df = _split_by_date(
        read_table(spark, data_dir, "chat_log"), score_from
    )
    tags.train_tag_model(train_df, root)
    return tags.tag_probabilities(test_df, root)


def _split_by_date(rows: DataFrame, day: str) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("save_date") < as_date(day)
    return rows.filter(is_before_cutoff), rows.filter(~is_before_cutoff)
