"""Normalize, deduplicate and search chat messages."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaylog.functions.filters import (
    Day,
    equals,
    has_tag,
    contains_like_pattern,
    within,
    in_date_range,
)
from quaylog.functions.text import (
    SLUG_STYLES,
    concat_length_prefixed,
    empty_to_null,
    or_empty,
)
from quaylog.functions.times import parse_date_and_time, seconds_between
from quaylog.operators.columns import encode_lists, select_existing, with_computed
from quaylog.operators.merges import last_per_key, salted_left_join, salt_column
from quaylog.workspace import materialize

BATCH_COLUMNS = ["seq", "group_name", "save_date", "save_period"]
MESSAGE_COLUMNS = [
    "msg_id",
    "msg_date",
    "msg_time",
    "sender",
    "sender_role",
    "message",
    "tags",
    "sla_breach",
    "attachments",
]

# Messages without an ID are fingerprinted by date, time, sender and this many leading characters.
FINGERPRINT_PREFIX_LENGTH = 64

_DISPLAY_COLUMNS = ["seq", "group_name", "msg_date", "msg_time", "sender", "message"]


def is_urgent() -> Column:
    """Check whether a message is tagged URGENT."""
    return has_tag(F.col("tags"), "URGENT")


def is_sla_breach() -> Column:
    """Check whether a message is flagged as an SLA breach."""
    return F.col("sla_breach").eqNullSafe(1)


def _fingerprint() -> Column:
    prefix = F.substring("message", 1, FINGERPRINT_PREFIX_LENGTH)
    parts = [F.col("msg_date"), F.col("msg_time"), F.col("sender"), prefix]
    return F.md5(concat_length_prefixed(*map(or_empty, parts)))


def message_key() -> Column:
    """Build the deduplication key from the group name and the message ID or fingerprint."""
    id_key = F.concat(F.lit("id:"), empty_to_null(F.col("msg_id")))
    group = F.col("group_name")
    return F.concat_ws(":", F.length(group), group, F.coalesce(id_key, _fingerprint()))


def normalize_chat(batch_df: DataFrame) -> DataFrame:
    """Conform a batch to the store schema: encode lists and fill missing columns, flags and IDs."""
    missing_cols = {
        name: F.lit("") for name in MESSAGE_COLUMNS if name not in batch_df.columns
    }
    padded_df = encode_lists(batch_df, "comma").withColumns(missing_cols)
    filled_cols = {
        "msg_id": F.coalesce(empty_to_null(F.col("msg_id")), _fingerprint()),
        "sla_breach": F.coalesce(F.col("sla_breach").try_cast("int"), F.lit(0)),
    }
    return select_existing(
        padded_df.withColumns(filled_cols), [*BATCH_COLUMNS, *MESSAGE_COLUMNS]
    )


def latest_versions(chat_df: DataFrame) -> DataFrame:
    """Deduplicate messages, keeping the latest row and adding copies and first_save_date."""
    aggregations = [
        F.count("*").alias("copies"),
        F.min("save_date").alias("first_save_date"),
    ]
    # Spark sorts the rows by key, which is much faster with a numeric hash as the first column.
    return last_per_key(
        chat_df, [F.xxhash64(message_key()), message_key()], ["seq"], *aggregations
    )


def filter_alerts(chat_df: DataFrame) -> DataFrame:
    """Return urgent or SLA-breach rows from a table or stream, with their message_key."""
    return chat_df.filter(is_urgent() | is_sla_breach()).select(
        message_key().alias("message_key"),
        *_DISPLAY_COLUMNS,
        is_urgent().alias("is_urgent"),
        is_sla_breach().alias("is_missed"),
    )


def filter_by_save_date(
    chat_df: DataFrame, start: Day | None, end: Day | None, group: str | None = None
) -> DataFrame:
    """Return rows saved from `start` to `end`, optionally filtered by exact group name."""
    in_range = in_date_range(F.col("save_date"), start, end)
    return chat_df.filter(in_range & equals(F.col("group_name"), group))


def find_keywords(
    chat_df: DataFrame,
    keywords: Sequence[str],
    start: Day,
    end: Day,
    group: str | None = None,
) -> DataFrame:
    """Return one row per message and case-insensitive literal match in a save date range."""
    lowercase_df = with_computed(
        filter_by_save_date(chat_df, start, end, group), _text=F.lower("message")
    )
    return _find_matches(
        lowercase_df, {k: F.col("_text").contains(F.lower(F.lit(k))) for k in keywords}
    )


def find_patterns(
    chat_df: DataFrame,
    patterns: Sequence[str],
    start: str,
    end: str,
    group: str | None = None,
    daily_batch: Day | None = None,
) -> DataFrame:
    """Return one row per message and matching wildcard pattern, comparing msg_date as a string.

    `daily_batch` restricts the search to daily batches saved on that date.
    """
    filtered_df = chat_df.filter(
        within(F.col("msg_date"), start, end) & equals(F.col("group_name"), group)
    )
    if daily_batch:
        filtered_df = filter_by_save_date(filtered_df, daily_batch, daily_batch).filter(
            F.col("save_period") == "daily"
        )
    conditions = {
        p: contains_like_pattern(F.col("message"), p, ignore_case=True)
        for p in patterns
    }
    return _find_matches(filtered_df, conditions)


def _find_matches(chat_df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Evaluate all keyword conditions in a single scan."""
    matches = F.array(
        *(
            F.when(condition, F.lit(keyword))
            for keyword, condition in conditions.items()
        )
    )
    keyword = F.explode(matches.cast("array<string>")).alias("keyword")
    return chat_df.select(keyword, *_DISPLAY_COLUMNS, "attachments").dropna(
        subset=["keyword", "message"]
    )


def slug_collisions(chat_df: DataFrame) -> DataFrame:
    """Return each group's slug in every style and the number of groups that share it."""
    groups_df = materialize(chat_df.select("group_name").distinct())
    slug_structs = [
        F.struct(
            F.lit(style).alias("style"), slugify(F.col("group_name")).alias("slug")
        )
        for style, slugify in SLUG_STYLES.items()
    ]
    slugs_df = groups_df.select("group_name", F.inline(F.array(*slug_structs)))
    slug_counts_df = slugs_df.groupBy("style", "slug").agg(
        F.count("*").alias("groups_sharing")
    )
    joined_df = salted_left_join(
        slugs_df, slug_counts_df, ["style", "slug"], spread_by="group_name"
    )
    return joined_df.select("group_name", "style", "slug", "groups_sharing")


def urgent_wait_times(chat_df: DataFrame) -> DataFrame:
    """Compute the time from each urgent message until a different sender posts in its group."""
    sent_at = parse_date_and_time(F.col("msg_date"), F.col("msg_time"))
    messages_df = with_computed(chat_df.filter(F.col("sender") != ""), sent_at=sent_at)
    messages_df = messages_df.filter(F.col("sent_at").isNotNull()).withColumn(
        "salt", salt_column(messages_df, "seq")
    )
    urgent_df = messages_df.filter(is_urgent()).select(
        "seq", "group_name", "sent_at", "sender", "salt"
    )
    joined_df = urgent_df.join(
        _next_speakers(messages_df), ["group_name", "sent_at", "salt"]
    )
    is_same_sender = F.col("sender") == F.col("next_sender")
    answered_at = F.when(is_same_sender, F.col("other_at")).otherwise(F.col("next_at"))
    wait_minutes = (seconds_between(F.col("sent_at"), answered_at) / 60).cast("bigint")
    return joined_df.select(
        "seq",
        "group_name",
        "sent_at",
        answered_at.alias("answered_at"),
        wait_minutes.alias("wait_minutes"),
    )


def _next_speakers(messages_df: DataFrame) -> DataFrame:
    """Look up the activity after each minute with urgent messages, with one row per salt.

    next_at is the group's next active minute, next_sender is its sender (null if there are
    several), and other_at is the first later minute with a different sender. The window has one
    row per minute, so its size is bounded by the time range regardless of message volume.
    """
    only_sender = F.when(F.min("sender") == F.max("sender"), F.min("sender"))
    minutes_df = messages_df.groupBy("group_name", "sent_at").agg(
        only_sender.alias("only_sender"),
        F.collect_set(F.when(is_urgent(), F.col("salt"))).alias("salts"),
    )

    desc_window = Window.partitionBy("group_name").orderBy(F.desc("sent_at"))
    is_same_sender = F.col("only_sender") == F.lead("only_sender").over(desc_window)
    turns_df = minutes_df.withColumn(
        "turn_at", F.when(is_same_sender, None).otherwise(F.col("sent_at"))
    )
    after_next_window = desc_window.rowsBetween(Window.unboundedPreceding, -2)
    next_activity_df = turns_df.select(
        "group_name",
        "sent_at",
        F.lag("sent_at").over(desc_window).alias("next_at"),
        F.lag("only_sender").over(desc_window).alias("next_sender"),
        F.min("turn_at").over(after_next_window).alias("other_at"),
        "salts",
    )
    return next_activity_df.withColumn("salt", F.explode("salts"))
