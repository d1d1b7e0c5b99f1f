"""Compute chat KPIs for all groups: message counts, top keywords and top senders per period.

A single scan produces partial counts: for each key, one message count row, one row per sender
and one row per term. Partial counts are additive across days or micro-batches, and every report
metric is derived from them without a join.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaylog.functions.filters import Day, as_date
from quaylog.functions.lists import coalesce_to_empty_array
from quaylog.functions.text import keywords, words
from quaylog.functions.times import parse_date, period_containing, period_starting_at
from quaylog.operators.chat import is_urgent, filter_by_save_date
from quaylog.operators.columns import with_computed
from quaylog.operators.merges import salted_left_join
from quaylog.operators.ranking import top_n
from quaylog.workspace import materialize

Tokenizer = Callable[[Column], Column]

PERIODS = ("weekly", "monthly")
PERIOD_KEYS = ["period", "start_date", "end_date", "group_name"]
COUNT_COLUMNS = ["total_messages", "urgent_count", "sla_breach_count"]
TOP_LIST_LENGTH = 5

# Values of the kind column in partial counts.
_MESSAGE, _SENDER, _TERM = range(3)


def compute_partial_counts(
    chat_df: DataFrame, keys: Sequence[str], tokenizer: Tokenizer | None = keywords
) -> DataFrame:
    """Aggregate chat rows into partial counts. Without a tokenizer, message text is not read."""
    items = F.array(F.lit(""), "sender")
    if tokenizer:
        items = F.concat(items, coalesce_to_empty_array(tokenizer(F.col("message"))))
    flagged_df = chat_df.withColumn("urgent", is_urgent())
    mentions_df = flagged_df.select(
        *keys, "urgent", "sla_breach", F.posexplode(items).alias("at", "item")
    )
    kind = F.least("at", F.lit(_TERM)).alias("kind")
    return (
        mentions_df.filter(F.col("item").isNotNull())
        .groupBy(*keys, kind, "item")
        .agg(
            F.count("*").alias("mentions"),
            F.count_if("urgent").alias("urgent"),
            F.sum("sla_breach").alias("breaches"),
        )
    )


def merge_partial_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum partial counts by key, kind and item."""
    sums = (F.sum(name).alias(name) for name in ("mentions", "urgent", "breaches"))
    return counts_df.groupBy(*keys, "kind", "item").agg(*sums)


def summarize(
    counts_df: DataFrame, keys: Sequence[str], n: int = TOP_LIST_LENGTH
) -> DataFrame:
    """Return message, urgent and breach counts and the top `n` keywords and senders per key."""
    kind = F.col("kind")

    def sum_message_metric(col_name: str) -> Column:
        return F.coalesce(F.sum(F.when(kind == _MESSAGE, F.col(col_name))), F.lit(0))

    def format_top_items(item_kind: int) -> Column:
        entries = F.collect_list(F.when(kind == item_kind, F.struct("rank", "item")))
        return F.array_join(F.sort_array(entries)["item"], ", ")

    top_items_df = top_n(counts_df, [*keys, "kind"], [F.desc("mentions"), "item"], n)
    return top_items_df.groupBy(*keys).agg(
        sum_message_metric("mentions").alias("total_messages"),
        sum_message_metric("urgent").alias("urgent_count"),
        sum_message_metric("breaches").alias("sla_breach_count"),
        format_top_items(_TERM).alias("top_keywords"),
        format_top_items(_SENDER).alias("top_senders"),
    )


def chat_kpi(
    chat_df: DataFrame,
    keys: Sequence[str],
    tokenizer: Tokenizer = keywords,
    n: int = TOP_LIST_LENGTH,
) -> DataFrame:
    """Compute message, urgent and breach counts, top_keywords and top_senders per key."""
    return summarize(compute_partial_counts(chat_df, keys, tokenizer), keys, n)


def range_kpi(chat_df: DataFrame, start: Day, end: Day) -> DataFrame:
    """Compute chat KPIs per group over a save date range, with zeros for inactive groups."""
    active_kpi_df = chat_kpi(filter_by_save_date(chat_df, start, end), ["group_name"])
    return _fill_missing_keys(chat_df.select("group_name").distinct(), active_kpi_df)


def period_kpi(
    chat_df: DataFrame,
    periods: Sequence[str],
    start: Day | None = None,
    group: str | None = None,
) -> DataFrame:
    """Compute "weekly" and "monthly" chat KPIs by save date for active groups.

    With `start`, only periods beginning on that date are included: seven days from any weekday, or
    the rest of the month. If `group` is also given, its rows are returned even if it was inactive.
    """
    filtered_df = filter_by_save_date(chat_df, start, None, group)
    if not start:
        return _aggregate_by_period(filtered_df, "save_date", periods, keywords)
    bounds = F.array(
        *(period_starting_at(F.lit(as_date(start)), period) for period in periods)
    )
    in_range_df = filtered_df.filter(
        F.col("save_date") <= F.array_max(bounds["end_date"])
    )
    by_period_df = in_range_df.select("*", F.inline(bounds)).filter(
        F.col("save_date") <= F.col("end_date")
    )
    kpi_df = chat_kpi(by_period_df, PERIOD_KEYS)
    if not group:
        return kpi_df
    requested_keys_df = chat_df.sparkSession.range(1).select(
        F.inline(bounds), F.lit(group).alias("group_name")
    )
    return _fill_missing_keys(requested_keys_df, kpi_df)


def period_kpi_by_message_date(
    chat_df: DataFrame,
    periods: Sequence[str] = PERIODS,
    as_of: Day | None = None,
    group: str | None = None,
) -> DataFrame:
    """Compute counts and top words (in any writing system) per period, based on message date.

    With `as_of`, only periods containing that date are included.
    """
    filtered_df = filter_by_save_date(chat_df, None, None, group)
    if as_of:
        as_of_date = F.lit(as_date(as_of))
        min_date, max_date = (
            F.date_add(as_of_date, offset).cast("string") for offset in (-30, 30)
        )
        filtered_df = filtered_df.filter(F.col("msg_date").between(min_date, max_date))
    dated_df = with_computed(filtered_df, sent_on=parse_date(F.col("msg_date"))).dropna(
        subset="sent_on"
    )
    kpi_df = _aggregate_by_period(dated_df, "sent_on", periods, words).drop(
        "top_senders"
    )
    return (
        kpi_df.filter(as_of_date.between(F.col("start_date"), F.col("end_date")))
        if as_of
        else kpi_df
    )


def _aggregate_by_period(
    chat_df: DataFrame, date_col: str, periods: Sequence[str], tokenizer: Tokenizer
) -> DataFrame:
    """Count each row once in a bucket of dates sharing the same periods, then roll up by period."""

    def get_period_starts(col_name: str) -> Column:
        return F.array(
            *(
                period_containing(F.col(col_name), period)["start_date"]
                for period in periods
            )
        )

    bucketed_df = chat_df.withColumn("start", F.array_max(get_period_starts(date_col)))
    keys = ["group_name", "start"]
    period_index = F.lit(0)
    counts_df = compute_partial_counts(bucketed_df, keys, tokenizer)
    if len(periods) > 1:
        keys = [*keys, "which"]
        period_index = F.col("which")
        exploded_starts = F.posexplode(get_period_starts("start")).alias(
            "which", "start"
        )
        counts_df = merge_partial_counts(
            counts_df.select(exploded_starts, *counts_df.drop("start").columns), keys
        )
    bounds = F.array(
        *(period_starting_at(F.col("start"), period) for period in periods)
    )[period_index]
    return (
        summarize(counts_df, keys)
        .select(F.inline(F.array(bounds)), "*")
        .drop("start", "which")
    )


def _fill_missing_keys(keys_df: DataFrame, kpi_df: DataFrame) -> DataFrame:
    joined_df = keys_df.join(kpi_df, keys_df.columns, "left")
    return joined_df.fillna(0).fillna("", ["top_keywords", "top_senders"])


def week_over_week(chat_df: DataFrame) -> DataFrame:
    """Compute each group's weekly counts, week-over-week changes and rank by breach count."""
    weekly_df = materialize(
        chat_df.groupBy(
            "group_name", F.trunc("save_date", "week").alias("start_date")
        ).agg(
            F.count("*").alias("total_messages"),
            F.count_if(is_urgent()).alias("urgent_count"),
            F.sum(F.coalesce("sla_breach", F.lit(0))).alias("sla_breach_count"),
        )
    )
    group_window = Window.partitionBy("group_name").orderBy("start_date")
    has_previous_week = F.lag("start_date").over(group_window) == F.date_sub(
        "start_date", 7
    )
    changes = {
        change_col: F.col(count_col)
        - F.when(has_previous_week, F.lag(count_col).over(group_window)).otherwise(0)
        for change_col, count_col in zip(
            ["message_change", "urgent_change", "breach_change"], COUNT_COLUMNS
        )
    }

    # Rank the distinct breach counts: each week has few of them, regardless of the group count.
    rank_keys = ["start_date", "sla_breach_count"]
    rank_window = Window.partitionBy("start_date").orderBy(F.desc("sla_breach_count"))
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    ranks_df = (
        weekly_df.groupBy(*rank_keys)
        .count()
        .select(*rank_keys, rank.alias("breach_rank"))
    )
    ranked_df = salted_left_join(
        weekly_df.withColumns(changes), ranks_df, rank_keys, spread_by="group_name"
    )
    return ranked_df.select(
        "group_name", "start_date", *COUNT_COLUMNS, *changes, "breach_rank"
    )
