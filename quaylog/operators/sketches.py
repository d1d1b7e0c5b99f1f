"""Approximate chat keyword and sender metrics using mergeable, bounded-size sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaylog.functions.text import keywords
from quaylog.functions.times import period_containing
from quaylog.operators.chat_kpi import PERIODS

# 2^14 registers: a standard error of 0.8% in at most 16 KB.
HLL_PRECISION = 14


def daily_sketches(chat: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of keywords and senders per group and save date."""
    mentions = chat.select(
        "group_name",
        "save_date",
        "sender",
        F.posexplode_outer(keywords(F.col("message"))).alias("place", "keyword"),
    )
    # Add the sender once per message, with a prefix because sketches ignore empty strings.
    sender = F.when(F.coalesce("place", F.lit(0)) == 0, F.concat(F.lit(":"), "sender"))
    return mentions.groupBy("group_name", "save_date").agg(
        F.hll_sketch_agg("keyword", HLL_PRECISION).alias("keyword_sketch"),
        F.hll_sketch_agg(sender, HLL_PRECISION).alias("sender_sketch"),
    )


def distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate each group's distinct keywords and senders per period."""

    def estimate_distinct(sketch_col: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))

    bounds = F.array(
        *(period_containing(F.col("save_date"), period) for period in PERIODS)
    )
    by_period = sketches.select("*", F.inline(bounds)).groupBy(
        "period", "start_date", "group_name"
    )
    return by_period.agg(
        estimate_distinct("keyword_sketch").alias("distinct_keywords"),
        estimate_distinct("sender_sketch").alias("distinct_senders"),
    )


def frequent_keywords(
    chat: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Return the keywords that make up at least `min_share` of each month's occurrences.

    The result is approximate, but excludes keywords with a share below `min_share - max_error`.
    Each task builds one frequent-items sketch per month, and only the sketches are shuffled.
    """
    # With m counters, the error is at most 3.5 / m of the total; this keeps it under max_error / 2.
    num_counters = math.ceil(8 / max_error)
    max_items = math.ceil(1 / (min_share - max_error))
    mentions = chat.select(
        F.trunc("save_date", "month").alias("month_start"),
        F.explode(keywords(F.col("message"))).alias("keyword"),
    )
    monthly = mentions.groupBy("month_start").agg(
        F.expr(f"approx_top_k(keyword, {max_items}, {num_counters})").alias("leaders"),
        F.count("*").alias("total"),
    )
    candidates = monthly.select("month_start", "total", F.inline("leaders"))
    frequent = candidates.filter(
        F.col("count") >= F.col("total") * (min_share - max_error / 2)
    )
    return frequent.drop("total").toDF("month_start", "keyword", "occurrences")
