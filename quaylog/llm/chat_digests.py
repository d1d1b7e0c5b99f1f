"""Digests for round-trip validation of formatted conversations against their source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaylog.llm.chat_format import extract_loss_texts, parse_turns


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute counts and digests per conversation, using only the formatted text and loss mask.

    SHA-256 needs a single value, so this is the only place where segments are reassembled.
    """
    text = F.col("formatted")
    is_split = F.col("is_cut")
    loss_text = F.array_join(extract_loss_texts(text, F.col("loss_spans")), "")
    segments_df = formatted_df.withColumn("loss", loss_text)
    merged_df = (
        segments_df.filter(is_split)
        .groupBy("conv_id")
        .agg(*map(_concat_segments, ["formatted", "loss"]))
    )
    conversations_df = (
        segments_df.filter(~is_split)
        .select("conv_id", "formatted", "loss")
        .union(merged_df)
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return conversations_df.withColumn("turns", parse_turns(text)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length(text).cast("long").alias("formatted_chars"),
    )


def _concat_segments(name: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct("segment", name)))[name], ""
    )
