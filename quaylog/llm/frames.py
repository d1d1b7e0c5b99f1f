"""DataFrame helpers shared by the operators."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def document_key() -> Column:
    """Build a composite key that tolerates null or duplicate doc_ids. Identical rows share a key."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def passthrough_columns(df: DataFrame, output_cols: Iterable[str]) -> list[Column]:
    """Return all columns except those named in `output_cols` (case-insensitive)."""
    excluded = {name.lower() for name in output_cols}
    passthrough = (name for name in df.columns if name.lower() not in excluded)
    return [F.col("`" + name.replace("`", "``") + "`") for name in passthrough]


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add a struct's fields as columns, evaluating it only once regardless of downstream use."""
    return df.select(
        *passthrough_columns(df, field_names), F.inline(F.array(struct_col))
    )


def recount_chars(docs: DataFrame) -> DataFrame:
    """Recompute n_chars from the text, if that column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
