"""Score candidate person names using corpus-wide usage statistics.

A (given, family) pair is accepted as a name if the following terms sum to at least 0.75:

- a context score from -2 (always like "in X Y" or "the X Y") to 2 (always "met X Y" or "X Y said")
- 2 if it matches the local part of an e-mail address
- 1 for each part that has the same role in a known, titled or otherwise accepted name
- minus the family name's lower-case usage ratio, and minus twice the given name's
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylog.llm import names
from quaylog.llm.texts import iter_slices, split_words
from quaylog.workspace import broadcast_if_fits, stored

MIN_SCORE = 0.75

_NAME_PAIR_COLUMNS = ["given", "family"]
_PUNCTUATION = ".,;:!?()[]\"'“”‘’«»"


def filter_confirmed_mentions(findings: DataFrame, texts: DataFrame) -> DataFrame:
    """Keep findings that are already confirmed (no name pair) or score as a name in `texts`.

    `findings` should already be materialised.
    """
    confirmed = findings.filter(F.col("given").isNull())
    candidates = findings.filter(F.col("given").isNotNull())
    if candidates.isEmpty():
        return confirmed
    scored_pairs = stored(_score_pairs(candidates, confirmed, texts))
    known_names = confirmed.filter(F.col("kind").endswith("_name")).select(
        "kind", "value"
    )
    inferred_names = _explode_name_parts(
        _filter_name_pairs(scored_pairs, known_names)
    ).select("kind", "value")
    accepted = broadcast_if_fits(
        stored(_filter_name_pairs(scored_pairs, known_names.union(inferred_names)))
    )
    return confirmed.unionByName(
        candidates.join(accepted, _NAME_PAIR_COLUMNS, "left_semi")
    )


def _score_pairs(
    candidates: DataFrame, confirmed: DataFrame, texts: DataFrame
) -> DataFrame:
    """Compute each pair's base score, excluding the bonus for known name parts."""
    pairs = candidates.groupBy(*_NAME_PAIR_COLUMNS).agg(
        F.zeroifnull(F.avg(F.nullifzero("context"))).alias("context")
    )
    ratios = _compute_lowercase_ratios(
        _explode_name_parts(candidates.filter(F.col("context").isNotNull())), texts
    )
    weight = F.when(F.col("kind") == "given_name", 2).otherwise(1)
    penalties = (
        _explode_name_parts(pairs)
        .join(ratios, "value", "left")
        .groupBy(*_NAME_PAIR_COLUMNS, "context")
        .agg(F.sum(weight * F.coalesce("share", F.lit(1.0))).alias("doubt"))
    )
    local_part = F.regexp_replace(
        F.substring_index("value", "@", 1), r"\P{L}", ""
    ).alias("mailbox")
    local_parts = (
        confirmed.filter(F.col("kind") == "email").select(local_part).distinct()
    )
    features = penalties.join(
        local_parts, F.concat(*_NAME_PAIR_COLUMNS) == F.col("mailbox"), "left"
    )
    score = (
        2 * F.col("context")
        + 2 * F.col("mailbox").isNotNull().cast("int")
        - F.col("doubt")
    )
    return features.select(*_NAME_PAIR_COLUMNS, score.alias("score"))


def _filter_name_pairs(scored_pairs: DataFrame, known_names: DataFrame) -> DataFrame:
    """Return the pairs that reach MIN_SCORE after adding one point per known name part."""
    is_common_name = (F.col("kind") == "given_name") & F.col("value").isin(
        *names.GENDER_OF_NAME
    )
    bonus = (is_common_name | F.col("known").isNotNull()).cast("int")
    return (
        _explode_name_parts(scored_pairs)
        .join(
            known_names.distinct().withColumn("known", F.lit(True)),
            ["kind", "value"],
            "left",
        )
        .groupBy(*_NAME_PAIR_COLUMNS)
        .agg((F.max("score") + F.sum(bonus)).alias("score"))
        .filter(F.col("score") >= MIN_SCORE)
        .select(*_NAME_PAIR_COLUMNS)
    )


def _explode_name_parts(pairs: DataFrame) -> DataFrame:
    """Explode each pair into a given-name and a family-name row, with kind and value columns."""
    parts = (
        F.struct(F.lit(f"{c}_name").alias("kind"), F.col(c).alias("value"))
        for c in _NAME_PAIR_COLUMNS
    )
    return pairs.drop("kind", "value").select("*", F.inline(F.array(*parts)))


def _compute_lowercase_ratios(capitalised: DataFrame, texts: DataFrame) -> DataFrame:
    """Compute each value's lower-case ratio from its counts in `texts` and in `capitalised`."""
    upper_counts = capitalised.groupBy("value").agg(F.count("*").alias("upper"))
    partial_counts = texts.mapInArrow(_count_words, "value string, lower long")
    lower_counts = partial_counts.groupBy("value").agg(F.sum("lower").alias("lower"))
    ratio = F.zeroifnull(F.col("lower") / (F.col("lower") + F.col("upper")))
    return upper_counts.join(lower_counts, "value", "left").select(
        "value", ratio.alias("share")
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in iter_slices(batch["text"] for batch in batches):
        words, counts = (
            pc.utf8_trim(split_words(texts)[0], _PUNCTUATION).value_counts().flatten()
        )
        yield pa.record_batch([words.cast(pa.string()), counts], ["value", "lower"])
