"""A fallback encoder for an unavailable sentence model, distilled from its existing embeddings.

A word's vector is the mean embedding of the messages containing it, minus the global mean. Words
that the model treats as related therefore get similar vectors even if they never co-occur, in any
language. An out-of-vocabulary word gets the mean of its character trigram vectors, and a trigram
gets the mean of the words containing it. Vectors are kept in DataFrames, so the vocabulary size is
not limited.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaylog.functions.text import or_empty, search_tokens
from quaylog.functions.vectors import has_direction, unit_vector
from quaylog.operators.columns import with_computed
from quaylog.search.encoders import Encoder, hashed_words
from quaylog.workspace import broadcast_if_fits, stored

# Smoothing pseudo-count of average messages added to each word. Shrinks rare words towards zero.
_PRIOR_MESSAGES = 3


def distilled_encoder(messages: DataFrame) -> Encoder:
    """Build an encoder that sums word vectors, learned in one scan of the bodies and embeddings.

    Falls back to feature hashing if no message has an embedding to learn from.
    """
    embedded = messages.filter(has_direction(F.col("embedding")))
    size_row = embedded.select(F.size("embedding")).first()
    if size_row is None:
        return hashed_words
    axes = [f"axis_{i}" for i in range(size_row[0])]
    sums = (F.sum(F.col("unit")[i]).alias(axis) for i, axis in enumerate(axes))
    # Add an empty sentinel word to every message so that its row holds the global totals.
    terms = F.array_append(F.array_distinct(search_tokens(or_empty(F.col("body")))), "")
    totals = stored(
        with_computed(embedded, unit=unit_vector(F.col("embedding")))
        .select(F.explode(terms).alias("word"), "unit")
        .groupBy("word")
        .agg(F.count("*").alias("seen"), *sums)
    )
    overall = totals.filter(F.col("word") == "").first()
    count = F.col("seen")
    centered_means = {
        axis: (F.col(axis) - count * (overall[axis] / overall.seen))
        / (count + _PRIOR_MESSAGES)
        for axis in axes
    }
    words = totals.filter(F.col("word") != "").withColumns(centered_means).drop("seen")
    by_trigram = words.withColumn("trigram", _explode_trigrams()).groupBy("trigram")
    trigrams = stored(by_trigram.agg(*(F.avg(axis).alias(axis) for axis in axes)))
    return partial(_encode, broadcast_if_fits(words), broadcast_if_fits(trigrams), axes)


def _explode_trigrams() -> Column:
    padded_word = F.concat(F.lit("<"), "word", F.lit(">"))
    return F.explode(F.regexp_extract_all(padded_word, F.lit("(?=(...))."), 1))


def _encode(
    words: DataFrame, trigrams: DataFrame, axes: list[str], rows: DataFrame, text: str
) -> DataFrame:
    """Encode each distinct text once, so that identical texts get identical vectors."""
    keyed = rows.withColumn("_digest", F.md5(or_empty(F.col(text))))
    texts = keyed.select("_digest", or_empty(F.col(text)).alias("text")).distinct()
    tokens = texts.select(
        "_digest", F.explode(search_tokens(F.col("text"))).alias("word")
    )
    oov = tokens.join(words, "word", "left_anti").withColumn(
        "trigram", _explode_trigrams()
    )
    scaled_axes = {axis: F.col(axis) / F.length("word") for axis in axes}
    oov_vectors = oov.join(trigrams, "trigram").withColumns(scaled_axes).drop("trigram")
    token_vectors = tokens.join(words, "word").unionByName(oov_vectors)
    sums = token_vectors.groupBy("_digest").agg(
        F.array(*map(F.sum, axes)).alias("_sum")
    )
    filled = keyed.join(sums, "_digest", "left").withColumn(
        "_sum", F.coalesce("_sum", F.array_repeat(F.lit(0.0), len(axes)))
    )
    return filled.select(*rows.columns, unit_vector(F.col("_sum")).alias("vector"))
