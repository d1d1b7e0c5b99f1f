"""Whole-token keyword search, by scanning message bodies or by using an inverted index.

A request's q consists of alternatives joined by OR. An alternative requires all of its terms, each
a word, a prefix* or a "phrase"; a term after NOT must be absent. A word containing punctuation,
such as ZK-35, is treated as a phrase of its tokens.

Both strategies match requests to messages with an equi-join on words, so the cost scales with the
number of shared words rather than with the cross product of requests and messages.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaylog.functions.text import empty_to_null, search_tokens
from quaylog.operators.columns import with_computed
from quaylog.workspace import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    fits_in_bytes,
    materialize,
)

POSTINGS_SCHEMA = "term string, row_id bigint, group_name string, positions array<int>"

# Maximum number of words and prefixes to push down as a filter on the index scan.
_MAX_PUSHED_WORDS, _MAX_PUSHED_PREFIXES = 2000, 50

# Sentinel word that matches every body. Alternatives with only NOT terms use it as their join key.
_MATCH_ALL_KEY = ""


def build_postings(messages: DataFrame) -> DataFrame:
    """Build the inverted index, sorted by term, with the token positions per term and message."""
    partitioned = _explode_term_positions(messages).repartitionByRange("term", "row_id")
    grouped = partitioned.groupBy("term", "row_id", "group_name")
    postings = grouped.agg(F.sort_array(F.collect_list("position")).alias("positions"))
    return postings.sortWithinPartitions("term", "row_id")


def find_matches_in_bodies(
    messages: DataFrame,
    requests: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return query_id and the columns of every message matching a request's q and group_name.

    Requests are broadcast if they are small enough, which avoids shuffling the messages. Each
    message is then checked only against the alternatives whose anchor word it contains.
    """
    alternatives = materialize(_parse_alternatives(requests))
    if not fits_in_bytes(alternatives, max_broadcast_bytes):
        matches = _match_by_position(
            messages, _explode_term_positions(messages), alternatives
        )
        return matches.join(messages, "row_id").select("query_id", *messages.columns)

    anchored = alternatives.select("*", F.inline(F.array(_anchor_word(F.col("terms")))))
    prefix_length = _min_prefix_length(anchored)
    bodies = messages.filter(F.col("body").isNotNull())
    tokenized = with_computed(bodies, tokens=search_tokens(F.col("body")))
    keys = [F.lit([_MATCH_ALL_KEY]), F.col("tokens")]
    if prefix_length:
        keys.append(
            F.transform("tokens", lambda token: _prefix_key(token, prefix_length))
        )
    spaced = F.concat_ws(" ", F.lit(""), "tokens", F.lit(""))
    keyed = tokenized.withColumns(
        {"spaced": spaced, "keys": F.array_distinct(F.concat(*keys))}
    )
    candidates = keyed.withColumn("key", F.explode_outer("keys")).join(
        F.broadcast(anchored.withColumn("key", _word_join_key(prefix_length))), "key"
    )

    def matches_all_terms(terms: Column) -> Column:
        return F.forall(
            terms, lambda term: F.contains("spaced", term.needle) != term.negated
        )

    # Deduplicate by keeping only a message's first matching alternative. Keep this predicate out of
    # the join, where it would disable codegen and cause each text to be copied once per key.
    is_match = matches_all_terms(F.col("terms")) & ~F.exists(
        "earlier", matches_all_terms
    )
    evaluated = with_computed(
        candidates.filter(_matches_group_filter()), is_match=is_match
    )
    return evaluated.filter("is_match").select("query_id", *messages.columns)


def find_matches_in_index(
    messages: DataFrame, index: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return query_id and row_id of each match, searching the inverted index instead of bodies."""
    positions = index.select(
        "row_id", "group_name", F.explode("positions").alias("position"), "term"
    )
    return _match_by_position(messages, positions, _parse_alternatives(requests))


def _parse_alternatives(requests: DataFrame) -> DataFrame:
    """Parse requests into query_id, wanted_group, alternative, terms and earlier alternatives.

    A term's needle is the substring to search for in a space-delimited, space-padded token string.
    """

    def parse_term(lexeme: Column, index: Column) -> Column:
        preceding = F.slice("pieces", F.lit(1), index)
        tokens = F.when(~lexeme.isin("OR", "NOT"), search_tokens(lexeme))
        suffix = F.when(~lexeme.endswith("*"), "")
        return F.struct(
            (index - F.size(F.array_remove(preceding, "OR"))).alias("ors_before"),
            F.get("pieces", index - 1).eqNullSafe("NOT").alias("negated"),
            tokens.alias("tokens"),
            F.concat_ws(" ", F.lit(""), tokens, suffix).alias("needle"),
        )

    def get_alternative_terms(or_count: Column) -> Column:
        return F.filter("terms", lambda term: term.ors_before == or_count)

    lexemes = F.regexp_extract_all("q", F.lit(r'(?U)"[^"]*"\*?|[^\s"]+'), 0)
    terms = F.filter(
        F.transform("pieces", parse_term), lambda term: F.array_size(term.tokens) > 0
    )
    grouped = F.transform(F.array_distinct("terms.ors_before"), get_alternative_terms)
    parsed = requests.withColumn("pieces", lexemes).withColumn("terms", terms)
    alternatives = with_computed(parsed, grouped=grouped).select(
        "query_id",
        empty_to_null(F.col("group_name")).alias("wanted_group"),
        "grouped",
        F.posexplode("grouped").alias("alternative", "terms"),
    )
    earlier = F.slice("grouped", F.lit(1), F.col("alternative"))
    return alternatives.withColumn("earlier", earlier).drop("grouped")


def _term_tokens(terms: Column) -> Column:
    """Flatten terms into one (place, negated, length, offset, word, is_prefix) struct per token."""

    def expand_term(term: Column, term_index: Column) -> Column:
        length = F.size(term.tokens)
        return F.transform(
            term.tokens,
            lambda word, offset: F.struct(
                term_index.alias("place"),
                term.negated.alias("negated"),
                length.alias("length"),
                offset.alias("offset"),
                word.alias("word"),
                ((offset == length - 1) & ~term.needle.endswith(" ")).alias(
                    "is_prefix"
                ),
            ),
        )

    match_all_term = F.named_struct(
        *map(
            F.lit,
            [
                "ors_before",
                0,
                "negated",
                False,
                "tokens",
                [_MATCH_ALL_KEY],
                "needle",
                " ",
            ],
        )
    )
    all_negated = F.array_min(terms.negated)
    effective_terms = F.when(
        all_negated, F.array_append(terms, match_all_term)
    ).otherwise(terms)
    return F.flatten(F.transform(effective_terms, expand_term))


def _anchor_word(terms: Column) -> Column:
    """Return the longest required word, which is assumed to be the most selective."""
    required = F.filter(_term_tokens(terms), lambda token: ~token.negated)
    by_length = F.transform(
        required, lambda x: F.struct(F.length(x.word), x.alias("word"))
    )
    return F.array_max(by_length)["word"]


def _min_prefix_length(words: DataFrame) -> int:
    return words.filter("is_prefix").agg(F.min(F.length("word"))).first()[0] or 0


def _prefix_key(word: Column | str, length: int) -> Column:
    return F.concat(F.substring(word, 1, length), F.lit("*"))


def _word_join_key(prefix_length: int) -> Column:
    """Build the join key: a whole word as is, or a prefix truncated to the shortest prefix length."""
    return F.when(F.col("is_prefix"), _prefix_key("word", prefix_length)).otherwise(
        F.col("word")
    )


def _matches_group_filter() -> Column:
    return F.col("wanted_group").isNull() | (
        F.col("wanted_group") == F.col("group_name")
    )


def _explode_term_positions(messages: DataFrame) -> DataFrame:
    tokens = F.posexplode(search_tokens(F.col("body"))).alias("position", "term")
    return messages.select("row_id", "group_name", tokens)


def _match_by_position(
    messages: DataFrame, positions: DataFrame, alternatives: DataFrame
) -> DataFrame:
    """Find matches by joining query words to token positions and counting fully matched terms."""
    required = F.greatest(
        F.size(F.array_remove("terms.negated", True)), F.lit(1)
    ).alias("required")
    token_cols = F.inline(_term_tokens(F.col("terms")))
    words = alternatives.select(
        "query_id", "wanted_group", "alternative", required, token_cols
    )
    words = broadcast_if_small(words)
    bodies = messages.filter(F.col("body").isNotNull()).select("row_id", "group_name")
    match_all_rows = bodies.withColumns(
        {"position": F.lit(0), "term": F.lit(_MATCH_ALL_KEY)}
    )
    positions = positions.unionByName(match_all_rows).filter(
        _term_pushdown_filter(words)
    )

    prefix_len = _min_prefix_length(words)
    keyed = positions.withColumn(
        "key", F.explode(F.array("term", _prefix_key("term", prefix_len)))
    )
    joined = keyed.join(words.withColumn("key", _word_join_key(prefix_len)), "key")
    hits = joined.filter(F.startswith("term", "word") & _matches_group_filter())

    # A single shuffle on row_id covers all three aggregations and avoids skew from frequent terms.
    group_keys = ["row_id", "query_id", "alternative", "required"]
    start = (F.col("position") - F.col("offset")).alias("start")
    starts = hits.select(*group_keys, "place", "negated", "length", start).repartition(
        "row_id"
    )
    term_matches = (
        starts.groupBy(*starts.columns)
        .count()
        .filter(F.col("count") == F.col("length"))
    )
    term_counts = term_matches.groupBy(*group_keys).agg(
        F.count_distinct("place").alias("terms"), F.some("negated").alias("excluded")
    )
    matches = term_counts.filter(
        (F.col("terms") == F.col("required")) & ~F.col("excluded")
    )
    return matches.select("query_id", "row_id").distinct()


def _term_pushdown_filter(words: DataFrame) -> Column:
    """Build a term filter for Parquet predicate pushdown, or a no-op if there are too many words."""
    collected = words.select("word", "is_prefix").distinct().take(_MAX_PUSHED_WORDS + 1)
    prefixes = [word for word, is_prefix in collected if is_prefix]
    if len(collected) > _MAX_PUSHED_WORDS or len(prefixes) > _MAX_PUSHED_PREFIXES:
        return F.lit(True)
    term = F.col("term")
    return reduce(
        or_, map(term.startswith, prefixes), term.isin([word for word, _ in collected])
    )
