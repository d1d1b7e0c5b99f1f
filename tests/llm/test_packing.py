"""Exact round-trip tests for tokenization, best-fit packing and sequence assembly."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quaylog.llm import queries
from quaylog.llm.packing import (
    OpenWindows,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from quaylog.llm.tokenizing import (
    ID_TYPE,
    WordEncoder,
    token_ids,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    make_documents,
    make_prose,
    with_clashing_columns,
)
from tests.support import collect_as_dicts, rows

FRAGMENTS = [
    *"JjÉéßİΣ.,?'~7 \n\xa0\u030c",
    "The",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
]


def whole_text_ids(tokenizer_name: str, texts: list[str | None]) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [np.array([*encoding.ids, 2], ID_TYPE) for encoding in encodings]


@given(
    st.integers(1, 20).flatmap(
        lambda w: st.tuples(st.just(w), st.lists(st.integers(1, w)))
    )
)
def test_places_each_piece_in_best_fit_window(case):
    window_size, lengths = case
    windows = OpenWindows(window_size)
    used = Counter()
    for length in lengths:
        window_id, offset = windows.place(length)
        best_fill = max(
            (fill for fill in used.values() if fill + length <= window_size), default=0
        )
        assert offset == used[window_id] == best_fill
        used[window_id] += length


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_whole_text_encoding(spark, name, by_word):
    texts = [*EDGE_CASE_TEXTS, make_prose(1, 3000), "x" * 20_000, "\u3000 \u2003"]
    ids = token_ids(spark, "text", resolve_tokenizer_path(name), 2, by_word)
    actual = rows(make_documents(spark, texts).select(ids))
    assert actual == [
        (expected_ids.tobytes(),) for expected_ids in whole_text_ids(name, texts)
    ]


@pytest.fixture(scope="module")
def both_ways():
    """Return a check that per-word and whole-text ids match, reusing one encoder across calls."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    word_encoder = WordEncoder(tokenizer)

    def assert_encodings_match(texts: list[str]) -> None:
        actual = [
            np.frombuffer(ids, ID_TYPE).tolist()
            for ids in word_encoder(pa.array(texts)).tolist()
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    return assert_encodings_match


def test_word_encoding_matches_whole_text_for_latin_characters(both_ways):
    both_ways([f"{c} a{c}. {c}Bc, A{c}{c}?! .{c}" for c in map(chr, range(0x400))])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)), min_size=1))
def test_word_encoding_matches_whole_text_for_case_punctuation_and_accents(
    both_ways, texts
):
    both_ways(["".join(fragments) for fragments in texts])


def test_word_encoding_rejects_tokenizer_with_cross_word_context(spark):
    with pytest.raises(ValueError, match="word by word"):
        token_ids(
            spark, "text", resolve_tokenizer_path("byte_bpe_50k.json"), 2, by_word=True
        )


def test_packed_sequences_round_trip_all_documents(spark):
    lengths = [
        0,
        1,
        16,
        32,
        33,
        1000,
        7,
        7,
        *np.random.default_rng(0).integers(1, 40, 200),
    ]
    ids = [np.arange(n, dtype=ID_TYPE) + 2000 * int(n) for n in lengths]
    input_rows = [
        (None if n == 1 else int(n), tokens.tobytes())
        for n, tokens in zip(lengths, ids)
    ]
    docs = spark.createDataFrame([*input_rows, (-1, None)], "doc_id long, ids binary")
    packed_df = pack_pieces(split_into_pieces(docs, 16), 16, shard_pieces=100)
    sequences = {
        row["sequence_id"]: row
        for row in collect_as_dicts(assemble_sequences(packed_df, 16, 9))
    }

    recovered = Counter()
    for piece in collect_as_dicts(packed_df):
        sequence_tokens = np.frombuffer(sequences[piece["sequence_id"]]["ids"], ID_TYPE)
        piece_tokens = sequence_tokens[
            piece["offset"] : piece["offset"] + piece["length"]
        ]
        assert (
            piece_tokens.tobytes() == piece["ids"]
            and piece_tokens[0] % 2000 == piece["start"]
        )
        assert piece["length"] == min(16, piece["doc_tokens"] - piece["start"])
        recovered.update(piece_tokens.tolist())
    assert recovered == Counter(np.concatenate(ids).tolist())
    for row in sequences.values():
        padding = np.frombuffer(row["ids"], ID_TYPE)[row["n_tokens"] :].tolist()
        assert padding == (
            [] if row["n_tokens"].bit_count() == 1 else [9] * (16 - row["n_tokens"])
        )
    assert sum(row["n_tokens"] for row in sequences.values()) == sum(lengths)

    repacked_df = pack_pieces(
        split_into_pieces(docs.repartition(5), 16), 16, shard_pieces=100
    )
    assert Counter(rows(repacked_df)) == Counter(rows(packed_df))


def test_preserves_extra_columns_and_handles_empty_input(spark):
    result_columns = "ids", "start", "length", "doc_tokens", "sequence_id", "offset"
    for texts in (["x"], []):
        docs = with_clashing_columns(make_documents(spark, texts), *result_columns)
        ids = token_ids(
            spark,
            "text",
            resolve_tokenizer_path(queries.PACKING_TOKENIZER),
            2,
            by_word=True,
        )
        actual = collect_as_dicts(
            pack_pieces(split_into_pieces(docs.withColumn("ids", ids)))
        )
        assert len(actual) == len(texts)
        assert_passed_through(actual, *result_columns)
