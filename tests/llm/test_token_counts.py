"""Tests for the longest-match automaton against a reference greedy tokenizer."""

from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from quaylog.llm import queries
from quaylog.llm.texts import WordCache
from quaylog.llm.token_counts import (
    UNKNOWN,
    LongestMatchTrie,
    count_tokens,
    read_vocabulary,
)
from quaylog.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    make_documents,
    make_prose,
    with_clashing_columns,
)
from tests.support import collect_as_dicts, rows

RESULT_COLUMNS = "n_words", "n_tokens", "n_unknown_words"


def count_greedy_tokens(vocabulary: set[bytes], word: bytes) -> int:
    text, start, n_tokens = b" " + word, 0, 0
    while start < len(text):
        ends = range(min(start + 130, len(text)), start, -1)
        if not (
            start := next((end for end in ends if text[start:end] in vocabulary), 0)
        ):
            return UNKNOWN
        n_tokens += 1
    return n_tokens


def counts(vocabulary: set[bytes], text: str | None) -> tuple[int, int, int]:
    tokens_per_word = [
        count_greedy_tokens(vocabulary, word) for word in (text or "").encode().split()
    ]
    return (
        len(tokens_per_word),
        sum(n or 1 for n in tokens_per_word),
        tokens_per_word.count(UNKNOWN),
    )


@settings(max_examples=500, deadline=None)
@given(
    st.sets(st.from_regex(" ?[ab]{0,4}", fullmatch=True), min_size=5),
    st.text("ab", min_size=1),
)
def test_trie_count_matches_greedy_tokenization(tokens, word):
    vocabulary = {token.encode() for token in tokens}
    assert LongestMatchTrie(vocabulary).count(word) == count_greedy_tokens(
        vocabulary, word.encode()
    )


def test_wordpiece_counts_match_tokenizers_library(tmp_path):
    entries = ["[UNK]", "a", "abcdx", "##b", "##c", "##cdy", "##dz", "é", "##é"]
    (tmp_path / "vocab.txt").write_text("\n".join(entries), encoding="utf-8")
    trie = LongestMatchTrie(read_vocabulary(str(tmp_path / "vocab.txt")))
    model = WordPiece(
        {entry: token_id for token_id, entry in enumerate(entries)}, unk_token="[UNK]"
    )
    for word in ["abcdz", "abcz", "abcd", "abcdxcdy", "b", "ééb", "aè"]:
        tokens = [token.value for token in model.tokenize(word)]
        assert trie.count(word) == (UNKNOWN if tokens == ["[UNK]"] else len(tokens))


def test_word_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr("quaylog.llm.texts._REMEMBERED_BYTES", 0)
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or map(len, words), pa.int64()
    )
    for _ in range(2):
        assert cache(pa.array(["a", "bb", "a", "ccc", "dddd"])).to_pylist() == [
            1,
            2,
            1,
            3,
            4,
        ]
    assert cache_misses == ["a", "bb", "ccc", "dddd"] * 2


@given(
    st.lists(st.lists(st.text("abé", max_size=3))), st.sampled_from([40, 100, 1 << 20])
)
def test_word_cache_returns_correct_results_at_any_capacity(batches, max_bytes):
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or map(str.upper, words), pa.string()
    )
    with patch("quaylog.llm.texts._REMEMBERED_BYTES", max_bytes):
        for words in batches:
            assert cache(pa.array(words, pa.string())).to_pylist() == [
                *map(str.upper, words)
            ]
    assert max_bytes <= 100 or len(cache_misses) == len(set(cache_misses))


def test_counts_tokens_in_edge_case_long_and_duplicate_texts(spark):
    vocabulary = read_vocabulary(resolve_tokenizer_path("byte_bpe_50k.tiktoken")) - {
        b"\x00",
        b" \x00",
    }
    texts = [
        *EDGE_CASE_TEXTS * 2,
        make_prose(1, 20_000),
        make_prose(2, 5000).replace(" ", ""),
    ]
    docs = with_clashing_columns(
        make_documents(spark, texts, [None] * len(texts)), *RESULT_COLUMNS
    )
    actual = collect_as_dicts(count_tokens(docs, vocabulary))
    assert [tuple(map(row.get, RESULT_COLUMNS)) for row in actual] == [
        counts(vocabulary, t) for t in texts
    ]
    assert any(row["n_unknown_words"] for row in actual)
    assert_passed_through(actual, *RESULT_COLUMNS)
    assert rows(count_tokens(make_documents(spark, []), vocabulary)) == []
