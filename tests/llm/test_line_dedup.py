"""Test fingerprints, edit distance and line deduplication against brute-force results."""

import itertools
import random
import time
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from quaylog.llm import line_dedup, line_grams, queries, simhash
from quaylog.llm.edit_distance import EditDistanceChecker
from quaylog.llm.line_buckets import find_shared_buckets
from quaylog.llm.line_dedup import dedupe_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    make_documents,
    replace_words,
    make_prose,
    reference_connected_components,
    with_clashing_columns,
)
from tests.support import collect_as_dicts, rows

HYPERPLANES = simhash.random_hyperplanes(12, 32)


def normalized(line: str) -> str:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", line)
    return regex.sub(
        r"\p{N}", "0", "".join(char.lower()[0] for char in " ".join(words))
    )


def edit_distance(a: str, b: str) -> int:
    row = np.arange(len(b) + 1)
    code_points = np.array([*map(ord, b)], int)
    for i, char in enumerate(a, start=1):
        costs = np.concatenate(
            ([i], np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char))))
        )
        row = np.minimum.accumulate(costs - np.arange(len(costs))) + np.arange(
            len(costs)
        )
    return int(row[-1])


def fingerprints(lines: list[str]) -> np.ndarray:
    """Return each line's SimHash blocks followed by its LSH band keys."""
    ngrams = simhash.hash_ngrams(
        simhash.normalize(pa.array(lines)), line_grams.gram_width(0.9)
    )
    bands = line_grams.band_keys(
        line_grams.gram_samples(ngrams), np.arange(line_grams.NUM_BANDS)
    )
    return np.hstack(
        (
            simhash.compute_fingerprints(ngrams, HYPERPLANES).view(np.uint32)[:, :, 0],
            bands.T,
        )
    )


def add_character_noise(line: str, seed: int, fraction: float) -> str:
    """Randomly replace, delete or duplicate a fraction of the line's characters."""
    rng, chars = random.Random(seed), list(line)
    for index in rng.sample(range(len(line)), int(fraction * len(line))):
        chars[index] = "x" if seed % 2 else rng.choice(["x", "", 2 * line[index]])
    return "".join(chars)


def ngram_candidate_pairs(lines: list[str]):
    """Yield pairs of lines that share enough 7-grams to be near duplicates.

    One edit changes at most seven 7-grams, so no other pair of long lines can be similar.
    """
    inverted_index = defaultdict(list)
    for line in sorted(lines, key=len):
        ngrams = [line[start : start + 7] for start in range(len(line) - 6)]
        min_overlap = len(ngrams) - 7 * (len(line) // 10)
        overlaps = Counter(
            itertools.chain.from_iterable(map(inverted_index.__getitem__, ngrams))
        )
        candidates = (
            other for other, count in overlaps.items() if count >= min_overlap
        )
        yield from (
            (line, other) for other in (candidates if min_overlap > 0 else lines)
        )
        for ngram in set(ngrams):
            inverted_index[ngram].append(line)


def misspelled(line: str, seed: int) -> str:
    index = random.Random(seed).randrange(len(line) - 1)
    return f"{line[:index]}x{line[index + 1 :]}"


def brute_force_dedup(
    texts: list[str | None], generate_pairs=partial(itertools.combinations, r=2)
) -> list:
    lines = sorted(
        {normalized(line) for text in texts for line in (text or "").split("\n")} - {""}
    )
    edges = (
        (a, b)
        for a, b in generate_pairs(lines)
        if 10 * abs(len(a) - len(b)) <= max(len(a), len(b))
        and 10 * edit_distance(a, b) <= max(len(a), len(b))
    )
    components = reference_connected_components(lines, edges)
    seen = Counter()

    def should_keep(line: str) -> bool:
        seen[component := components.get(normalized(line))] += 1
        return component is None or seen[component] == 1

    return [text and "\n".join(filter(should_keep, text.split("\n"))) for text in texts]


@settings(deadline=None)
@given(
    st.lists(st.text("aB7 ,\t\r\néİ٣\u00a0—🚢한", max_size=12), min_size=1, max_size=4)
)
def test_lines_are_normalized_and_fingerprinted_independently(texts):
    lines = [line for text in texts for line in text.split("\n")]
    assert simhash.normalize(pa.array(texts)).strings() == list(map(normalized, lines))
    lines += [make_prose(len(line)) + line for line in lines]
    assert np.array_equal(
        fingerprints(lines), [fingerprints([line])[0] for line in lines]
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.text("abé", max_size=20), st.text("abé", max_size=20)), max_size=5
    )
)
def test_edit_distance_threshold_is_exact(differences):
    a, b = (
        "".join(d[side] + make_prose(i, i) for i, d in enumerate(differences))
        for side in (0, 1)
    )
    lines = [a, b, a[::-1], 4 * a, 4 * b]
    pairs = [(0, 1), (1, 0), (1, 2), (3, 4), (0, 3)]
    distances = np.array(
        [edit_distance(*(normalized(lines[n]) for n in pair)) for pair in pairs]
    )
    checker = EditDistanceChecker(simhash.normalize(pa.array(lines)))
    for margin in (-1, 0, 200):
        assert (
            checker.within(*np.array(pairs).T, distances + margin) == (margin >= 0)
        ).all()


@pytest.mark.parametrize("words, least", [(3, 0.9), (15, 1), (60, 1), (200, 1)])
def test_misspelled_lines_share_block_or_band_and_unrelated_lines_do_not(words, least):
    lines = [make_prose(seed, words) for seed in range(400)]
    originals = fingerprints(lines)
    variants = fingerprints([*map(misspelled, lines, range(400))])
    assert (originals == variants).any(axis=1).mean() >= least
    assert not (originals[1:] == variants[:-1]).any()


def test_buckets_group_nodes_by_key_and_length_despite_skew(spark):
    rng = random.Random(0)
    records = [
        (n * 40, rng.choice([100, 110, 200]), 7, rng.randrange(200)) for n in range(600)
    ]
    buckets = defaultdict(set)
    for node, size, *keys in records:
        for indexed_key in enumerate(keys):
            buckets[indexed_key, size // 200].add(node)
    nodes_df = spark.createDataFrame(records, "node long, size int, a long, b long")
    passes = [
        (nodes_df, lambda batch: np.array([batch["a"], batch["b"]]).astype(np.uint64))
    ]
    expected = {
        (min(bucket), node)
        for bucket in buckets.values()
        for node in bucket
        if len(bucket) > 1
    }
    assert sorted(rows(find_shared_buckets(passes, 0.9, shard_lines=200))) == sorted(
        expected
    )


def test_detects_lines_with_replaced_words_down_to_similarity_threshold(spark):
    # Synthetic data: copies of each line with 10% of the words replaced.
    lines = [
        make_prose(seed, num_words)
        for seed, num_words in enumerate([10, 20, 60, 150] * 100)
    ]
    variants = [
        replace_words(line, seed, len(line.split()) // 10)
        for seed, line in enumerate(lines)
    ]
    result_df = dedupe_lines(make_documents(spark, [*lines, *variants])).sort("doc_id")
    is_removed = np.array(rows(result_df.select("n_removed_lines")), bool).reshape(
        2, -1
    )
    pairs = zip(map(normalized, lines), map(normalized, variants))
    is_similar = np.array(
        [10 * edit_distance(a, b) <= max(len(a), len(b)) for a, b in pairs]
    )
    assert 100 < is_similar.sum() < len(lines)
    assert is_removed[1][is_similar].mean() >= 0.98
    assert not is_removed[0].any() and not is_removed[1][~is_similar].any()


def test_deduplication_matches_brute_force(spark):
    rng = random.Random(0)
    typo_variants = [misspelled(make_prose(1, 40), seed) for seed in range(60)]
    near_duplicates = [
        replace_words(make_prose(seed % 9, 120), seed, seed % 4) for seed in range(40)
    ]
    # These two lines have nearly identical n-grams but a large edit distance.
    swapped = [
        f"{make_prose(20, 30)} {make_prose(a, 400)} {make_prose(b, 400)}"
        for a, b in [(21, 22), (22, 21)]
    ]
    assert np.equal(*fingerprints(swapped)).any()
    lines = [
        *typo_variants,
        *near_duplicates,
        *swapped,
        *["Posted on 2025-01-09!", "POSTED on 1999/12/31", "", "--"] * 5,
    ]
    rng.shuffle(lines)
    texts = [*map("\n".join, itertools.batched(lines, 4)), *EDGE_CASE_TEXTS * 2]
    actual = collect_as_dicts(
        dedupe_lines(make_documents(spark, texts).repartition(3), block_rows=8).sort(
            "doc_id"
        )
    )
    assert [row["text"] for row in actual] == brute_force_dedup(texts)
    assert [row["n_chars"] for row in actual] == [
        None if row["text"] is None else len(row["text"]) for row in actual
    ]
    remaining = {line for row in actual for line in (row["text"] or "").split("\n")}
    assert set(swapped) <= remaining and len(remaining & set(typo_variants)) <= 3


def test_handles_duplicate_rows_edge_case_ids_long_texts_and_extra_columns(spark):
    long_line = make_prose(1, 100_000)
    many_lines = "\n".join(make_prose(seed, 6) for seed in range(10_000, 30_000))
    texts = [
        "a b\nc d",
        "a b\nc d",
        "e f\na b",
        "c d\ng h",
        long_line,
        replace_words(long_line, 0, 200),
    ]
    texts += [f"{many_lines}\n{many_lines}", None]
    result_cols = "n_lines", "n_removed_lines"
    docs_df = with_clashing_columns(
        make_documents(spark, texts, [1, 1, 2, 2, None, 3, 4, 5]), *result_cols
    )
    actual = collect_as_dicts(dedupe_lines(docs_df))
    expected = [(1, "a b\nc d", 2, 0)] * 2 + [
        (2, "e f", 2, 1),
        (2, "g h", 2, 1),
        (3, "", 1, 1),
    ]
    expected += [
        (None, long_line, 1, 0),
        (4, many_lines, 40_000, 20_000),
        (5, None, 0, 0),
    ]
    assert Counter(
        tuple(map(row.get, ("doc_id", "text", *result_cols))) for row in actual
    ) == Counter(expected)
    assert_passed_through(actual, *result_cols)


def test_edit_distance_check_is_fast_for_long_similar_lines():
    line = make_prose(1, 170_000)
    lines = simhash.normalize(
        pa.array([line, replace_words(line, 0, 100), line[5000:] + line[:5000]])
    )
    start_time = time.monotonic()
    limits = np.array([len(line) // 10, 4000])
    assert EditDistanceChecker(lines).within(
        np.array([0, 0]), np.array([1, 2]), limits
    ).tolist() == [1, 0]
    assert time.monotonic() - start_time < 120


def test_wider_simhash_blocks_detect_long_misspelled_line(spark):
    line = make_prose(1, 2000)
    result_df = dedupe_lines(
        make_documents(spark, [line, misspelled(line, 0)]), block_bits=44
    )
    assert rows(result_df.sort("doc_id").select("text")) == [(line,), ("",)]


def test_empty_input_returns_no_rows(spark):
    assert rows(dedupe_lines(make_documents(spark, []))) == []


def test_multi_pass_filtering_limits_shuffle_size_and_preserves_results(
    spark, monkeypatch
):
    # Synthetic data: nodes 2n and 2n + 1 have identical samples, in candidate groups of four.
    nodes_df = spark.createDataFrame(
        [
            (n, n, 50, random.Random(n // 2).randbytes(line_grams.NUM_SAMPLES))
            for n in range(400)
        ],
        "node long, place long, size int, brief binary",
    )
    members_df = spark.range(400).selectExpr("id - id % 4 AS pivot", "id AS node")
    original_sift, pass_sizes = line_dedup._sift, []

    def sift_spy(pass_df, *args):
        pass_sizes.append(pass_df.count())
        return original_sift(pass_df, *args)

    monkeypatch.setattr(line_dedup, "_sift", sift_spy)
    result_df = line_dedup._filter_in_passes(
        members_df, nodes_df, 0.9, block_rows=512, wave_rows=150
    )
    assert sorted(result_df.select("node", "pivot").collect()) == [
        (n, n - n % 2) for n in range(400)
    ]
    assert sum(pass_sizes) == 400 and max(pass_sizes) <= 200
