"""Test that large groups of lines with a shared prefix are matched efficiently, without misses."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from quaylog.llm import line_grams, line_links, simhash
from quaylog.llm.edit_distance import EditDistanceChecker
from quaylog.llm.texts import runs_to_binary
from tests.llm.support import make_prose, reference_connected_components
from tests.llm.test_line_dedup import (
    edit_distance,
    misspelled,
    normalized,
    add_character_noise,
)


def make_shared_prefix_lines(count: int) -> list[str]:
    # Synthetic data: the first half of every line is identical.
    return [
        f"{make_prose(0, 20)} {make_prose(seed, 20)}" for seed in range(1, count + 1)
    ]


def tile_links(
    lines: list[str], blocks: list[int] | None = None, components=None
) -> list[tuple]:
    ngrams = simhash.hash_ngrams(
        simhash.normalize(pa.array(lines)), line_grams.gram_width(0.9)
    )
    zeros = [0] * len(lines)
    nodes = list(range(len(lines)))
    tile = {"pivot": zeros, "low": zeros, "high": [int(bool(blocks))] * len(lines)}
    tile |= {"block": blocks or zeros, "node": nodes, "component": components or nodes}
    tile |= {
        "brief": runs_to_binary(line_grams.gram_samples(ngrams).astype(np.uint8)),
        "text": lines,
    }
    batches = line_links.match_tiles(0.9, iter([pa.record_batch(tile)]))
    return [(edge["a"], edge["b"]) for batch in batches for edge in batch.to_pylist()]


def test_few_shared_prefix_pairs_need_banded_alignment(monkeypatch):
    original_in_band = EditDistanceChecker._in_band
    pair_counts = []

    def in_band_spy(self, starts, sizes, limits, width):
        pair_counts.append(len(limits))
        return original_in_band(self, starts, sizes, limits, width)

    monkeypatch.setattr(EditDistanceChecker, "_in_band", in_band_spy)
    lines = make_shared_prefix_lines(1500)
    assert tile_links([*lines, add_character_noise(lines[700], 1, 0.05)]) == [
        (700, 1500)
    ]
    assert sum(pair_counts) < 2 * len(lines)


@pytest.mark.parametrize("two_blocks", [False, True])
def test_batched_pair_generation_matches_brute_force_components(
    monkeypatch, two_blocks
):
    monkeypatch.setattr(line_links, "_PAIRS_LISTED", 20)
    lines = make_shared_prefix_lines(16)
    lines += [misspelled(line, n)[: len(line) - 2 * n] for n, line in enumerate(lines)]
    random.Random(0).shuffle(lines)
    nodes = range(len(lines))
    norm_lines = list(map(normalized, lines))
    expected = [
        (a, b)
        for a, b in itertools.combinations(nodes, 2)
        if (not two_blocks or a % 2 != b % 2)
        and 10 * edit_distance(norm_lines[a], norm_lines[b])
        <= max(len(norm_lines[a]), len(norm_lines[b]))
    ]
    actual = tile_links(lines, [node % 2 for node in nodes] if two_blocks else None)
    assert expected and reference_connected_components(
        nodes, actual
    ) == reference_connected_components(nodes, expected)


def test_line_connects_to_existing_component_with_one_edge():
    lines = [misspelled(make_prose(1, 40), seed) for seed in range(50)]
    assert tile_links(lines, [0] + [1] * 49, [0] + [1] * 49) == [(0, 1)]


@pytest.mark.parametrize(
    "letters", ["abc", "".join(map(chr, range(0x4E00, 0x5000)))], ids=len
)
def test_edit_distance_threshold_is_exact_for_large_batches(letters):
    rng = random.Random(0)
    lines = [
        "".join(rng.choices(letters, k=rng.randrange(30, 600))) for _ in range(150)
    ]
    lines += [
        add_character_noise(line, n, rng.random() / 2)[n % 7 :]
        for n, line in enumerate(lines)
    ]
    a, b = np.tile(np.arange(300).reshape(2, -1), 12)
    distances = np.tile(list(map(edit_distance, lines[:150], lines[150:])), 12)
    checker = EditDistanceChecker(simhash.normalize(pa.array(lines)))
    for margin in (-1, 0, 1):
        assert (checker.within(a, b, distances + margin) == (margin >= 0)).all()
