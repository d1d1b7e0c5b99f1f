"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures.

See Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability) Jaccard
Similarity" (2020), and Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of
Probability Distributions" (2018).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quaylog.llm.texts import (
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    run_sums,
    mix64,
    split_words,
)

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MAX_ARRIVALS_PER_ROUND = 64
_SHINGLES_PER_PRODUCT = 2048


class Shingles(NamedTuple):
    """The distinct shingle hashes of one text in ascending order, with their frequencies."""

    hashes: np.ndarray
    weights: np.ndarray


def weighted_shingles(texts: pa.Array, width: int) -> list[Shingles]:
    """Hash and count the shingles of `width` lowercased words in each text.

    A text with fewer words, including an empty text, produces a single shingle.
    """
    words, word_counts = split_words(pc.utf8_lower(texts))
    encoded = pc.dictionary_encode(words)
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    starts = counts_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes[
        encoded.indices.to_numpy()
    ]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= _STEP
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]

    offsets = counts_to_offsets(np.diff(starts) - width + 1)
    hashes = mix64(rolling_hashes[concat_ranges(starts[:-1], np.diff(offsets))])
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = np.concatenate(([True], hashes[1:] != hashes[:-1]))
    is_first[offsets[:-1]] = True
    weights = np.diff(np.flatnonzero(is_first), append=len(hashes))
    boundaries = counts_to_offsets(run_sums(is_first, offsets))[1:-1]
    return list(
        map(
            Shingles,
            np.split(hashes[is_first], boundaries),
            np.split(weights, boundaries),
        )
    )


def compute_signatures(texts: Sequence[Shingles], length: int) -> np.ndarray:
    """Compute a ProbMinHash signature of `length` shingle hashes for each text.

    Two signatures match in a given slot with probability equal to the texts' similarity.

    Each shingle seeds a Poisson process whose rate is its weight. Every arrival is assigned to a
    random slot, and each slot keeps the shingle that arrived first. A shingle is pruned once its
    arrival time reaches the largest per-slot minimum for its text, since it can no longer update any
    slot. In a long text most shingles are pruned after one arrival instead of being hashed
    `length` times.
    """
    hashes = np.concatenate([text.hashes for text in texts])
    mean_interval = 1 / np.concatenate([text.weights for text in texts])
    text_ids = counts_to_run_ids([len(text.hashes) for text in texts])
    first_arrival = np.full(len(texts) * length, np.inf)
    signatures = np.zeros(len(first_arrival), np.uint64)
    last_arrival = np.zeros(len(hashes))
    n_arrivals = 0
    while len(hashes):
        batch_size = min(max(n_arrivals // 2, 1), _MAX_ARRIVALS_PER_ROUND)
        counters = np.arange(
            n_arrivals + 1, n_arrivals + batch_size + 1, dtype=np.uint64
        )
        random_bits = mix64(hashes + (counters * _STEP)[:, None]).view(np.int64)
        uniform = ((random_bits & 0xFFFFFFFFFF) + 0.5) * 2.0**-40
        arrival_times = last_arrival - np.log(uniform).cumsum(axis=0) * mean_interval
        slots = text_ids * length + (((random_bits >> 40) & 0xFFFFFF) * length >> 24)
        np.minimum.at(first_arrival, slots.ravel(), arrival_times.ravel())
        min_indices = np.flatnonzero(first_arrival[slots] == arrival_times)
        signatures[slots.ravel()[min_indices]] = hashes[min_indices % len(hashes)]

        stop_times = first_arrival.reshape(-1, length).max(axis=1)
        active = np.flatnonzero(arrival_times[-1] < stop_times[text_ids])
        hashes = hashes[active]
        mean_interval = mean_interval[active]
        text_ids = text_ids[active]
        last_arrival = arrival_times[-1, active]
        n_arrivals = n_arrivals + batch_size
    return signatures.reshape(-1, length)


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split signatures into LSH bands and hash each band to a signed 64-bit key."""
    keys = np.zeros((len(signatures), n_bands), np.uint64)
    for slot_hashes in signatures.reshape(len(signatures), n_bands, -1).transpose(
        2, 0, 1
    ):
        keys = keys * _STEP + slot_hashes
    return keys.view(np.int64)


def probability_jaccard(x: Shingles, y: Shingles) -> float:
    """Compute the exact probability Jaccard similarity.

    This is the sum over shared shingles i of 1 / sum_j max(x_j/x_i, y_j/y_i), which equals the
    standard Jaccard similarity if no shingle repeats. With the shared shingles sorted by x/y, the
    inner sum uses y for those before i and x for the rest.
    """
    y_indices = np.minimum(np.searchsorted(y.hashes, x.hashes), len(y.hashes) - 1)
    is_shared = y.hashes[y_indices] == x.hashes
    x_shared = x.weights[is_shared]
    y_shared = y.weights[y_indices[is_shared]]
    order = np.argsort(x_shared / y_shared)
    x_shared = x_shared[order]
    y_shared = y_shared[order]
    x_partial_sums = x.weights.sum() - x_shared.cumsum()
    y_partial_sums = y.weights.sum() - y_shared.sum() + y_shared.cumsum()
    return float(np.sum(1 / (x_partial_sums / x_shared + y_partial_sums / y_shared)))


def similarity_upper_bounds(texts: Sequence[Shingles]) -> np.ndarray:
    """Compute pairwise upper bounds on similarity, which are exact if no shingle repeats.

    If the shared shingles account for fractions a and b of the two texts' weights, merging them
    into one can only raise the similarity, to 1 / (1/a + 1/b - 1). The diagonal is not meaningful.
    """
    text_ids = counts_to_run_ids([len(text.hashes) for text in texts])
    normalized_weights = np.concatenate(
        [text.weights / text.weights.sum() for text in texts]
    )
    hashes = np.concatenate([text.hashes for text in texts])
    order = np.argsort(hashes)
    adjacent_equal = hashes[order[1:]] == hashes[order[:-1]]
    equals_previous = np.concatenate(([False], adjacent_equal))
    is_shared = equals_previous | np.concatenate((adjacent_equal, [False]))
    order = order[is_shared]
    column_ids = np.cumsum(~equals_previous[is_shared]) - 1

    overlap = np.zeros((len(texts), len(texts)))
    block_ids, column_ids = np.divmod(column_ids, _SHINGLES_PER_PRODUCT)
    boundaries = np.flatnonzero(np.diff(block_ids)) + 1
    for indices, columns in zip(
        np.split(order, boundaries), np.split(column_ids, boundaries)
    ):
        block_weights = np.zeros((len(texts), columns.max(initial=0) + 1), np.float32)
        block_weights[text_ids[indices], columns] = normalized_weights[indices]
        overlap += block_weights @ (block_weights.T > 0).astype(np.float32)
    overlap_product = overlap * overlap.T
    return overlap_product / np.maximum(overlap + overlap.T - overlap_product, 1e-30)
