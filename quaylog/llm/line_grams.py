"""MinHash samples of character n-grams, and LSH bands for lines near the similarity threshold.

Editing a tenth of a line flips a third of its SimHash bits, while unrelated lines differ in only
half. Blocks narrow enough to tolerate those edits therefore produce many false positives. Unrelated
lines share almost no long n-grams, so bands of two samples separate them from near-duplicates.

See Broder, "On the Resemblance and Containment of Documents" (1997), and Shrivastava and Li,
"Densifying One Permutation Hashing via Rotation for Fast Near Neighbor Search" (2014).
"""

import numpy as np

from quaylog.llm.simhash import NgramHashes

NUM_SAMPLES = 128

# Lines that share a fifth of their n-grams have a 3% chance of matching in none of these bands,
# and almost always have at least MIN_MATCHING_SAMPLES matching samples.
NUM_BANDS = 80
MIN_MATCHING_SAMPLES = 10

_SAMPLE_BITS = NUM_SAMPLES.bit_length() - 1
_NO_GRAM = ~np.uint32(0)
_SHORTEST_GRAM, _LONGEST_GRAM = 3, 20
_LINE_END_FRACTION = 1 / 6


def gram_width(min_similarity: float) -> int:
    """Return the n-gram width: the mean gap between edits at the similarity threshold.

    Over a third of the n-grams of this width are unaffected by those edits.
    """
    return max(round(1 / max(1 - min_similarity, 1 / _LONGEST_GRAM)), _SHORTEST_GRAM)


def gram_samples(ngrams: NgramHashes) -> np.ndarray:
    """Compute each line's MinHash samples using densified one permutation hashing.

    A sample is 16 bits of the first n-gram hash at or after one of NUM_SAMPLES points on a hash
    ring. Two lines select the same n-gram with probability equal to their Jaccard similarity.
    N-grams that extend past a line boundary carry little information, so they are sampled only if
    they cover enough of the line.
    """
    hashes = ngrams.hashes.copy()
    overlaps = np.arange(1, ngrams.width)
    is_too_short = overlaps < _LINE_END_FRACTION * (
        np.diff(ngrams.offsets)[:, None] - len(overlaps)
    )
    hashes[(ngrams.offsets[:-1, None] + overlaps - 1)[is_too_short]] = _NO_GRAM
    hashes[(ngrams.offsets[1:, None] - overlaps)[is_too_short]] = _NO_GRAM

    min_hashes = np.full((len(is_too_short), NUM_SAMPLES), _NO_GRAM)
    bin_indices = ngrams.cells(hashes >> (32 - _SAMPLE_BITS), NUM_SAMPLES)
    np.minimum.at(min_hashes.reshape(-1), bin_indices, hashes)
    densified = np.minimum.accumulate(min_hashes[:, ::-1], axis=1)[:, ::-1]
    return (np.where(densified == _NO_GRAM, densified[:, :1], densified) >> 2).astype(
        np.uint16
    )


def band_keys(samples: np.ndarray, bands: np.ndarray) -> np.ndarray:
    """Return LSH keys indexed by band and line.

    Each key combines two samples far apart on the hash ring, so they are rarely the same n-gram.
    """
    half = NUM_SAMPLES // 2
    paired_indices = (
        bands + np.where(bands < half, half, NUM_SAMPLES // 3)
    ) % NUM_SAMPLES
    return samples.T[bands].astype(np.uint64) << 16 | samples.T[paired_indices]
