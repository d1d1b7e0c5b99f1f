"""Line normalisation, character n-gram hashing and SimHash fingerprints.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002).
"""

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quaylog.llm.texts import take_chunked, counts_to_offsets, mix64

_SPACE, _LINE_END = ord(" "), ord("\n")
_SKETCH_BITS = 7
_HASH_MULTIPLIER_1 = 0x9E3779B1
_HASH_MULTIPLIER_2 = np.uint32(0x85EBCA6B)


class Lines(NamedTuple):
    """Normalised lines as code points. Newlines at marks[i] and marks[i + 1] delimit line i."""

    points: np.ndarray
    marks: np.ndarray

    def strings(self) -> list[str]:
        """Decode the lines to strings."""
        return self.points[1:-1].tobytes().decode("utf-32-le").split("\n")

    def sizes(self) -> np.ndarray:
        """Return the length of each line in code points."""
        return np.diff(self.marks) - 1

    def part(self, start: int, count: int) -> "Lines":
        """Return a slice of up to `count` lines, beginning at line `start`."""
        marks = self.marks[start : start + count + 1]
        return Lines(self.points[marks[0] : marks[-1] + 1], marks - marks[0])


class NgramHashes(NamedTuple):
    """A flat, ordered array of n-gram hashes, with the start offset of each line."""

    width: int
    hashes: np.ndarray
    offsets: np.ndarray

    def cells(self, columns: np.ndarray, num_columns: int) -> np.ndarray:
        """Map each n-gram's column to its index in a flattened matrix with one row per line."""
        indices = np.repeat(
            np.arange(len(self.offsets) - 1) * num_columns, np.diff(self.offsets)
        )
        indices += columns
        return indices


def normalize(texts: pa.Array) -> Lines:
    """Split all texts into lowercase lines, replacing every digit with 0.

    Runs of non-alphanumeric characters collapse to a single space, and each line is trimmed.
    """
    joined = "\n".join(["", *texts.to_numpy(zero_copy_only=False), ""])
    raw = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    alphabet = [*range(128), *np.flatnonzero(np.bincount(raw[raw > 127])).tolist()]
    normalized = [ord(_normalize_char(chr(code_point))) for code_point in alphabet]
    lookup_table = np.zeros(alphabet[-1] + 1, np.min_scalar_type(max(normalized)))
    lookup_table[alphabet] = normalized
    code_points = take_chunked(lookup_table, raw)

    keep_mask = code_points != _SPACE
    keep_mask[:-1] |= code_points[1:] > _SPACE
    code_points = code_points[keep_mask]
    newline_indices = np.flatnonzero(code_points == _LINE_END)
    is_indented = code_points[newline_indices[:-1] + 1] == _SPACE
    if is_indented.any():
        code_points = np.delete(code_points, newline_indices[:-1][is_indented] + 1)
        newline_indices[1:] -= np.cumsum(is_indented)
    return Lines(code_points.astype(np.uint32, copy=False), newline_indices)


@cache
def _normalize_char(character: str) -> str:
    category = unicodedata.category(character)[0]
    if category in "LM":
        return character.lower()[0]
    return "0" if category == "N" else character if character == "\n" else " "


def random_hyperplanes(num_blocks: int, block_bits: int) -> np.ndarray:
    """Return one fixed random hyperplane per bit. Integer values keep signs machine-independent."""
    count = (1 << _SKETCH_BITS) * num_blocks * block_bits
    random = mix64(np.arange(1, count + 1, dtype=np.uint64)) >> np.uint64(59)
    return (2 * random.astype(np.float32) - 31).reshape(-1, num_blocks, block_bits)


def hash_ngrams(lines: Lines, width: int) -> NgramHashes:
    """Hash every character n-gram that overlaps a line, padding the lines with newlines."""
    pad_indices = np.repeat(lines.marks, width - 2)
    hashes = np.insert(lines.points, pad_indices, _LINE_END)
    span = 1
    while span < width:
        step = min(span, width - span)
        hashes = (
            hashes[:-step] * np.uint32(pow(_HASH_MULTIPLIER_1, span, 1 << 32))
            + hashes[step:]
        )
        span += step
    for _ in range(2):
        hashes *= _HASH_MULTIPLIER_2
        hashes ^= hashes >> 15
    ngram_counts = lines.sizes() + width - 1
    return NgramHashes(width, hashes, counts_to_offsets(ngram_counts))


def compute_fingerprints(ngrams: NgramHashes, hyperplanes: np.ndarray) -> np.ndarray:
    """Return SimHash fingerprints by line and block, with one packed sign bit per hyperplane.

    Signed feature hashing first reduces each line's n-grams to a short vector. This approximately
    preserves the angles between lines and lets one matrix product compute all the bits.
    """
    num_buckets = 2 << _SKETCH_BITS
    num_lines = len(ngrams.offsets) - 1
    indices = ngrams.cells(ngrams.hashes & (num_buckets - 1), num_buckets)
    counts = np.bincount(indices, minlength=num_lines * num_buckets).reshape(
        num_lines, 2, -1
    )
    sketches = (counts[:, 0] - counts[:, 1]).astype(np.float32)
    sign_bits = sketches @ hyperplanes.reshape(len(hyperplanes), -1) > 0
    return np.packbits(sign_bits.reshape(num_lines, *hyperplanes.shape[1:]), axis=2)
