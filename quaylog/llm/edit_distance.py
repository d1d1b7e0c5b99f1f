"""Exact, vectorized edit distance threshold checks for batches of line pairs.

An alignment within the edit limit must stay inside a band of diagonals. Each column of the band is
encoded as two bit vectors (positive and negative deltas), and the bands of all pairs are packed
into one large integer. For hundreds of narrow bands, a byte matrix filled by anti-diagonals is
faster still. A pair exits early once it exceeds its limit. Most dissimilar pairs are pruned before
alignment by a bigram count filter, since a single edit changes at most two bigrams.

See Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching" (1999), Hyyrö, "A
Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances" (2003), and Ukkonen,
"Approximate String-Matching with q-grams and Maximal Matches" (1992).
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quaylog.llm.simhash import Lines
from quaylog.llm.texts import take_chunked, counts_to_run_ids, concat_ranges

_FIRST_WIDTH, _WIDENING = 128, 8
_COLUMNS_PER_STEP = 64
_BITS_PER_BATCH = 1 << 16
# Batch narrow bands with wider ones as long as the padding costs less than a separate pass.
_SPARE_BITS = 1 << 13
_BEFORE, _AFTER = 0, 1
# A distance over the limit must still fit in a byte after one more step.
_CELL_COLUMNS, _MOST_IN_CELLS = 32, 220
_FEWEST_GOING_ON = 1 << 10
_FEWEST_CELLS = 1 << 13
_CELLS_AT_ONCE = 1 << 17
_BIGRAM_BITS = 9
_LINES_AT_ONCE, _PAIRS_AT_ONCE = 64, 512
_COUNT_FILTER_THRESHOLD = 2


class EditDistanceChecker:
    """Checks edit distance limits for pairs of lines, identified by line index."""

    def __init__(self, lines: Lines):
        present = np.bincount(lines.points[lines.points > 127], minlength=128) > 0
        present[:128] = True
        codes = np.cumsum(present) + _AFTER
        self._sizes = lines.sizes()
        # Enough padding that no band reads out of bounds.
        padding = 4 * int(self._sizes.max()) + 2 * _COLUMNS_PER_STEP
        symbols = take_chunked(
            codes.astype(np.min_scalar_type(codes[-1])), lines.points
        )
        self._symbols = np.pad(symbols, padding)
        self._starts = lines.marks[:-1] + 1 + padding
        self._bigrams = np.zeros((len(self._sizes), 1 << _BIGRAM_BITS), np.uint8)
        self._totals = np.zeros(len(self._sizes), np.int64)
        self._asked = np.zeros(len(self._sizes), np.int64)

    def within(self, a: np.ndarray, b: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return whether the Levenshtein distance of each pair (a, b) is at most its limit."""
        self._asked += np.bincount(np.append(a, b), minlength=len(self._asked))
        prefilter = (
            np.minimum(self._asked[a], self._asked[b]) >= _COUNT_FILTER_THRESHOLD
        )
        matches = ~prefilter
        matches[prefilter] = (
            self._unshared_bigrams(a[prefilter], b[prefilter]) <= 2 * limits[prefilter]
        )
        matches[matches] = self._aligned(a[matches], b[matches], limits[matches])
        return matches

    def _unshared_bigrams(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a lower bound on the number of bigrams in one line but not the other."""
        lines = np.flatnonzero(np.bincount(np.append(a, b)))
        lines = lines[self._totals[lines] == 0]
        for start in range(0, len(lines), _LINES_AT_ONCE):
            self._count_bigrams(lines[start : start + _LINES_AT_ONCE])
        unshared = np.maximum(self._totals[a], self._totals[b])
        dtype = np.min_scalar_type(max(self._totals.max(), 1 << 8))
        for start in range(0, len(a), _PAIRS_AT_ONCE):
            batch = slice(start, start + _PAIRS_AT_ONCE)
            left = self._bigrams.take(a[batch], axis=0)
            right = self._bigrams.take(b[batch], axis=0)
            unshared[batch] -= np.minimum(left, right, out=left).sum(
                axis=1, dtype=dtype
            )
        return unshared

    def _count_bigrams(self, lines: np.ndarray) -> None:
        """Cache hashed bigram counts. Collisions and the cap at 255 only overstate similarity."""
        counts = self._sizes[lines] + 1
        positions = concat_ranges(self._starts[lines], counts)
        hashes = self._symbols[positions - 1] * np.uint32(0x9E3779B1)
        hashes += self._symbols[positions] * np.uint32(0x85EBCA6B)
        buckets = counts_to_run_ids(counts) << _BIGRAM_BITS | hashes >> (
            32 - _BIGRAM_BITS
        )
        hist = np.bincount(buckets, minlength=len(lines) << _BIGRAM_BITS).reshape(
            len(lines), -1
        )
        self._bigrams[lines] = np.minimum(hist, 255, out=hist)
        self._totals[lines] = hist.sum(axis=1)

    def _aligned(self, a: np.ndarray, b: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return whether each pair has an alignment within its limit.

        Common prefixes and suffixes are trimmed and narrow bands are tried first, so the cost for
        long lines depends on how much they differ.
        """
        pairs = np.where(self._sizes[a] < self._sizes[b], (b, a), (a, b))
        starts = self._starts[pairs]
        sizes = self._sizes[pairs]
        prefix_lengths = _common_prefix_lengths(self._symbols, starts, sizes[1])
        starts = starts + prefix_lengths
        sizes = sizes - prefix_lengths
        sizes -= _common_prefix_lengths(
            self._symbols[::-1], len(self._symbols) - starts - sizes, sizes[1]
        )

        matches = sizes[0] <= limits
        size_diff = sizes[0] - sizes[1]
        max_width = _FIRST_WIDTH
        undecided = ~matches & (size_diff <= limits)
        narrow = np.flatnonzero(undecided & (limits <= _MOST_IN_CELLS))
        narrow = narrow[np.argsort(-limits[narrow], kind="stable")]
        while len(narrow):
            batch = narrow[: _CELLS_AT_ONCE // (limits[narrow[0]] + 2)]
            batch = batch[2 * limits[batch] >= limits[batch[0]]]
            spans = starts[:, batch], sizes[:, batch]
            matches[batch], undecided[batch] = self._in_cells(*spans, limits[batch])
            narrow = narrow[len(batch) :]

        pending = np.flatnonzero(undecided)
        while len(pending):
            cutoffs = np.minimum(limits, max_width - 2)
            candidates = pending[size_diff[pending] <= cutoffs[pending]]
            candidates = candidates[np.argsort(-cutoffs[candidates], kind="stable")]
            while len(candidates):
                width = (int(cutoffs[candidates[0]]) + 9) // 8 * 8
                batch = candidates[: math.ceil(_BITS_PER_BATCH / width)]
                batch = batch[np.cumsum(width - cutoffs[batch]) <= _SPARE_BITS]
                matches[batch] = self._in_band(
                    starts[:, batch], sizes[:, batch], cutoffs[batch], width
                )
                candidates = candidates[len(batch) :]
            pending = pending[~matches[pending] & (cutoffs[pending] < limits[pending])]
            max_width *= _WIDENING
        return matches

    def _in_cells(
        self, starts: np.ndarray, sizes: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the byte-matrix DP until too few pairs remain; return (matches, undecided) masks.

        Each pair, longer text first, is a column in two matrices holding the distances on its
        band's even and odd diagonals. They advance alternately, and each has one sentinel row.
        """
        half = int(limits.max()) // 2 + 1
        cap = int(limits.max()) + 1
        upper_diags = (limits - sizes[0] + sizes[1]) // 2
        target_rows, is_odd = np.divmod(upper_diags + sizes[0] - sizes[1], 2)
        diagonals = np.arange(-1, 2 * half + 1, dtype=np.int16)[:, None]
        initial = np.abs(diagonals - upper_diags.astype(np.int16)).astype(np.uint8)
        initial[[0, -1]] = cap
        even, odd = initial[1::2], initial[::2]
        matches = np.zeros(len(limits), bool)
        lanes = np.arange(len(limits))
        column = 0
        while 2 * half * len(lanes) >= (_FEWEST_GOING_ON if column else _FEWEST_CELLS):
            even = np.minimum(even, cap)
            odd = np.minimum(odd, cap)
            count = half + _CELL_COLUMNS
            longer, shorter = zip(starts[:, lanes], sizes[:, lanes])
            forward = self._upright(*longer, column - upper_diags[lanes], count)
            backward = self._upright(*shorter, column - half, count)[::-1].copy()
            _fill_cells(even, odd, forward, backward)
            column += _CELL_COLUMNS
            rows = target_rows[lanes]
            cols = np.arange(len(lanes))
            viable = (
                np.where(is_odd[lanes], odd[rows + 1, cols], even[rows, cols])
                <= limits[lanes]
            )
            finished = column - rows >= sizes[1, lanes]
            matches[lanes], active = viable & finished, np.flatnonzero(
                viable & ~finished
            )
            if len(active) < len(lanes):
                lanes = lanes[active]
                even = even.take(active, 1)
                odd = odd.take(active, 1)
        return matches, np.bincount(lanes, minlength=len(limits)) > 0

    def _upright(
        self,
        starts: np.ndarray,
        sizes: np.ndarray,
        offset: np.ndarray | int,
        count: int,
    ) -> np.ndarray:
        """Return `count` symbols of each text from `offset`, as zero-padded columns."""
        windows = _sliding_windows(self._symbols, count)[starts + offset].T.copy()
        begins, ends = (
            np.clip(edge - offset, 0, count).astype(np.uint8) for edge in (0, sizes)
        )
        idx = np.arange(count, dtype=np.uint8)[:, None]
        windows *= ((begins <= idx) & (idx < ends)).view(np.uint8)
        return windows

    def _in_band(
        self, starts: np.ndarray, sizes: np.ndarray, limits: np.ndarray, width: int
    ) -> np.ndarray:
        """Return whether each pair is within its limit, using the banded bit-vector algorithm.

        Each pair, longer text first, gets a lane of `width` bits, with the last reserved for the
        carry. The distance is tracked along the diagonal where both texts end. Both are padded
        with the same symbol, which preserves the distance and lets all lanes advance in lockstep.
        """
        distances = sizes[0] - sizes[1]
        upper_diags = (limits - distances) // 2
        targets = upper_diags + distances
        lanes = np.argsort(targets)
        neg_delta = np.arange(width) < upper_diags[lanes, None]
        pos_delta, column = ~neg_delta, 0
        while len(lanes):
            longer, shorter = zip(starts[:, lanes], sizes[:, lanes])
            row_chars = self._cut(
                *longer, column - upper_diags[lanes], _COLUMNS_PER_STEP + width - 1
            )
            col_chars = self._cut(
                *shorter, np.full(len(lanes), column), _COLUMNS_PER_STEP
            )
            bands = _sliding_windows(row_chars, width).swapaxes(0, 1)
            equal = np.equal(bands, col_chars.T[:, :, None], order="C")
            pos_delta, neg_delta, edits = _advance_bands(
                equal, pos_delta, neg_delta, targets[lanes]
            )
            distances[lanes] += edits
            column += _COLUMNS_PER_STEP
            active = (distances[lanes] <= limits[lanes]) & (column < sizes[1, lanes])
            lanes = lanes[active]
            pos_delta = pos_delta[active]
            neg_delta = neg_delta[active]
        return distances <= limits

    def _cut(
        self, starts: np.ndarray, sizes: np.ndarray, offset: np.ndarray, count: int
    ) -> np.ndarray:
        """Return `count` symbols of each text from `offset`, padded on either side as needed."""
        windows = _sliding_windows(self._symbols, count)[starts + offset]
        idx = np.arange(count)
        lpad = np.flatnonzero(offset < 0)
        rpad = np.flatnonzero(offset + count > sizes)
        if len(lpad):
            windows[lpad] = np.where(idx < -offset[lpad, None], _BEFORE, windows[lpad])
        if len(rpad):
            windows[rpad] = np.where(
                idx >= (sizes - offset)[rpad, None], _AFTER, windows[rpad]
            )
        return windows


def _sliding_windows(symbols: np.ndarray, size: int) -> np.ndarray:
    """Return sliding windows over a contiguous array's last axis, skipping NumPy's slow checks."""
    shape = (*symbols.shape[:-1], symbols.shape[-1] - size + 1, size)
    return np.ndarray(
        shape, symbols.dtype, symbols, strides=(*symbols.strides, symbols.itemsize)
    )


def _common_prefix_lengths(
    symbols: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of start offsets, up to `max_lengths`."""
    windows = sliding_window_view(symbols, _COLUMNS_PER_STEP)
    lengths = np.zeros_like(max_lengths)
    active = np.arange(len(max_lengths))
    while len(active):
        mismatches = np.not_equal(*windows[starts[:, active] + lengths[active]])
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(
            has_mismatch, mismatches.argmax(axis=1), _COLUMNS_PER_STEP
        )
        active = active[~has_mismatch & (lengths[active] < max_lengths[active])]
    return np.minimum(lengths, max_lengths)


def _fill_cells(
    even: np.ndarray, odd: np.ndarray, forward: np.ndarray, backward: np.ndarray
) -> None:
    """Advance all diagonals in place by _CELL_COLUMNS. `backward` holds its text reversed."""
    half = len(even) - 1
    mismatches = np.empty(even[1:].shape, bool)
    indel_costs = np.empty_like(even[1:])
    substitution_costs = mismatches.view(np.uint8)
    one = np.uint8(1)
    phases = (0, even[:-1], odd[:-1], odd[1:]), (1, odd[1:], even[:-1], even[1:])
    for column in range(_CELL_COLUMNS):
        col_chars = backward[_CELL_COLUMNS - 1 - column :][:half]
        for shift, cells, prev_diags, next_diags in phases:
            np.not_equal(
                forward[column + shift : column + shift + half],
                col_chars,
                out=mismatches,
            )
            cells += substitution_costs
            np.minimum(prev_diags, next_diags, out=indel_costs)
            indel_costs += one
            np.minimum(cells, indel_costs, out=cells)


def _advance_bands(
    equal: np.ndarray, pos_delta: np.ndarray, neg_delta: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Advance the bands by a block of columns and count the edits on each lane's target diagonal.

    `targets` must be non-decreasing so that the one-byte counters do not overlap. The bit vectors
    use the standard notation: vp/vn (vertical +1/-1), hp (horizontal +1) and d0 (diagonal zero).
    """
    count, width = pos_delta.shape
    band_mask = _pack_bits(
        np.broadcast_to(np.arange(width) < width - 1, pos_delta.shape)
    )
    target_mask = _pack_bits(np.arange(width) == targets[:, None])
    vp = _pack_bits(pos_delta) & band_mask
    vn = _pack_bits(neg_delta)
    d0_counts = 0
    for column in np.packbits(equal, bitorder="little").reshape(len(equal), -1):
        xv = int.from_bytes(column, "little") | vn
        d0 = ((xv & vp) + vp ^ vp | xv) & band_mask
        hp = vn | band_mask ^ (d0 | vp)
        d0_shifted = d0 >> 1 & band_mask
        vp = d0 & vp | band_mask ^ (d0_shifted | hp)
        vn = d0_shifted & hp
        d0_counts += d0 & target_mask

    bit_idx = (np.arange(count) * width + targets)[:, None] + np.arange(8)
    zero_steps = np.packbits(
        _unpack_bits(d0_counts, count + 1, width).flat[bit_idx], bitorder="little"
    )
    return (
        _unpack_bits(vp, count, width),
        _unpack_bits(vn, count, width),
        len(equal) - zero_steps,
    )


def _pack_bits(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little"), "little")


def _unpack_bits(lanes: int, count: int, width: int) -> np.ndarray:
    packed = np.frombuffer(lanes.to_bytes(count * width // 8, "little"), np.uint8)
    return np.unpackbits(packed, bitorder="little").reshape(count, width)
