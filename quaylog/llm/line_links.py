"""Connected components of similar lines per tile, vectorised over thousands of lines and tiles.

Each line is first compared with its tile's central line, which resolves most duplicate clusters.
The remaining pairs are verified in descending order of similarity, skipping any that are already
connected. Only pairs of similar size are generated, in chunks of bounded size.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from quaylog.llm import simhash
from quaylog.llm.components import local_connected_components
from quaylog.llm.edit_distance import EditDistanceChecker
from quaylog.llm.line_grams import MIN_MATCHING_SAMPLES
from quaylog.llm.texts import (
    binary_to_matrix,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    run_starts,
    slice_bounds,
)
from quaylog.llm.worker_memory import releases_memory

_BYTES_PER_BATCH = 4 << 20
_PAIRS_PER_BATCH = 1 << 11
_PAIRS_LISTED = 1 << 17
_FIRST_TRIES, _MORE_TRIES = 2, 16
_ANY_SIDE = -1


def sift_neighbourhoods(
    min_similarity: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split sorted neighbourhoods (pivot, node, size, brief) into components of candidate matches.

    Each component's first node becomes its pivot, and singletons are dropped. Rows of large
    neighbourhoods, whose `spread` salt is their node ID instead of -1, pass through unchanged.
    """
    for rows, starts in _rebatch_by_tile(batches, ["pivot", "spread"], "brief"):
        groups = _TileBatch(
            rows, starts, rows["size"].to_numpy(), min_similarity
        ).groups()
        is_large = rows["spread"].to_numpy() >= 0
        pivots = np.where(is_large, rows["pivot"], rows["node"].take(groups))
        regrouped = rows.set_column(
            rows.schema.get_field_index("pivot"), "pivot", pa.array(pivots)
        )
        yield regrouped.filter(is_large | (np.bincount(groups)[groups] > 1))


@releases_memory
def match_tiles(
    min_similarity: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges (a, b) of the edit-similarity matches in `matching` tiles."""
    for rows, starts in _rebatch_by_tile(batches, ["pivot", "low", "high"], "text"):
        lines = simhash.normalize(rows["text"])
        low, high, block, component = (
            rows[name].to_numpy() for name in ("low", "high", "block", "component")
        )
        tiles = _TileBatch(
            rows, starts, lines.sizes(), min_similarity, EditDistanceChecker(lines)
        )
        _, roots, inverse = np.unique(component, return_index=True, return_inverse=True)
        groups = tiles.groups(
            roots[inverse], np.where(low == high, _ANY_SIDE, block == high)
        )
        merged = roots[groups[roots] != roots]
        yield pa.record_batch(
            [component[groups[merged]], component[merged]], ["a", "b"]
        )


class _TileBatch:
    """A batch of consecutive tiles.

    Two lines match if they have similar sizes, have enough matching MinHash samples and pass
    `edit_checker`, if one is given.
    """

    def __init__(
        self,
        rows: pa.RecordBatch,
        starts: np.ndarray,
        sizes: np.ndarray,
        min_similarity: float,
        edit_checker: EditDistanceChecker | None = None,
    ):
        self._samples = binary_to_matrix(rows["brief"])
        self._starts = starts
        self._counts = np.diff(starts, append=len(rows))
        self._tile = counts_to_run_ids(self._counts)
        self._rows = self._groups = np.arange(len(rows))
        self._sizes = sizes.astype(np.int64)
        self._edits = edit_checker
        self._limits = ((1 - min_similarity) * self._sizes + 1e-9).astype(np.int64)

    def groups(
        self, initial_groups: np.ndarray | None = None, sides: np.ndarray | None = None
    ) -> np.ndarray:
        """Label each row with the first row of its component, starting from `initial_groups`.

        In a bipartite tile, where `sides` is 0 or 1, only rows on opposite sides are compared.
        """
        self._groups = self._rows if initial_groups is None else initial_groups
        sides = np.full(len(self._rows), _ANY_SIDE) if sides is None else sides
        centre = self._centres()[self._tile]
        eligible = np.flatnonzero((sides == _ANY_SIDE) | (sides != sides[centre]))
        self._link(*self._plausible(eligible, centre[eligible])[:2])

        buffer = []
        for pairs in self._pairs_apart(np.flatnonzero(centre != self._rows), sides):
            buffer.append(self._plausible(*pairs))
            if sum(chunk.shape[1] for chunk in buffer) >= _PAIRS_LISTED:
                self._link_most_alike_first(*np.hstack(buffer))
                buffer = []
        if buffer:
            self._link_most_alike_first(*np.hstack(buffer))
        return self._groups

    def _centres(self) -> np.ndarray:
        """Return the row in each tile that is most similar to its two adjacent rows."""
        next_rows = self._rows + 1
        next_rows[self._starts + self._counts - 1] = self._starts
        scores = self._agreement(self._rows, next_rows)
        scores[next_rows] += scores.copy()
        return np.lexsort((-scores, self._tile))[self._starts]

    def _pairs_apart(
        self, rows: np.ndarray, sides: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of similar-size pairs per tile, skipping those within its largest group."""
        num_rows = len(self._rows)
        weights = np.bincount(self._groups)[self._groups] * num_rows + self._groups
        in_largest = weights == np.maximum.reduceat(weights, self._starts)[self._tile]
        side_ids = 2 * self._tile + np.where(sides == _ANY_SIDE, in_largest, sides)
        rows = rows[np.lexsort((self._sizes[rows], side_ids[rows]))]
        side_id, sizes = side_ids[rows], self._sizes[rows]
        min_sizes = np.maximum(sizes - self._limits[rows], 0)
        keys = side_id << 32 | sizes
        opposite_prefix = (side_id ^ 1) << 32

        # Pair each row with the shorter rows on the opposite side. In non-bipartite tiles, rows
        # outside the largest group are also paired with the shorter rows on their own side.
        is_first_side = side_id % 2 == 0
        ends = np.searchsorted(keys, (opposite_prefix | sizes) + is_first_side)
        yield from _pairs_in_ranges(
            rows, np.searchsorted(keys, opposite_prefix | min_sizes), ends
        )
        starts = np.searchsorted(keys, side_id << 32 | min_sizes)
        is_unresolved = is_first_side & (sides[rows] == _ANY_SIDE)
        yield from _pairs_in_ranges(
            rows, starts, np.where(is_unresolved, np.arange(len(rows)), starts)
        )

    def _plausible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return (a, b, matching sample count) for the unconnected pairs that could match."""
        is_unconnected = self._groups[a] != self._groups[b]
        a, b = a[is_unconnected], b[is_unconnected]
        match_counts = self._agreement(a, b)
        candidates = np.flatnonzero(match_counts >= MIN_MATCHING_SAMPLES)
        a, b, _ = pairs = np.array(
            [a[candidates], b[candidates], match_counts[candidates]]
        )
        return pairs[:, np.abs(self._sizes[a] - self._sizes[b]) <= self._limit(a, b)]

    def _limit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.maximum(self._limits[a], self._limits[b])

    def _agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        match_counts = np.empty(len(a), np.int16)
        for i in range(math.ceil(len(a) / _PAIRS_PER_BATCH)):
            chunk = slice(i * _PAIRS_PER_BATCH, (i + 1) * _PAIRS_PER_BATCH)
            equal = self._samples.take(a[chunk], axis=0) == self._samples.take(
                b[chunk], axis=0
            )
            match_counts[chunk] = np.bitwise_count(equal.view(np.uint64)).sum(
                axis=1, dtype=np.uint8
            )
        return match_counts

    def _link_most_alike_first(
        self, a: np.ndarray, b: np.ndarray, match_counts: np.ndarray
    ) -> None:
        """Verify pairs in rounds, most similar first, with a per-group limit that grows each round.

        Each pair counts towards the limit of the smaller of its two groups.
        """
        order = np.argsort(-match_counts.astype(np.int16), kind="stable")
        a, b, max_pairs = a[order], b[order], _FIRST_TRIES
        while len(a):
            group_sizes = np.bincount(self._groups)
            left, right = self._groups[a], self._groups[b]
            smaller = np.where(group_sizes[left] <= group_sizes[right], left, right)
            is_selected = np.empty(len(a), bool)
            is_selected[np.argsort(smaller, kind="stable")] = (
                concat_ranges(0, np.bincount(smaller)) < max_pairs
            )
            self._link(a[is_selected], b[is_selected])
            is_pending = ~is_selected & (self._groups[a] != self._groups[b])
            a = a[is_pending]
            b = b[is_pending]
            max_pairs = max_pairs * _MORE_TRIES

    def _link(self, a: np.ndarray, b: np.ndarray) -> None:
        if self._edits:
            is_match = self._edits.within(a, b, self._limit(a, b))
            a, b = a[is_match], b[is_match]
        merged, roots = local_connected_components(self._groups[a], self._groups[b])
        label_map = self._rows.copy()
        label_map[merged] = roots
        self._groups = label_map[self._groups]


def _pairs_in_ranges(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each row with the rows in its [start, end) range, in chunks of about _PAIRS_LISTED."""
    counts = ends - starts
    chunk_starts = run_starts(counts_to_offsets(counts)[:-1] // _PAIRS_LISTED)
    for chunk in map(slice, chunk_starts, [*chunk_starts[1:], None]):
        yield np.repeat(rows[chunk], counts[chunk]), rows[
            concat_ranges(starts[chunk], counts[chunk])
        ]


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], key: Sequence[str], payload_col: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows by the byte size of `payload_col`, without splitting a tile.

    Each batch is yielded with the start offsets of its tiles.
    """

    def concat_with_starts(
        parts: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        rows = pa.concat_batches(parts)
        return rows, run_starts(*(rows[name].to_numpy() for name in key))

    buffer, buffered_bytes = [], 0
    for batch in batches:
        for start, count in slice_bounds(batch[payload_col]):
            if buffered_bytes >= _BYTES_PER_BATCH:
                rows, starts = concat_with_starts(buffer)
                buffer = [rows.slice(starts[-1])]
                buffered_bytes = 0
                if len(starts) > 1:
                    yield rows.slice(0, starts[-1]), starts[:-1]
            buffer.append(batch.slice(start, count))
            buffered_bytes += buffer[-1][payload_col].nbytes
    if buffer:
        yield concat_with_starts(buffer)
