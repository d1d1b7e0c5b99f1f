"""Compress embeddings to one byte per subvector with integer product quantisation.

Each Lloyd iteration caches every subvector's centroid and exact distance. If that centroid has not
moved, no other unmoved centroid can be closer, so only the moved centroids need to be checked.

See Jégou, Douze and Schmid, "Product Quantization for Nearest Neighbor Search" (2011), and
Kaukoranta et al., "A Fast Exact GLA Based on Code Vector Activity Detection" (2000).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylog.llm import grid
from quaylog.llm.frames import passthrough_columns
from quaylog.llm.texts import runs_to_binary, binary_to_matrix
from quaylog.workspace import stored

_OUTPUT_COLUMNS = ("code", "error")
_MAX_CODEBOOK_SIZE = 256


@dataclass(frozen=True)
class CompressedVectors:
    """`rows` with code and error columns, and `codebooks` by (subspace, centroid, dimension)."""

    rows: DataFrame
    codebooks: np.ndarray
    scale: int

    def decoded(self) -> DataFrame:
        """Reconstruct each row's embedding from its code, using the centre of the grid cell."""
        centroids = (self.codebooks + 0.5) / self.scale

        @F.arrow_udf("array<double>")
        def decode(code: pa.Array) -> pa.Array:
            subvectors = centroids[np.arange(len(centroids)), binary_to_matrix(code)]
            return grid.to_lists(subvectors.reshape(len(code), -1))

        other_columns = passthrough_columns(self.rows, ["embedding"])
        return self.rows.select(*other_columns, decode("code").alias("embedding"))


def compress_vectors(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> CompressedVectors:
    """Train codebooks on all `vectors` (vec_id, embedding) and replace each embedding with a code.

    Each component x is quantised to floor(scale * x), and each vector is split into `parts`
    contiguous subvectors of equal length. Codebooks are seeded from the `entries` smallest vec_ids.
    Each iteration assigns every subvector to its nearest centroid (the lowest index on a tie) and
    updates each non-empty cluster's centroid to its floored mean. The code column holds the final
    assignment, one byte per subvector, and error holds the sum of squared distances.

    Rows whose vector is null or has a null or non-finite component are dropped. Shorter and empty
    vectors are zero-padded to the maximum dimension, rounded up to a multiple of `parts`.
    Components are clipped so that error cannot overflow 64 bits (at about 700,000 with the defaults
    and 64 dimensions). Fewer rows than `entries` produce smaller codebooks, and empty input
    produces empty ones. Rows are not deduplicated. For seeding, null ids sort last and equal ids
    are ordered by vector. Other columns pass through unless their names collide with an output
    column.
    """
    if not 1 <= entries <= _MAX_CODEBOOK_SIZE:
        raise ValueError(
            f"a byte names 1 to {_MAX_CODEBOOK_SIZE} entries, not {entries}"
        )
    valid_df = grid.filter_finite_vectors(vectors)
    sub_dim = math.ceil(grid.get_max_dimension(valid_df) / parts)
    limit = math.isqrt(np.iinfo(np.int64).max // (parts * sub_dim)) // 2
    points_df = grid.quantize_to_grid(
        valid_df, _OUTPUT_COLUMNS, parts * sub_dim, scale, limit
    )
    seeds = (
        points_df.orderBy(F.asc_nulls_last("row.vec_id"), "point")
        .select("point")
        .take(entries)
    )
    codebooks = (
        np.array(seeds, np.int64).reshape(len(seeds), parts, sub_dim).swapaxes(0, 1)
    )

    # Every centroid is initially marked as moved, so these placeholders are never compared.
    initial_distances = F.array_repeat(F.lit(0).cast("long"), parts)
    state = points_df.withColumns(
        {"code": F.lit(bytes(parts)), "distances": initial_distances}
    )
    moved = np.ones(codebooks.shape[:2], bool)
    for _ in range(rounds):
        state = stored(_assign_codes(state, codebooks, moved))
        previous_codebooks = codebooks
        codebooks = _update_centroids(state, codebooks)
        moved = (codebooks != previous_codebooks).any(axis=2)

    error = F.aggregate("distances", F.lit(0).cast("long"), lambda acc, x: acc + x)
    result_df = _assign_codes(state, codebooks, moved).select(
        "row.*", "code", error.alias("error")
    )
    return CompressedVectors(result_df, codebooks, scale)


def reassign_codes(
    parts: np.ndarray,
    codebook: np.ndarray,
    moved: np.ndarray,
    codes: np.ndarray,
    distances: np.ndarray,
) -> None:
    """Update the subvectors' `codes` and `distances` in place after some centroids have `moved`."""
    active = np.flatnonzero(moved)
    if not len(active):
        return
    is_stale = moved[codes]
    codes[is_stale], distances[is_stale] = nearest_entries(parts[is_stale], codebook)

    stable = np.flatnonzero(~is_stale)
    nearest, distance = nearest_entries(parts[stable], codebook[active])
    candidate = active[nearest]
    old_distance = distances[stable]
    better = (distance < old_distance) | (
        (distance == old_distance) & (candidate < codes[stable])
    )
    codes[stable[better]], distances[stable[better]] = (
        candidate[better],
        distance[better],
    )


def nearest_entries(
    parts: np.ndarray, codebook: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each subvector's nearest centroid index (first on ties) and exact squared distance."""
    max_abs = int(max(np.abs(parts).max(initial=0), np.abs(codebook).max()))
    # Matrix products are much faster in float64, and exact as long as every sum fits in 53 bits.
    dtype = np.float64 if 4 * codebook.shape[1] * max_abs**2 < 1 << 53 else np.int64
    scores = parts.astype(dtype) @ (-2 * codebook.T).astype(dtype)
    scores += (codebook**2).sum(axis=1)
    nearest = scores.argmin(axis=1)
    return nearest, ((parts - codebook[nearest]) ** 2).sum(axis=1)


def _assign_codes(
    state: DataFrame, codebooks: np.ndarray, moved: np.ndarray
) -> DataFrame:
    return state.mapInArrow(partial(_assign_batches, codebooks, moved), state.schema)


def _assign_batches(
    codebooks: np.ndarray, moved: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        subvectors = grid.to_matrix(batch["point"]).reshape(
            len(batch), len(codebooks), -1
        )
        codes = binary_to_matrix(batch["code"]).copy()
        distances = grid.to_matrix(batch["distances"]).copy()
        for subspace_args in zip(
            subvectors.swapaxes(0, 1), codebooks, moved, codes.T, distances.T
        ):
            reassign_codes(*subspace_args)
        columns = [
            batch["row"],
            batch["point"],
            runs_to_binary(codes),
            grid.to_lists(distances),
        ]
        yield pa.record_batch(columns, batch.schema.names)


def _update_centroids(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Recompute each centroid as its cluster's floored mean, leaving empty clusters unchanged."""
    parts, entries, sub_dim = codebooks.shape
    aggregate_batch = partial(_counts_and_sums, codebooks.shape)
    assigned_df = state.select("point", "code")
    totals = grid.sum_integer_arrays(
        assigned_df, aggregate_batch, (parts, entries, 1 + sub_dim)
    )
    counts, sums = totals[..., :1], totals[..., 1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks).astype(
        np.int64
    )


def _counts_and_sums(shape: tuple[int, int, int], batch: pa.RecordBatch) -> np.ndarray:
    parts, entries, sub_dim = shape
    flat_indices = (
        np.arange(parts) * entries + binary_to_matrix(batch["code"])
    ).ravel()
    totals = np.zeros((1 + sub_dim, parts * entries), np.int64)
    for total, values in zip(
        totals, [1, *grid.to_matrix(batch["point"]).reshape(-1, sub_dim).T]
    ):
        np.add.at(total, flat_indices, values)
    return totals.T
