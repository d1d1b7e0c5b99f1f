"""The matrix arithmetic that vector search runs inside tasks, on one bounded block at a time."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Scores are rounded to six decimals, so that equal vectors tie and ties go to the lower row_id.
_SCORE_SCALE = 1e6
_MAX_SCORES_PER_CHUNK = 1 << 20

# Unit vectors whose cosine is above this differ only by floating-point noise.
SAME_DIRECTION_THRESHOLD = 1 - 1e-10

PAIRS_ARROW_SCHEMA = pa.schema(
    {"query_id": "int64", "k": "int32", "row_id": "int64", "score": "double"}
)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Each row scaled to length 1; a row of zeros stays."""
    lengths = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(lengths > 0, lengths, 1)


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally wide vectors as unit rows in double precision."""
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    return normalize_rows(values.reshape(len(vectors), -1))


def to_list_column(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def top_n_indices(scores: np.ndarray, n: int) -> np.ndarray:
    """For each row, the columns of its `n` highest scores, best first."""
    if n == 1:
        return scores.argmax(axis=1)[:, None]
    first = max(scores.shape[1] - n, 0)
    columns = np.argpartition(scores, first, axis=1)[:, first:]
    order = np.argsort(-np.take_along_axis(scores, columns, axis=1), axis=1)
    return np.take_along_axis(columns, order, axis=1)


def best_pairs(probes: pa.Table, members: pa.Table) -> pa.Table:
    """Each probe's k nearest members by cosine, in the shape of `PAIRS`.

    A probe with a `scope` sees only members of that scope, one with `before` only lower row_ids.
    """
    if not probes.num_rows or not members.num_rows:
        return PAIRS_ARROW_SCHEMA.empty_table()
    members = members.sort_by("row_id")
    vectors = to_unit_matrix(members["vector"])
    row_ids = members["row_id"].to_numpy()
    tie_break = np.arange(len(row_ids)) / (2 * len(row_ids))
    scopes = None
    if "scope" in probes.column_names:
        scopes = (
            members["scope"].combine_chunks().dictionary_encode(null_encoding="encode")
        )

    found = []
    for some in probes.combine_chunks().to_batches(
        max(_MAX_SCORES_PER_CHUNK // len(row_ids), 1)
    ):
        points = np.rint((to_unit_matrix(some["vector"]) * _SCORE_SCALE) @ vectors.T)
        points -= tie_break
        if "before" in some.column_names:
            points[row_ids >= some["before"].to_numpy()[:, None]] = -np.inf
        if scopes is not None:
            points[_out_of_scope_mask(some["scope"], scopes)] = -np.inf
        ks = some["k"].to_numpy()
        columns = top_n_indices(points, ks.max())
        best = np.ceil(np.take_along_axis(points, columns, axis=1))
        rows, places = np.nonzero(
            np.isfinite(best) & (np.arange(best.shape[1]) < ks[:, None])
        )
        scores = best[rows, places] / _SCORE_SCALE + 0.0
        pairs = [
            some["query_id"].take(rows),
            ks[rows],
            row_ids[columns[rows, places]],
            scores,
        ]
        found.append(pa.table(pairs, schema=PAIRS_ARROW_SCHEMA))
    return pa.concat_tables(found)


def _out_of_scope_mask(wanted: pa.Array, scopes: pa.DictionaryArray) -> np.ndarray:
    codes = pc.index_in(wanted, scopes.dictionary).fill_null(-1).to_numpy()
    is_limited = wanted.is_valid().to_numpy(zero_copy_only=False)
    return is_limited[:, None] & (scopes.indices.to_numpy() != codes[:, None])


def keep_top_k(pairs: pa.Table) -> pa.Table:
    """Each query's k best pairs."""
    by_merit = [
        ("query_id", "ascending"),
        ("score", "descending"),
        ("row_id", "ascending"),
    ]
    pairs = pairs.sort_by(by_merit)
    queries = pairs["query_id"].to_numpy()
    places = np.arange(len(queries)) - np.searchsorted(queries, queries)
    return pairs.filter(places < pairs["k"].to_numpy())


def sums_by_label(vectors: np.ndarray, labels: np.ndarray, count: int) -> np.ndarray:
    """The sum of the vectors of each label from 0 to `count` - 1."""
    return np.stack(
        [np.bincount(labels, values, count) for values in vectors.T], axis=1
    )


def fit_sample_centroids(sample: np.ndarray, count: int, passes: int) -> np.ndarray:
    """Up to `count` distinct unit centres of a shuffled sample, by spherical k-means."""
    seeds = sample[: 2 * count]
    repeats_earlier = np.triu(seeds @ seeds.T > SAME_DIRECTION_THRESHOLD, k=1).any(
        axis=0
    )
    centres = seeds[~repeats_earlier][:count]
    for _ in range(passes):
        sums = sums_by_label(sample, (sample @ centres.T).argmax(axis=1), len(centres))
        moved = np.where(sums.any(axis=1, keepdims=True), normalize_rows(sums), centres)
        if np.array_equal(moved, centres):
            break
        centres = moved
    return centres
