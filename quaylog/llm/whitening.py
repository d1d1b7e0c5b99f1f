"""PCA whitening of embeddings, with a covariance matrix that is exact until decomposition.

Cross-products of integer coordinates are computed with popcounts instead of multiplication. Each
bit of a dimension is packed across rows into 64-bit words, and every row with bit a set in one
dimension and bit b in another contributes 2^(a+b). Mean-centring uses integer arithmetic, so large
offsets cancel without loss of precision and the fit is independent of partitioning.

See O'Neil and Quass, "Improved Query Performance with Variant Indexes" (1997), for bit slices.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylog.llm import grid
from quaylog.workspace import stored

_OUTPUT_COLUMNS = ("point", "whitened")
# At this bound, cross-products summed over a trillion rows still fit in 38 digits.
_MAX_COORDINATE = 1 << 42


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on `n` points with per-dimension `sums`.

    The columns of `axes` are the principal components, and `variances` holds their eigenvalues in
    descending order.
    """

    n: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def explained(self) -> np.ndarray:
        """Return the explained variance ratio of each component."""
        return self.variances / self.total_variance

    def project(self, points: np.ndarray) -> np.ndarray:
        """Centre the points, project them onto the components and scale to unit variance."""
        quotients, remainders = zip(*(divmod(total, self.n) for total in self.sums))
        centred = (points - np.array(quotients)) - np.array(remainders) / self.n
        return centred @ (self.axes / np.sqrt(self.variances))


@dataclass(frozen=True)
class WhitenedVectors:
    """`rows` with point and whitened columns, the `model`, and its distinct training points."""

    rows: DataFrame
    model: WhiteningModel
    fit_points: DataFrame

    def identity_error(self) -> float:
        """Return the whitened training covariance's largest absolute deviation from identity."""
        model, dim = self.model, len(self.model.variances)
        if not dim:
            return 0.0

        def sum_moments(batch: pa.RecordBatch) -> np.ndarray:
            whitened = _prepend_ones(model.project(grid.to_matrix(batch["point"])))
            return whitened.T @ whitened

        means = (
            grid.sum_float_arrays(self.fit_points, sum_moments, (dim + 1, dim + 1))
            / model.n
        )
        covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
        return float(np.abs(covariance - np.eye(dim)).max())


def whiten_vectors(
    vectors: DataFrame, components: int = 16, scale: int = 64, offset: int = 0
) -> WhitenedVectors:
    """Replace each embedding with point (quantised) and whitened (its leading `components`).

    Each value c is quantised to floor(scale * c) + offset. Points are deduplicated before fitting,
    so duplicates do not affect the model, but they are still transformed. Each component's sign
    makes its largest-magnitude entry positive, and tied eigenvalues get an arbitrary orthogonal
    basis.

    Rows whose vector is null or has a null or non-finite value are dropped. Shorter and empty
    vectors are zero-padded to the maximum dimension, and scale * c is clipped to +/-2^42.
    Zero-variance directions cannot be whitened and are excluded, so a single distinct point yields
    no components. Empty input produces empty output. Other columns pass through unless their names
    collide with an output column.
    """
    valid_df = grid.filter_finite_vectors(vectors)
    dim = grid.get_max_dimension(valid_df)
    points_df = grid.quantize_to_grid(
        valid_df, _OUTPUT_COLUMNS, dim, scale, _MAX_COORDINATE, offset
    )
    distinct_df = stored(points_df.select("point").distinct())
    model = _decompose(
        grid.sum_integer_arrays(distinct_df, _moments, (dim + 1, dim + 1)), components
    )

    @F.arrow_udf("array<double>")
    def whiten(point: pa.Array) -> pa.Array:
        return grid.to_lists(model.project(grid.to_matrix(point)))

    result_df = points_df.select("row.*", "point", whiten("point").alias("whitened"))
    return WhitenedVectors(result_df, model, distinct_df)


def cross_products(points: np.ndarray) -> np.ndarray:
    """Compute the Gram matrix `points.T @ points` exactly, as Python integers."""
    minimums = points.min(axis=0)
    planes = bit_planes(points - minimums)
    counts_by_power = np.zeros(
        (2 * len(planes), len(minimums), len(minimums)), np.int64
    )
    for a, b in itertools.combinations_with_replacement(range(len(planes)), 2):
        pair_counts = np.array([_popcount(words & planes[b]) for words in planes[a]])
        counts_by_power[a + b] += pair_counts if a == b else pair_counts + pair_counts.T

    shift = minimums.astype(object)
    sums = _weighted_sum(_popcount(planes))
    shift_correction = np.outer(shift, sums + len(points) * shift) + np.outer(
        sums, shift
    )
    return _weighted_sum(counts_by_power) + shift_correction


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Pack non-negative values into bit planes by (bit, dimension, word), 64 rows per word."""
    by_dimension = np.ascontiguousarray(
        np.pad(values, [(0, -len(values) % 64), (0, 0)]).T
    )
    bits = range(max(int(values.max()).bit_length(), 1))
    planes = [np.packbits((by_dimension & (1 << bit)) != 0, axis=1) for bit in bits]
    return np.array(planes).view(np.uint64)


def _popcount(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=-1, dtype=np.int64)


def _weighted_sum(counts: np.ndarray) -> np.ndarray:
    return sum(count.astype(object) << power for power, count in enumerate(counts))


def _prepend_ones(matrix: np.ndarray) -> np.ndarray:
    """Prepend a column of ones, so the Gram matrix's first row holds the count and column sums."""
    return np.insert(matrix, 0, 1, axis=1)


def _moments(batch: pa.RecordBatch) -> np.ndarray:
    return cross_products(_prepend_ones(grid.to_matrix(batch["point"])))


def _decompose(moments: np.ndarray, max_components: int) -> WhiteningModel:
    n, sums = moments[0, 0], moments[0, 1:]
    centred = n * moments[1:, 1:] - np.outer(sums, sums)
    covariance = (centred / max(n, 1) ** 2).astype(np.float64)
    variances, axes = (array[..., ::-1] for array in np.linalg.eigh(covariance))
    tolerance = variances[0] * len(variances) * np.finfo(np.float64).eps
    rank = min(max_components, np.count_nonzero(variances > tolerance))
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(axes))])
    return WhiteningModel(
        n, tuple(sums), (axes * signs)[:, :rank], variances[:rank], np.trace(covariance)
    )
