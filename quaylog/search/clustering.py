"""Spherical k-means over a column named vector. Results depend on the seed, not on partitioning."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quaylog.search.kernels import (
    SAME_DIRECTION_THRESHOLD,
    top_n_indices,
    to_list_column,
    fit_sample_centroids,
    sums_by_label,
    to_unit_matrix,
    normalize_rows,
)

_CLUSTER_STATS_SCHEMA = """
    cluster bigint, size bigint, moved bigint, total array<double>, worst_fit double,
    outlier array<double>"""


def uniform_hash(seed: int, column: str = "vector") -> Column:
    """Hash a column to a deterministic, uniformly distributed value in [0, 1)."""
    return F.pmod(F.xxhash64(F.lit(seed), column), F.lit(1 << 52)) / float(1 << 52)


def approx_count_distinct_vectors() -> Column:
    """Return an aggregate expression that estimates the number of distinct vectors."""
    return F.approx_count_distinct(F.xxhash64("vector"))


def init_centroids(
    vectors: DataFrame,
    num_distinct: int,
    num_clusters: int,
    sample_size: int,
    seed: int,
    passes: int,
) -> np.ndarray:
    """Fit up to `num_clusters` centroids to at most `sample_size` distinct vectors.

    `num_distinct` is the approximate distinct count, used to set the sampling fraction.
    """
    candidates = (
        vectors.select("vector")
        .filter(uniform_hash(seed) < 2 * sample_size / num_distinct)
        .distinct()
    )
    sample = candidates.orderBy(uniform_hash(seed)).limit(sample_size).toArrow()
    return fit_sample_centroids(to_unit_matrix(sample["vector"]), num_clusters, passes)


def nearest_centroids(centroids: np.ndarray, n: int) -> Column:
    """Return the indices of each vector's `n` nearest centroids, nearest first."""

    @F.arrow_udf("array<bigint>")
    def find_nearest(vectors: pa.Array) -> pa.Array:
        return to_list_column(top_n_indices(to_unit_matrix(vectors) @ centroids.T, n))

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for an inferred filter.
    return find_nearest.asNondeterministic()("vector")


def centroids_to_df(
    spark: SparkSession, centroids: np.ndarray, index_col: str
) -> DataFrame:
    """Return one row per centroid, with its vector and its index in `index_col`."""
    columns = {
        index_col: np.arange(len(centroids)),
        "vector": to_list_column(centroids),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(1)


@dataclass(frozen=True)
class Clusters:
    """K-means model: `anchors` are the assignment centroids, `means` the unit cluster means."""

    anchors: np.ndarray
    means: np.ndarray

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Add each vector's cluster and its cosine similarity to the cluster mean."""
        centroids, means = self.anchors, self.means

        @F.arrow_udf("cluster int, similarity double")
        def assign_cluster(column: pa.Array) -> pa.Array:
            unit_vectors = to_unit_matrix(column)
            labels = (unit_vectors @ centroids.T).argmax(axis=1)
            fields = [
                labels.astype(np.int32),
                np.einsum("ij,ij->i", unit_vectors, means[labels]),
            ]
            return pa.StructArray.from_arrays(fields, ["cluster", "similarity"])

        return vectors.withColumn("_place", assign_cluster("vector")).select(
            *vectors.columns, "_place.*"
        )


def fit_clusters(
    vectors: DataFrame,
    num_clusters: int,
    seed: int = 0,
    tolerance: float = 0.015,
    max_passes: int = 1000,
) -> Clusters:
    """Cluster non-zero vectors until the fraction reassigned is at most `tolerance`.

    Centroids are initialized from a bounded sample. Each pass scans all vectors and shuffles only
    per-cluster aggregates. Empty clusters are reseeded as long as another contains vectors with
    different directions. Raises RuntimeError if it does not converge within `max_passes`.
    """
    num_distinct = vectors.select(approx_count_distinct_vectors()).first()[0]
    if not num_distinct:
        return Clusters(np.empty((0, 0)), np.empty((0, 0)))
    previous = current = init_centroids(
        vectors, num_distinct, num_clusters, 256 * num_clusters, seed, passes=100
    )
    centroids_are_means = False
    for _ in range(max_passes):
        stats = _compute_cluster_stats(vectors, previous, current)
        if centroids_are_means and sum(s.moved for s in stats) <= tolerance * sum(
            s.size for s in stats
        ):
            break
        means = normalize_rows(np.array([s.total.toArray() for s in stats]))
        outliers = sorted(
            (s.worst_fit, s.outlier)
            for s in stats
            if s.worst_fit < SAME_DIRECTION_THRESHOLD
        )
        reseeded = [outlier for _, outlier in outliers[: num_clusters - len(means)]]
        previous = current[[s.cluster for s in stats]]
        current = np.vstack([means, *reseeded])
        centroids_are_means = not reseeded
    else:
        raise RuntimeError(f"the clusters are still moving after {max_passes} passes")
    return Clusters(previous, current[: len(previous)])


def _compute_cluster_stats(
    vectors: DataFrame, previous: np.ndarray, current: np.ndarray
) -> list[Row]:
    """Collect one row of statistics per non-empty cluster under the `current` centroids."""
    partial_stats = vectors.select("vector").mapInArrow(
        partial(_compute_partial_cluster_stats, previous, current),
        _CLUSTER_STATS_SCHEMA,
    )
    totals = partial_stats.groupBy("cluster").agg(
        F.sum("size").alias("size"),
        F.sum("moved").alias("moved"),
        Summarizer.sum(array_to_vector("total")).alias("total"),
        F.min("worst_fit").alias("worst_fit"),
        F.min(F.struct("worst_fit", "outlier"))["outlier"].alias("outlier"),
    )
    return sorted(totals.collect(), key=lambda row: row.cluster)


def _compute_partial_cluster_stats(
    previous: np.ndarray, current: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        unit_vectors = to_unit_matrix(batch["vector"])
        scores = unit_vectors @ current.T
        labels = scores.argmax(axis=1)
        similarities = scores.max(axis=1)
        is_reassigned = labels != (unit_vectors @ previous.T).argmax(axis=1)
        order = np.argsort(similarities)
        cluster_ids, worst_indices, sizes = np.unique(
            labels[order], return_index=True, return_counts=True
        )
        yield pa.record_batch(
            {
                "cluster": cluster_ids,
                "size": sizes,
                "moved": np.bincount(labels[is_reassigned], minlength=len(current))[
                    cluster_ids
                ],
                "total": to_list_column(
                    sums_by_label(unit_vectors, labels, len(current))[cluster_ids]
                ),
                "worst_fit": similarities[order[worst_indices]],
                "outlier": to_list_column(unit_vectors[order[worst_indices]]),
            }
        )
