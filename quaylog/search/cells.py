"""Approximate nearest neighbor search with an inverted file (IVF) index.

Vectors are partitioned into cells, the leaves of a k-means tree. The top level is small enough to
broadcast; any lower levels are DataFrames. Cell size and work per query therefore stay stable as
the dataset grows. The number of cells searched per query (nprobe) is tuned from measured recall.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaylog.functions.vectors import unit_vector
from quaylog.operators.merges import salted_left_join
from quaylog.operators.ranking import top_n
from quaylog.search.clustering import (
    approx_count_distinct_vectors,
    uniform_hash,
    nearest_centroids,
    init_centroids,
)
from quaylog.search.kernels import to_list_column, fit_sample_centroids, to_unit_matrix
from quaylog.search.nearest import MAX_BROADCAST_PROBES, nearest
from quaylog.workspace import materialize

FAN_OUT = 1024
CELL_SIZE = 4096

# Every query searches this cell. It holds the first k rows, so there are always enough candidates.
COMMON_CELL = -1

_SAMPLES_PER_CENTROID = 32
_KMEANS_ITERATIONS = 10
_TUNING_PROBES = 256
_MIN_NPROBE = 8


@dataclass(frozen=True)
class IvfIndex:
    """IVF index holding vectors by cell, centroids for each tree level, and nprobe (`visits`)."""

    members: DataFrame
    top: np.ndarray
    lower_levels: tuple[DataFrame, ...]
    visits: int

    def search(
        self, probes: DataFrame, max_broadcast: int = MAX_BROADCAST_PROBES
    ) -> DataFrame:
        """Run `nearest`, scoring each probe only against the cells it is routed to."""
        routed = probes.withColumn("cell", F.lit(COMMON_CELL).cast("bigint"))
        if len(self.top):
            routed = routed.unionByName(self.route(probes, self.visits).drop("rank"))
        return nearest(routed, self.members, max_broadcast)

    def route(self, probes: DataFrame, nprobe: int) -> DataFrame:
        """Return a row with cell and rank for each of a probe's `nprobe` nearest cells."""
        routed = _probe_top_level(probes, self.top, nprobe)
        for centroids in self.lower_levels:
            routed = _probe_child_cells(probes, routed, centroids, nprobe)
        return routed


def build_index(
    vectors: DataFrame,
    k: int,
    recall: float,
    earlier_only: bool = False,
    seed: int = 0,
    fan_out: int = FAN_OUT,
    cell_size: int = CELL_SIZE,
) -> IvfIndex:
    """Build an IVF index over (row_id, non-zero vector) rows, targeting the given `recall` at k.

    It is tuned for external queries or, with `earlier_only`, for members searching lower row_ids.
    """
    vectors = vectors.select("row_id", "vector")
    num_distinct = vectors.select(approx_count_distinct_vectors()).first()[0]
    if not num_distinct:
        empty_members = vectors.withColumn("cell", F.lit(0).cast("bigint"))
        return IvfIndex(empty_members, np.empty((0, 0)), (), 0)
    num_cells = min(fan_out, math.isqrt(num_distinct))
    top_centroids = init_centroids(
        vectors,
        num_distinct,
        num_cells,
        num_cells * _SAMPLES_PER_CENTROID,
        seed,
        _KMEANS_ITERATIONS,
    )

    probes = vectors.withColumnRenamed("row_id", "query_id")
    assigned = _probe_top_level(probes, top_centroids, 1)
    lower_levels = []
    while num_cells * cell_size < num_distinct:
        assigned = materialize(assigned)
        lower_levels.append(
            materialize(_split_cells(assigned, seed, fan_out, cell_size))
        )
        assigned = _probe_child_cells(probes, assigned, lower_levels[-1], 1)
        num_cells *= fan_out

    max_common_id = (
        vectors.select("row_id")
        .orderBy("row_id")
        .limit(k)
        .agg(F.max("row_id"))
        .scalar()
    )
    cell = F.when(F.col("query_id") <= max_common_id, COMMON_CELL).otherwise(
        F.col("cell")
    )
    members = assigned.select(
        cell.alias("cell"), F.col("query_id").alias("row_id"), "vector"
    )
    index = IvfIndex(
        materialize(members), top_centroids, tuple(lower_levels), _MIN_NPROBE
    )
    if num_cells <= _MIN_NPROBE:
        return index
    return replace(index, visits=_tune_nprobe(index, k, recall, earlier_only, seed))


def find_earlier_neighbors(
    vectors: DataFrame, k: int, recall: float = 0.97, **options: int
) -> DataFrame:
    """Find each row's approximate `k` nearest rows with a lower row_id; query_id is its own row_id.

    Only the first `k` duplicates of a vector can be returned, so the rest are not indexed.
    Duplicates therefore cost no more than distinct rows. `options` are passed to `build_index`.
    """
    vectors = vectors.select("row_id", "vector")
    candidates = materialize(top_n(vectors, ["vector"], ["row_id"], k))
    index = build_index(candidates, k, recall, earlier_only=True, **options)
    return index.search(_as_probes(vectors, k, earlier_only=True), max_broadcast=0)


def _as_probes(vectors: DataFrame, k: int, earlier_only: bool) -> DataFrame:
    probes = vectors.select(
        F.col("row_id").alias("query_id"), "vector", F.lit(k).alias("k")
    )
    return probes.withColumn("before", F.col("query_id")) if earlier_only else probes


def _probe_top_level(
    probes: DataFrame, centroids: np.ndarray, nprobe: int
) -> DataFrame:
    with_cells = probes.withColumn("cells", nearest_centroids(centroids, nprobe))
    exploded = with_cells.select(
        *probes.columns, F.posexplode("cells").alias("rank", "cell")
    )
    return exploded.withColumn("rank", F.col("rank") + 1)


def _probe_child_cells(
    probes: DataFrame, routed: DataFrame, centroids: DataFrame, nprobe: int
) -> DataFrame:
    """Route each probe to the `nprobe` nearest children of its current cells."""
    parent_probes = routed.select(
        "query_id", "vector", "cell", F.lit(nprobe).alias("k")
    )
    children = nearest(parent_probes, centroids).select(
        "query_id", "rank", F.col("row_id").alias("cell")
    )
    return probes.join(children, "query_id")


def _split_cells(
    assigned: DataFrame, seed: int, fan_out: int, cell_size: int
) -> DataFrame:
    """Fit the next level's centroids, returning cell (parent ID), row_id (child ID) and vector."""
    sizes = assigned.groupBy("cell").agg(approx_count_distinct_vectors().alias("size"))
    num_children = F.least(F.ceil(F.col("size") / cell_size), F.lit(fan_out))
    with_sizes = salted_left_join(
        assigned,
        sizes.withColumn("children", num_children),
        ["cell"],
        spread_by="query_id",
    )
    sampled = with_sizes.filter(
        uniform_hash(seed) < F.col("children") * _SAMPLES_PER_CENTROID / F.col("size")
    )
    distinct_samples = sampled.select(
        "cell", "children", "vector", uniform_hash(seed).alias("draw")
    ).distinct()
    schema = "cell bigint, row_id bigint, vector array<double>"
    return distinct_samples.groupBy("cell").applyInArrow(
        lambda sample: _fit_child_centroids(sample, fan_out), schema
    )


def _fit_child_centroids(sample: pa.Table, fan_out: int) -> pa.Table:
    parent_id = sample["cell"][0].as_py()
    num_children = sample["children"][0].as_py()
    unit_vectors = to_unit_matrix(sample.sort_by("draw")["vector"])
    centroids = fit_sample_centroids(unit_vectors, num_children, _KMEANS_ITERATIONS)
    return pa.table(
        {
            "cell": np.full(len(centroids), parent_id),
            "row_id": parent_id * fan_out + np.arange(len(centroids)),
            "vector": to_list_column(centroids),
        }
    )


def _tune_nprobe(
    index: IvfIndex, k: int, recall: float, earlier_only: bool, seed: int
) -> int:
    """Find an nprobe that meets the target recall against exact search on sampled members."""
    members = index.members
    sampled = members.orderBy(uniform_hash(seed, "row_id")).limit(_TUNING_PROBES)
    if not earlier_only:
        sampled = sampled.withColumn("vector", _perturb_vector(seed))
    tuning_probes = materialize(_as_probes(sampled, k, earlier_only))
    exact_neighbors = nearest(tuning_probes, members)
    # Safe to broadcast: there are at most k neighbors per tuning probe.
    neighbor_cells = members.join(
        F.broadcast(exact_neighbors.select("query_id", "row_id")), "row_id"
    )
    neighbor_cells = materialize(neighbor_cells.select("query_id", "cell"))

    def estimate_nprobe(max_nprobe: int) -> float:
        routes = index.route(tuning_probes, max_nprobe).select(
            "query_id", "cell", "rank"
        )
        rank_or_inf = F.coalesce("rank", F.lit(math.inf))
        rank = F.when(F.col("cell") == COMMON_CELL, 0).otherwise(rank_or_inf)
        ranks = neighbor_cells.join(routes, ["query_id", "cell"], "left")
        return ranks.select(F.percentile_approx(rank, recall)).first()[0] or 0

    nprobe = _MIN_NPROBE**2
    while (required_nprobe := estimate_nprobe(nprobe)) == math.inf:
        nprobe *= _MIN_NPROBE
    # A smaller nprobe can prune the parents of cells that a wider search ranks highly.
    nprobe = max(int(required_nprobe), _MIN_NPROBE)
    while index.lower_levels and estimate_nprobe(nprobe) == math.inf:
        nprobe += nprobe // 2
    return nprobe


def _perturb_vector(seed: int) -> Column:
    """Normalize the vector and add noise of roughly unit norm to simulate an external query.

    Queries are farther from indexed vectors than those are from each other, so their neighbors
    span more cells. Tuning on indexed vectors alone would underestimate nprobe.
    """
    # Uniform noise in [-1, 1] has a variance of 1/3 per dimension.
    noise_scale = F.sqrt(3 / F.size("vector"))
    return F.transform(
        unit_vector(F.col("vector")),
        lambda x, dim: x + noise_scale * F.hash(F.lit(seed), "row_id", dim) / (1 << 31),
    )
