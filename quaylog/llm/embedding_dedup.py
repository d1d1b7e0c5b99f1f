"""Near-duplicate detection for embeddings, using one HNSW index per shard."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaylog.llm.components import connected_components, local_connected_components
from quaylog.llm.hnsw import DEGREE, QUERIES_PER_STEP, Graph, Pairs, layer_sizes
from quaylog.llm.texts import counts_to_offsets
from quaylog.workspace import stored

SHARD_VECTORS = 16_384

_SHARD_VALUES = 2 << 20
_INITIAL_BEAM_WIDTH = 16
_RECALL_CHECK_QUERIES = 128
# Also expand nodes this far below the threshold, to find matches reachable only through them.
_SEARCH_MARGIN = 0.02


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.93,
    min_recall: float = 0.995,
    shard_vectors: int = SHARD_VECTORS,
) -> DataFrame:
    """Return the link count and component for each row of `embeddings` (vec_id, embedding, label).

    Vectors with the same label are linked if their double-precision cosine similarity is at least
    `threshold`. Each label's distinct vectors are hash-partitioned into shards of about
    `shard_vectors`, and each shard gets an HNSW index. Every shard is queried with its own vectors
    and those of all later shards, which covers each pair once. Before each search, the beam width
    is doubled until sampled recall against brute force reaches `min_recall`. Links are counted and
    reduced to a spanning forest within each task, so duplicate groups are never expanded to pairs.

    The output columns are vec_id, n_links (number of other rows linked directly), component_id (the
    smallest vec_id in the connected component), kept (vec_id equals component_id) and beam (the
    largest beam width used for the vector's own queries). A row has no links if its label is null,
    or its vector is null, empty, zero or contains a null or non-finite value. Vectors of different
    dimensions are never linked. Duplicate rows link to each other. Other columns are ignored, and
    empty input gives empty output.
    """
    is_valid = F.col("label").isNotNull() & _is_finite_nonzero(F.col("embedding"))
    point = F.struct(F.col("label").alias("label"), F.col("embedding").alias("vector"))
    points = embeddings.select("vec_id", F.when(is_valid, point).alias("point"))
    valid = points.filter(F.col("point").isNotNull())
    distinct = valid.groupBy("point").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes = stored(distinct.withColumn("node", F.monotonically_increasing_id()))

    hits = stored(
        _search_graphs(_build_graphs(nodes, shard_vectors), threshold, min_recall)
    )
    forest = (
        hits.filter(F.col("node") != F.col("root"))
        .select("node", "root")
        .toDF("a", "b")
    )
    totals = hits.groupBy("node").agg(
        F.sum("links").alias("links"), F.max("beam").alias("beam")
    )
    clustered = nodes.join(connected_components(forest), "node", "left")
    clustered = clustered.withColumn("component", F.coalesce("component", "node"))
    min_ids = stored(
        clustered.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    node_stats = clustered.join(totals, "node").join(min_ids, "component")

    n_links = (F.col("links") + F.col("copies") - 1).alias("n_links")
    linked = valid.join(node_stats, "point").select(
        "vec_id", n_links, "component_id", "beam"
    )
    invalid = points.filter(F.col("point").isNull()).select(
        "vec_id", F.lit(0), "vec_id", F.lit(None)
    )
    is_kept = F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
    return linked.union(invalid).select(
        "vec_id", "n_links", "component_id", is_kept, "beam"
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & F.exists(vector, lambda value: value != 0)


def _build_graphs(nodes: DataFrame, shard_vectors: int) -> DataFrame:
    """Index the nodes, adding their space (label and dimension), shard, position and neighbours."""
    space = F.struct("point.label", F.size("point.vector").alias("length")).alias(
        "space"
    )
    points = nodes.select(space, "node", "copies", "point.vector")
    shards_per_row = F.greatest(
        F.lit(1 / shard_vectors), F.col("space.length") / _SHARD_VALUES
    )
    counts = points.groupBy("space").agg(
        F.ceil(F.count("*") * shards_per_row).alias("shards")
    )
    sharded = points.join(stored(counts), "space").withColumns(
        {
            "shard": F.pmod(F.xxhash64("vector"), "shards"),
            "position": F.xxhash64("vector"),
        }
    )
    schema = sharded.withColumn("neighbours", F.lit(None).cast("array<int>")).schema
    return stored(sharded.groupBy("space", "shard").applyInArrow(_build_shard, schema))


def _search_graphs(graphs: DataFrame, threshold: float, min_recall: float) -> DataFrame:
    """Return the link count, local component root and beam width per shard pair and node."""

    def group_by_pair(indexed: Column, asking: Column, *extra_cols: str):
        keys = "space", indexed.alias("indexed"), asking.alias("asking")
        projected = graphs.select(
            *keys, "node", "copies", "vector", "position", *extra_cols
        )
        return projected.toDF(*projected.columns).groupBy("space", "indexed", "asking")

    shard = F.col("shard")
    indexed = group_by_pair(
        shard, F.explode(F.sequence(shard, F.col("shards") - 1)), "neighbours"
    )
    queries = group_by_pair(F.explode(F.sequence(F.lit(0).cast("long"), shard)), shard)
    return indexed.cogroup(queries).applyInArrow(
        partial(_search_shard, threshold, min_recall),
        "node long, links long, root long, beam int",
    )


def _normalize_vectors(shard: pa.Table) -> np.ndarray:
    values = shard["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    vectors = values.reshape(len(shard), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _neighbour_offsets(num_nodes: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return node offsets and per-layer indices into the neighbour lists (bottom layer first)."""
    sizes = layer_sizes(num_nodes)
    offsets = counts_to_offsets(
        sum(np.arange(num_nodes) < size for size in sizes) * 2 * DEGREE
    )
    slots = np.arange(len(sizes) * 2 * DEGREE).reshape(len(sizes), -1)
    return offsets, [offsets[:size, None] + row for size, row in zip(sizes, slots)]


def _build_shard(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("position")
    graph = Graph.build(_normalize_vectors(shard))
    offsets, layer_indices = _neighbour_offsets(len(shard))
    flat = np.empty(offsets[-1], np.int32)
    for layer, idx in zip(graph.layers, layer_indices):
        flat[idx] = layer
    return shard.append_column(
        "neighbours", pa.ListArray.from_arrays(offsets.astype(np.int32), flat)
    )


class _ShardSearch:
    """Searches one shard's index with query vectors from the same or another shard."""

    def __init__(self, indexed: pa.Table, asking: pa.Table, threshold: float):
        self.vectors = _normalize_vectors(indexed)
        self.queries = _normalize_vectors(asking)
        self.same = indexed["node"][0] == asking["node"][0]
        self.threshold = threshold
        flat = indexed["neighbours"].combine_chunks().flatten().to_numpy()
        self.graph = Graph(
            self.vectors, [flat[idx] for idx in _neighbour_offsets(len(indexed))[1]]
        )

    def audited_beam(self, min_recall: float) -> int:
        """Return the first beam width that meets `min_recall` on sampled and synthetic queries.

        Most real queries may have no match, so each synthetic query is generated just within the
        threshold of an indexed vector. A beam as wide as the shard is a full scan and always passes.
        """
        rng = np.random.default_rng(0)
        sample = rng.permutation(len(self.queries))[:_RECALL_CHECK_QUERIES]
        checks = [(self._probes(rng), None), (self.queries[sample], self._own(sample))]
        beam = _INITIAL_BEAM_WIDTH
        while beam < len(self.vectors):
            if all(
                self._recall(queries, beam, ids) >= min_recall
                for queries, ids in checks
            ):
                break
            beam *= 2
        return beam

    def links(self, beam: int) -> Iterator[Pairs]:
        """Yield verified (query, node) pairs; within one shard, only those with node < query."""
        for start in range(0, len(self.queries), QUERIES_PER_STEP):
            batch = np.arange(start, min(start + QUERIES_PER_STEP, len(self.queries)))
            for query, node in self._verified(
                self.queries[batch], beam, self._own(batch)
            ):
                pair_filter = node < batch[query] if self.same else slice(None)
                yield batch[query][pair_filter], node[pair_filter]

    def _own(self, positions: np.ndarray) -> np.ndarray | None:
        return positions if self.same else None

    def _verified(
        self, queries: np.ndarray, beam: int, query_nodes: np.ndarray | None
    ) -> Iterator[Pairs]:
        for query, node in self.graph.within(
            queries, beam, self.threshold - _SEARCH_MARGIN, query_nodes
        ):
            is_match = (
                np.einsum("ij,ij->i", queries[query], self.vectors[node])
                >= self.threshold
            )
            yield query[is_match], node[is_match]

    def _probes(self, rng: np.random.Generator) -> np.ndarray:
        targets = self.vectors[
            rng.integers(len(self.vectors), size=2 * _RECALL_CHECK_QUERIES)
        ]
        orthogonal = rng.normal(size=targets.shape)
        orthogonal -= targets * (orthogonal * targets).sum(axis=1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        cosine = self.threshold + (1 - self.threshold) / 100
        return cosine * targets + np.sqrt(1 - cosine**2) * orthogonal

    def _recall(
        self, queries: np.ndarray, beam: int, query_nodes: np.ndarray | None
    ) -> float:
        """Return the mean recall over queries that have at least one true match."""
        ground_truth = queries @ self.vectors.T >= self.threshold
        if query_nodes is not None:
            ground_truth[np.arange(len(queries)), query_nodes] = False
        hits = np.zeros(len(queries))
        for query, node in self._verified(queries, beam, query_nodes):
            hits += np.bincount(query, ground_truth[query, node], len(queries))
        expected = ground_truth.sum(axis=1)
        return (
            (hits[expected > 0] / expected[expected > 0]).mean()
            if expected.any()
            else 1.0
        )


def _search_shard(
    threshold: float, min_recall: float, indexed: pa.Table, asking: pa.Table
) -> pa.Table:
    indexed, asking = indexed.sort_by("position"), asking.sort_by("position")
    search = _ShardSearch(indexed, asking, threshold)
    beam = search.audited_beam(min_recall)

    combined = pa.concat_tables(
        side.select(["node", "copies"]) for side in (indexed, asking)
    )
    nodes = combined["node"].to_numpy()
    copies = combined["copies"].to_numpy()
    links = np.zeros(len(nodes), np.int64)
    root = np.arange(len(nodes))
    for query, node in search.links(beam):
        query = query + len(indexed)
        np.add.at(links, query, copies[node])
        np.add.at(links, node, copies[query])
        if (disjoint := root[query] != root[node]).any():
            old_roots, new_roots = local_connected_components(
                root[query[disjoint]], root[node[disjoint]]
            )
            root[old_roots] = new_roots
            root = root[root]
    is_query = np.arange(len(nodes)) >= len(indexed)
    beams = pa.array(np.full(len(nodes), beam, np.int32), mask=~is_query)
    result = pa.table(
        {"node": nodes, "links": links, "root": nodes[root], "beam": beams}
    )
    return result.filter(is_query | (links > 0))
