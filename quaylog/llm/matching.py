"""Clustering of similar texts from hash buckets, without materialising all pairs in a bucket.

Two texts have an edge if they share a bucket and pass verification. Only the connected components
are needed, so each task returns a spanning forest and skips pairs that are already connected.

1. Buckets with the same smallest member, the pivot, form a *neighbourhood*. Near-duplicates share
   most of their buckets, so a text is shuffled to a few neighbourhoods instead of to every bucket.
2. Each neighbourhood is hash-partitioned into *blocks* of bounded size. Each block is matched in
   one task, together with the pivot. This resolves all single-block neighbourhoods and, at linear
   cost, all large clusters of near-duplicates.
3. In larger neighbourhoods, members still outside the largest component are matched against each
   other and against that component, one pair of blocks at a time. No match is missed, regardless
   of neighbourhood size.
"""

import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaylog.llm.components import connected_components
from quaylog.llm.texts import slice_bounds
from quaylog.llm.worker_memory import releases_memory
from quaylog.session import task_count
from quaylog.workspace import stored

TileMatcher = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

BLOCK_ROWS = 512
_BLOCK_BYTES = 4 << 20
_EDGES_PER_BATCH = 50_000
_SCREENING_THRESHOLD = 6


@dataclass(frozen=True)
class SimilarityVerifier:
    """Callbacks that determine whether texts are similar.

    `prepare` converts texts to items, and `similar` compares two items. `screen` is an optional
    prefilter that takes n items and returns an n by n boolean matrix. The matrix must be true for
    every pair that `similar` accepts.
    """

    prepare: Callable[[pa.Array], Sequence]
    similar: Callable[[Any, Any], bool]
    screen: Callable[[Sequence], np.ndarray] | None = None


class _Member(NamedTuple):
    tile: tuple[int, int, int]
    block: int
    node: int
    keys: np.ndarray
    item: Any


def cluster_similar_nodes(
    nodes: DataFrame,
    fetch_texts: Callable[[DataFrame], DataFrame],
    verifier: SimilarityVerifier,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return (node, component) for each matched node, labelling components by their smallest node.

    `nodes` is a materialised DataFrame with a unique long `node`, the `size` of its text and an
    array `keys`. Nodes share a bucket if they have the same key at the same position. `fetch_texts`
    takes the candidate rows of `nodes` and returns them with their `text`.
    """
    members = stored(
        _find_shared_buckets(nodes).join(nodes, "node").drop("bucket").distinct()
    )
    texts = stored(
        fetch_texts(members.drop("pivot").distinct()).select("node", "keys", "text")
    )
    return cluster_neighbourhoods(
        members, texts, partial(_match_tiles, verifier), block_rows
    )


def cluster_neighbourhoods(
    members: DataFrame,
    texts: DataFrame,
    matcher: TileMatcher,
    block_rows: int = BLOCK_ROWS,
    paired_rows: int | None = None,
) -> DataFrame:
    """Cluster materialised neighbourhoods (pivot, node, size) using their `texts` (node, ...).

    Returns (node, component), as `cluster_similar_nodes` does.

    `matcher` receives rows with pivot, low, high, block and the columns of `texts`, sorted by the
    tile key (pivot, low, high). It returns edges (a, b) that connect the matches within each tile.
    Where low and high differ, only cross-block pairs need comparing. Each row also has a
    `component`: a node it is already known to be connected to, or otherwise its own node.

    A text is shuffled once for each block paired with its own, so paired blocks should be as large
    as `matcher` can handle. `paired_rows` sets their size and defaults to `block_rows`.
    """
    members = members.select("pivot", "node", "size")
    block_counts = stored(
        members.groupBy("pivot").agg(_block_count(block_rows).alias("blocks"))
    )

    components = connected_components(
        _find_edges(_build_single_block_tiles(members, block_counts), texts, matcher)
    )
    large_pivots = block_counts.filter(F.col("blocks") > 1).select("pivot")
    if large_pivots.isEmpty():
        return components
    paired_block_count = _block_count(paired_rows or block_rows)
    tiles = _build_block_pair_tiles(
        members.join(large_pivots, "pivot"), components, paired_block_count
    )
    return connected_components(_find_edges(tiles, texts, matcher).union(components))


def _block_count(block_rows: int) -> Column:
    return F.ceil(F.greatest(F.count("*") / block_rows, F.sum("size") / _BLOCK_BYTES))


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return (bucket, node, pivot) for buckets with at least two members."""
    entries = nodes.select("node", F.posexplode("keys"))
    keyed = entries.select("node", F.xxhash64("pos", "col").alias("bucket"))
    buckets = keyed.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n")
    )
    shared_buckets = stored(buckets.filter(F.col("n") > 1).drop("n"))
    return keyed.join(shared_buckets.hint("shuffle_hash"), "bucket")


def _build_single_block_tiles(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the pivot to every block."""
    own_block = F.array(F.pmod(F.xxhash64("pivot", "node"), F.col("blocks")))
    all_blocks = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    block = F.explode(
        F.when(F.col("node") == F.col("pivot"), all_blocks).otherwise(own_block)
    )
    assigned = members.join(block_counts, "pivot").select(
        "pivot", "node", block.alias("block")
    )
    return assigned.withColumns({"partner": F.col("block"), "component": F.col("node")})


def _build_block_pair_tiles(
    members: DataFrame, components: DataFrame, block_count: Column
) -> DataFrame:
    """Build one tile per block pair, skipping pairs within a neighbourhood's largest component.

    Members outside that component go in the first blocks, and its own members go in the rest.
    """
    labelled = members.join(components, "node", "left")
    labelled = stored(labelled.withColumn("component", F.coalesce("component", "node")))
    sizes = labelled.groupBy("pivot", "component").count()
    largest = sizes.groupBy("pivot").agg(
        F.max(F.struct("count", "component"))["component"]
    )
    flagged = labelled.join(stored(largest.toDF("pivot", "main")), "pivot")
    flagged = flagged.withColumn("apart", F.col("component") != F.col("main"))
    blocks_per_side = flagged.groupBy("pivot", "apart").agg(block_count.alias("n"))
    blocks_per_pivot = blocks_per_side.groupBy("pivot").agg(
        F.sum(F.when(F.col("apart"), F.col("n"))).alias("first"),
        F.sum("n").alias("all"),
    )
    unresolved = stored(blocks_per_pivot.filter(F.col("first").isNotNull()))

    num_outside = F.col("first")
    num_blocks = F.col("all")
    node_hash = F.xxhash64("node")
    block = F.when(F.col("apart"), F.pmod(node_hash, num_outside))
    block = block.otherwise(num_outside + F.pmod(node_hash, num_blocks - num_outside))
    partners = F.sequence(
        F.lit(0).cast("long"),
        F.when(F.col("apart"), num_blocks).otherwise(num_outside) - 1,
    )
    return flagged.join(unresolved, "pivot").select(
        "pivot",
        "node",
        "component",
        block.alias("block"),
        F.explode(partners).alias("partner"),
    )


def _find_edges(tiles: DataFrame, texts: DataFrame, matcher: TileMatcher) -> DataFrame:
    low = F.least("block", "partner")
    high = F.greatest("block", "partner")
    rows = tiles.join(texts, "node").select(
        "pivot",
        low.alias("low"),
        high.alias("high"),
        "block",
        *texts.columns,
        "component",
    )
    tile_key = ["pivot", "low", "high"]
    ordered = rows.repartition(
        task_count(rows.sparkSession), *tile_key
    ).sortWithinPartitions(*tile_key)
    return ordered.mapInArrow(matcher, "a long, b long")


@releases_memory
def _match_tiles(
    verifier: SimilarityVerifier, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tiles = itertools.groupby(
        _iter_members(verifier, batches), key=lambda member: member.tile
    )
    edges = (
        edge for _, tile in tiles for edge in _find_spanning_edges(verifier, list(tile))
    )
    for chunk in itertools.batched(edges, _EDGES_PER_BATCH):
        yield pa.record_batch(
            [pa.array(nodes, pa.int64()) for nodes in zip(*chunk)], ["a", "b"]
        )


def _iter_members(
    verifier: SimilarityVerifier, batches: Iterator[pa.RecordBatch]
) -> Iterator[_Member]:
    for batch in batches:
        for start, count in slice_bounds(batch["text"]):
            *id_columns, keys, texts, _ = batch.slice(start, count).columns
            pivot, low, high, block, node = (
                column.to_numpy().tolist() for column in id_columns
            )
            keys = keys.flatten().to_numpy().reshape(count, -1).copy()
            items = verifier.prepare(texts)
            yield from map(_Member, zip(pivot, low, high), block, node, keys, items)


def _find_spanning_edges(
    verifier: SimilarityVerifier, tile: list[_Member]
) -> Iterator[tuple[int, int]]:
    """Yield a tile's verified edges, skipping candidate pairs that are already connected."""
    _, blocks, nodes, keys, items = zip(*tile)
    keys = np.array(keys)
    candidates = (keys[:, None] == keys).any(axis=2)
    _, low, high = tile[0].tile
    if low != high:
        candidates &= np.not_equal.outer(blocks, blocks)
    if verifier.screen and len(tile) >= _SCREENING_THRESHOLD:
        candidates &= verifier.screen(items)
    labels = np.arange(len(tile))
    for i in range(1, len(tile)):
        pending = candidates[i, :i].nonzero()[0]
        while len(pending):
            j, pending = pending[0], pending[1:]
            if verifier.similar(items[j], items[i]):
                yield nodes[j], nodes[i]
                labels[labels == labels[i]] = labels[j]
                pending = pending[labels[pending] != labels[i]]
