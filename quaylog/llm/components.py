"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylog.llm.worker_memory import releases_memory
from quaylog.workspace import stored

# This many edges take 8 MB, which a single task processes faster than another contraction round.
MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return (node, component) for edges (a, b), labelling each component by its smallest node.

    The graph is contracted with shuffles until at most `max_task_edges` edges remain. Each round
    removes roughly half of the nodes or more, so even a long chain needs only O(log n) rounds.
    """
    return _compute_components(edges_df.select("a", "b"), max_task_edges, depth=0)


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute connected components in memory, returning the sorted nodes and their components."""
    nodes, endpoints = np.unique(np.concatenate((src, dst)), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    parent = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    return nodes, nodes[parent]


def _compute_components(
    edges_df: DataFrame, max_task_edges: int, depth: int
) -> DataFrame:
    edges_df = stored(edges_df)
    if edges_df.count() <= max_task_edges:
        return stored(
            edges_df.coalesce(1).mapInArrow(
                _compute_partition_components, "node long, component long"
            )
        )

    hubs_df = stored(_assign_hubs(edges_df, depth))
    contracted_df = (
        edges_df.join(hubs_df.toDF("a", "hub_a"), "a")
        .join(hubs_df.toDF("b", "hub_b"), "b")
        .filter(F.col("hub_a") != F.col("hub_b"))
        .select(
            F.least("hub_a", "hub_b").alias("a"),
            F.greatest("hub_a", "hub_b").alias("b"),
        )
    )
    hub_components_df = _compute_components(
        contracted_df.distinct(), max_task_edges, depth + 1
    ).toDF("hub", "merged")
    labels_df = hubs_df.join(hub_components_df, "hub", "left").select(
        "node", F.coalesce("merged", "hub").alias("label")
    )
    min_nodes_df = labels_df.groupBy("label").agg(F.min("node").alias("component"))
    return stored(
        labels_df.join(stored(min_nodes_df), "label").select("node", "component")
    )


def _assign_hubs(edges_df: DataFrame, depth: int) -> DataFrame:
    """Assign each node a hub: the node with the smallest hash among itself and its neighbours."""
    endpoints_df = edges_df.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
    candidates = (
        F.struct(F.xxhash64(col, F.lit(depth)), F.col(col).alias("hub")) for col in "ab"
    )
    return endpoints_df.groupBy("node").agg(
        F.min(F.least(*candidates))["hub"].alias("hub")
    )


@releases_memory
def _compute_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if buffered_batches := list(batches):
        edges = pa.Table.from_batches(buffered_batches)
        nodes, components = local_connected_components(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "component": components})
