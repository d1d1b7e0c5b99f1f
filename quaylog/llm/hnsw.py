"""A hierarchical navigable small world (HNSW) index over the unit vectors of one shard.

See Malkov and Yashunin, "Efficient and Robust Approximate Nearest Neighbor Search Using
Hierarchical Navigable Small World Graphs" (2018). Insertions and searches are batched, so each
hop takes only a few vectorized array operations.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from quaylog.llm.texts import counts_to_offsets, concat_ranges

# Per layer, a node has up to this many edges to earlier nodes, and as many reverse edges.
DEGREE = 16
QUERIES_PER_STEP = 256

_BUILD_BEAM_WIDTH = 32
_DESCENT_BEAM_WIDTH = 4
_PAIRS_PER_STEP = 4096
_NO_NODE = -1

Pairs = tuple[np.ndarray, np.ndarray]


def layer_sizes(num_nodes: int) -> list[int]:
    """Return the layer sizes, bottom first. A layer of size n holds the first n shuffled nodes."""
    sizes = [num_nodes]
    while sizes[-1] >= 2 * DEGREE:
        sizes.append(sizes[-1] // DEGREE)
    return sizes


class Graph:
    """`layers[k][i]` lists the neighbours of node i in layer k. Node 0 is the entry point."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        """Build an index from the vectors, which must be in random order."""
        sizes = layer_sizes(len(vectors))
        graph = cls(
            vectors, [np.full((size, 2 * DEGREE), _NO_NODE, np.int32) for size in sizes]
        )
        reverse_scores = [
            np.full((size, DEGREE), -np.inf, np.float32) for size in sizes
        ]
        start = 1
        while start < len(vectors):
            end = min(
                start + QUERIES_PER_STEP, *(size for size in sizes if size > start)
            )
            graph._insert(np.arange(start, end), reverse_scores)
            start = end
        return graph

    def nearest(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return `beam` approximate nearest neighbours per query, and their cosine similarities."""
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            entry_points, _ = self._search_layer(
                layer, queries, entry_points, _DESCENT_BEAM_WIDTH
            )
        return self._search_layer(self.layers[0], queries, entry_points, beam)

    def within(
        self,
        queries: np.ndarray,
        beam: int,
        threshold: float,
        query_nodes: np.ndarray | None = None,
    ) -> Iterator[Pairs]:
        """Yield bounded batches of (query, node) pairs found with cosine similarity >= `threshold`.

        The search expands from each beam hit through all bottom-layer nodes that meet the
        threshold, so the beam width does not limit the number of matches. Queries that are
        themselves indexed also expand from `query_nodes`.
        """
        queries = queries.astype(np.float32)
        if beam >= len(self.vectors):
            seeds = queries @ self.vectors.T >= threshold
        else:
            nodes, scores = self.nearest(queries, beam)
            seeds = np.zeros((len(queries), len(self.vectors)), bool)
            seeds[np.nonzero(scores >= threshold)[0], nodes[scores >= threshold]] = True
        if query_nodes is not None:
            seeds[np.arange(len(queries)), query_nodes] = True

        offsets, neighbours = self._undirected
        visited = seeds.ravel()
        stack = [np.flatnonzero(seeds)]
        while stack:
            pairs = stack.pop()
            for start in range(0, len(pairs), _PAIRS_PER_STEP):
                query, node = np.divmod(
                    pairs[start : start + _PAIRS_PER_STEP], len(self.vectors)
                )
                is_match = (
                    np.einsum("ij,ij->i", queries[query], self.vectors[node])
                    >= threshold
                )
                query, node = query[is_match], node[is_match]
                yield query, node
                degrees = offsets[node + 1] - offsets[node]
                next_pairs = np.repeat(query * len(self.vectors), degrees)
                next_pairs += neighbours[concat_ranges(offsets[node], degrees)]
                stack.append(np.unique(next_pairs[~visited[next_pairs]]))
                visited[stack[-1]] = True

    @cached_property
    def _undirected(self) -> tuple[np.ndarray, np.ndarray]:
        """The bottom layer's forward edges in CSR form, symmetrized so every node is reachable."""
        sources, slots = np.nonzero(self.layers[0][:, :DEGREE] != _NO_NODE)
        targets = self.layers[0][sources, slots]
        src = np.concatenate((sources, targets))
        dst = np.concatenate((targets, sources))
        offsets = counts_to_offsets(np.bincount(src, minlength=len(self.vectors)))
        return offsets, dst[np.argsort(src, kind="stable")]

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam-search a layer: keep each query's top `beam` nodes and expand them best first."""
        best_nodes = np.full((len(queries), beam), _NO_NODE, np.int32)
        best_scores = np.full(best_nodes.shape, -np.inf, np.float32)
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, _NO_NODE] = True
        active, candidates = np.arange(len(queries)), entry_points
        nodes, scores, unexpanded = (
            best_nodes,
            best_scores,
            np.zeros(best_nodes.shape, bool),
        )
        while len(active):
            unvisited = ~visited[active[:, None], candidates]
            visited[active[:, None], candidates] = True
            cosines = (
                self.vectors.take(candidates, axis=0) @ queries[active, :, None]
            )[:, :, 0]
            scores, nodes, unexpanded = _top_k(
                beam,
                np.hstack((scores, np.where(unvisited, cosines, -np.inf))),
                np.hstack((nodes, np.where(unvisited, candidates, _NO_NODE))),
                np.hstack((unexpanded, unvisited)),
            )
            pending = unexpanded.any(axis=1)
            best_nodes[active[~pending]], best_scores[active[~pending]] = (
                nodes[~pending],
                scores[~pending],
            )
            active, nodes, scores, unexpanded = (
                array[pending] for array in (active, nodes, scores, unexpanded)
            )
            to_expand = np.arange(len(active)), unexpanded.argmax(axis=1)
            unexpanded[to_expand] = False
            candidates = layer[nodes[to_expand]]
        return best_nodes, best_scores

    def _insert(self, batch: np.ndarray, reverse_scores: list[np.ndarray]) -> None:
        """Link each new node to earlier nodes, found by graph search or within the same batch."""
        queries = self.vectors[batch]
        pairwise = np.where(batch[:, None] > batch, queries @ queries.T, -np.inf)
        batch_knn = _top_k(
            _BUILD_BEAM_WIDTH, pairwise, np.where(pairwise > -np.inf, batch, _NO_NODE)
        )
        nodes = np.zeros((len(batch), 1), np.int32)
        for layer, layer_reverse_scores in zip(self.layers[::-1], reverse_scores[::-1]):
            in_layer = batch[0] < len(layer)
            beam = _BUILD_BEAM_WIDTH if in_layer else _DESCENT_BEAM_WIDTH
            nodes, scores = self._search_layer(layer, queries, nodes, beam)
            if in_layer:
                candidates = _top_k(
                    beam, *map(np.hstack, zip((scores, nodes), batch_knn))
                )
                neighbour_scores, layer[batch, :DEGREE] = self._diverse(*candidates)
                _add_reverse_edges(layer, layer_reverse_scores, batch, neighbour_scores)

    def _diverse(self, scores: np.ndarray, nodes: np.ndarray) -> list[np.ndarray]:
        """Select neighbours, preferring those closer to the new node than to any selected so far."""
        candidates = self.vectors.take(nodes, axis=0)
        pairwise = candidates @ candidates.transpose(0, 2, 1)
        preferred = nodes != _NO_NODE
        for i in range(nodes.shape[1] - 1):
            occluded = pairwise[:, i, i + 1 :] > scores[:, i + 1 :]
            preferred[:, i + 1 :] &= ~(occluded & preferred[:, i, None])
        return _top_k(DEGREE, scores + 4 * preferred, scores, nodes)[1:]


def _top_k(k: int, scores: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    """Return each row's top `k` scores in descending order, and the matching `arrays` entries."""
    order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    order += np.arange(len(scores))[:, None] * scores.shape[1]
    return [array.take(order) for array in (scores, *arrays)]


def _add_reverse_edges(
    layer: np.ndarray, reverse_scores: np.ndarray, batch: np.ndarray, scores: np.ndarray
) -> None:
    """Add reverse edges from the batch's neighbours, keeping the nearest DEGREE per node."""
    rows, slots = np.nonzero(layer[batch, :DEGREE] != _NO_NODE)
    targets, inverse = np.unique(layer[batch[rows], slots], return_inverse=True)
    target_idx = np.concatenate((np.repeat(np.arange(len(targets)), DEGREE), inverse))
    sources = np.concatenate((layer[targets, DEGREE:].ravel(), batch[rows]))
    cosines = np.concatenate((reverse_scores[targets].ravel(), scores[rows, slots]))
    starts = counts_to_offsets(np.bincount(target_idx))[:-1]
    top_edges = np.lexsort((-cosines, target_idx))[starts[:, None] + np.arange(DEGREE)]
    layer[targets, DEGREE:], reverse_scores[targets] = (
        sources[top_edges],
        cosines[top_edges],
    )
