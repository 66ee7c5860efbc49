"""A hierarchical navigable small world (HNSW) index over one shard of unit vectors (Malkov and Yashunin, 2018).

Inserts and searches are batched, so every graph traversal step is a vectorized array operation.
Distances are cosine distances (1 - cosine similarity) in single precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from curbwatch.llm.arrays import counts_to_offsets, ragged_indices

# Batches of index pairs, each stored as two parallel arrays.
Pairs = Iterator[tuple[np.ndarray, np.ndarray]]

# Neighbours selected per new node. This is also the maximum degree on upper layers; the base layer allows twice that.
_DEGREE = 16
_BUILD_BEAM_WIDTH = 40
_MAX_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 20_000

# A candidate is packed into one sortable integer: its distance bits, its node id and an "expanded" flag.
_NO_CANDIDATE = np.iinfo(np.int64).max
_NO_NODE = -1


def _candidates(distances: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    keys = (
        np.maximum(distances, 0).view(np.int32).astype(np.int64) << 32
        | nodes.astype(np.int64) << 1
    )
    return np.where(nodes == _NO_NODE, _NO_CANDIDATE, keys)


def _unpack_node_ids(candidates: np.ndarray) -> np.ndarray:
    return candidates.astype(np.int32) >> 1


def _distances(candidates: np.ndarray) -> np.ndarray:
    """Unpack candidate distances. Empty slots decode to NaN, so they fail every distance check."""
    return (candidates >> 32).astype(np.int32).view(np.float32)


@dataclass
class HnswGraph:
    """An HNSW index with one adjacency array per layer.

    `layers[0]` covers all `vectors`, and each higher layer covers the first sixteenth of the layer below.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> HnswGraph:
        """Build an index over unit vectors, which must be in random order."""
        layers = [np.full((len(vectors), 2 * _DEGREE), _NO_NODE, np.int32)]
        while (layer_size := len(layers[-1]) // _DEGREE) > 1:
            layers.append(np.full((layer_size, _DEGREE), _NO_NODE, np.int32))
        graph = cls(vectors.astype(np.float32), layers)
        start = 1
        for level in reversed(range(len(layers))):
            while start < len(layers[level]):
                stop = min(
                    start + min(max(start // 2, _DEGREE), _MAX_BATCH_SIZE),
                    len(layers[level]),
                )
                graph._insert(np.arange(start, stop), level)
                start = stop
        return graph

    def within(self, queries: np.ndarray, radius: float, beam_width: int) -> Pairs:
        """Yield distinct (query, node) index pairs within `radius`, in bounded batches. Queries must be unit vectors.

        A beam search finds the nearest nodes. A breadth-first search then expands from those in range for as long as
        it stays within the radius, so `beam_width` doesn't limit the number of matches per query.
        """
        for start in range(0, len(queries), _MAX_BATCH_SIZE):
            batch = queries[start : start + _MAX_BATCH_SIZE].astype(np.float32)
            beam = self._entry(batch)
            for level in reversed(range(len(self.layers))):
                beam = self._search_layer(
                    self.layers[level], batch, beam, 1 if level else beam_width
                )
            rows, cols = np.nonzero(_distances(beam) <= radius)
            for query_ids, nodes in self._flood(
                batch, rows, _unpack_node_ids(beam[rows, cols]), radius
            ):
                yield start + query_ids, nodes

    def _measure(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return 1 - np.vecdot(queries, self.vectors[nodes])

    def _entry(self, queries: np.ndarray) -> np.ndarray:
        entry_nodes = np.zeros((len(queries), 1), np.int32)
        return _candidates(self._measure(queries[:, None], entry_nodes), entry_nodes)

    def _search_layer(
        self,
        adjacency: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Return each query's sorted beam after expanding its nearest unexpanded candidate until none remain."""
        beam = np.full((len(queries), beam_width), _NO_CANDIDATE)
        entry_points = entry_points[:, :beam_width]
        beam[:, : entry_points.shape[1]] = np.where(
            entry_points == _NO_CANDIDATE, entry_points, entry_points & ~1
        )
        visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        visited[:, _NO_NODE] = visited[
            np.arange(len(queries))[:, None], _unpack_node_ids(beam)
        ] = True
        while len(
            active := np.flatnonzero(~(expanded := (beam & 1).astype(bool)).all(axis=1))
        ):
            nearest = expanded[active].argmin(axis=1)
            beam[active, nearest] |= 1
            neighbours = adjacency[_unpack_node_ids(beam[active, nearest])]
            rows, cols = np.nonzero(~visited[active[:, None], neighbours])
            query_ids = active[rows]
            nodes = neighbours[rows, cols]
            visited[query_ids, nodes] = True
            candidates = np.full(neighbours.shape, _NO_CANDIDATE)
            candidates[rows, cols] = _candidates(
                self._measure(queries[query_ids], nodes), nodes
            )
            beam[active] = np.sort(np.hstack([beam[active], candidates]))[
                :, :beam_width
            ]
        return beam

    def _insert(self, new_nodes: np.ndarray, top_level: int) -> None:
        queries = self.vectors[new_nodes]
        # Nodes in the same batch aren't reachable in the graph yet, so compare them directly.
        batch_candidates = _candidates(
            1 - queries @ queries.T,
            np.where(new_nodes == new_nodes[:, None], _NO_NODE, new_nodes),
        )
        batch_candidates = np.sort(batch_candidates)[:, :_BUILD_BEAM_WIDTH]
        beam = self._entry(queries)
        for level, adjacency in reversed(list(enumerate(self.layers))):
            beam = self._search_layer(
                adjacency, queries, beam, _BUILD_BEAM_WIDTH if level <= top_level else 1
            )
            if level <= top_level:
                selected = self._diverse(
                    np.sort(np.hstack([beam, batch_candidates]))[:, :_BUILD_BEAM_WIDTH],
                    _DEGREE,
                )
                adjacency[new_nodes, :_DEGREE] = _unpack_node_ids(selected)
                self._link_back(adjacency, new_nodes, selected)

    def _link_back(
        self, adjacency: np.ndarray, new_nodes: np.ndarray, selected: np.ndarray
    ) -> None:
        """Add reverse edges from each neighbour to the nearest new nodes that selected it, pruning on overflow."""
        is_mutual = (
            adjacency[_unpack_node_ids(selected)] == new_nodes[:, None, None]
        ).any(axis=2)
        rows, cols = np.nonzero((selected != _NO_CANDIDATE) & ~is_mutual)
        reverse_edges = _candidates(_distances(selected[rows, cols]), new_nodes[rows])
        targets, target_indices, counts = np.unique(
            _unpack_node_ids(selected[rows, cols]),
            return_inverse=True,
            return_counts=True,
        )
        edges_by_target = np.full((len(targets), counts.max()), _NO_CANDIDATE)
        edges_by_target[ragged_indices(counts)] = reverse_edges[
            np.lexsort((reverse_edges, target_indices))
        ]

        max_degree = adjacency.shape[1]
        for start in range(0, len(targets), _MAX_BATCH_SIZE):
            batch = targets[start : start + _MAX_BATCH_SIZE]
            existing = _candidates(
                self._measure(self.vectors[batch, None], adjacency[batch]),
                adjacency[batch],
            )
            candidates = np.sort(
                np.hstack(
                    [
                        existing,
                        edges_by_target[
                            start : start + _MAX_BATCH_SIZE, : _DEGREE // 2
                        ],
                    ]
                )
            )
            has_overflow = candidates[:, max_degree] != _NO_CANDIDATE
            candidates[has_overflow, :max_degree] = self._diverse(
                candidates[has_overflow], max_degree
            )
            adjacency[batch] = _unpack_node_ids(candidates[:, :max_degree])

    def _diverse(self, candidates: np.ndarray, count: int) -> np.ndarray:
        """Select `count` neighbours from sorted candidates using the HNSW diversity heuristic.

        A candidate is preferred if it is closer to the node than to any previously preferred candidate. This preserves
        edges that lead out of a dense cluster.
        """
        vectors = self.vectors[_unpack_node_ids(candidates)]
        dominates = 1 - vectors @ vectors.mT.copy() < _distances(candidates)[:, None, :]
        is_pruned = candidates == _NO_CANDIDATE
        for col in range(candidates.shape[1] - 1):
            is_pruned[:, col + 1 :] |= (
                dominates[:, col, col + 1 :] & ~is_pruned[:, col, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(is_pruned, kind="stable")[:, :count], axis=1
        )

    @cached_property
    def _both_ways(self) -> tuple[np.ndarray, np.ndarray]:
        """The base layer as an undirected graph in CSR form, so nodes without incoming edges are also reachable."""
        num_nodes = len(self.vectors)
        sources, cols = np.nonzero(self.layers[0] != _NO_NODE)
        targets = self.layers[0][sources, cols].astype(np.int64)
        edge_keys = np.sort(
            np.concatenate(
                [sources * num_nodes + targets, targets * num_nodes + sources]
            )
        )
        sources, targets = np.divmod(
            edge_keys[np.diff(edge_keys, prepend=-1) > 0], num_nodes
        )
        return counts_to_offsets(np.bincount(sources, minlength=num_nodes)), targets

    def _flood(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        nodes: np.ndarray,
        radius: float,
    ) -> Pairs:
        (offsets, neighbours), num_nodes = self._both_ways, len(self.vectors)
        visited = np.zeros(len(queries) * num_nodes, bool)
        queue = query_ids * num_nodes + nodes
        visited[queue] = True
        while len(queue):
            (query_ids, nodes), queue = (
                np.divmod(queue[:_PAIR_BATCH_SIZE], num_nodes),
                queue[_PAIR_BATCH_SIZE:],
            )
            yield query_ids, nodes
            rows, cols = ragged_indices(offsets[nodes + 1] - offsets[nodes])
            frontier = (query_ids * num_nodes)[rows] + neighbours[
                offsets[nodes][rows] + cols
            ]
            frontier = np.sort(frontier[~visited[frontier]])
            frontier = frontier[np.diff(frontier, prepend=-1) > 0]
            visited[frontier] = True
            for batch in np.array_split(
                frontier, len(frontier) // _PAIR_BATCH_SIZE + 1
            ):
                queue = np.append(
                    queue,
                    batch[
                        self._measure(queries[batch // num_nodes], batch % num_nodes)
                        <= radius
                    ],
                )
