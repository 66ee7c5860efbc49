"""Per-shard nearest neighbour search by collision counting, based on Huang et al., "Query-Aware LSH" (2015).

Each hash table is a single random projection, stored as a sorted array. A vector *collides* with a query in a table if
it falls within a window centred on the query's projection. Increasing the search radius only widens the windows
("virtual rehashing"), so only newly covered entries are counted. Vectors that reach the collision threshold become
candidates and have their exact distances computed. The search stops once k candidates lie within the radius.
"""

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np

from curbwatch.llm.vectors import normalize_rows

_NUM_TABLES = 128
# Window half-width as a multiple of the radius. Collision counts best separate near and far vectors around this value.
_HALF_WIDTH = 1.4
_LEAST_GROWTH, _MOST_GROWTH = 1.15, 8.0
_NUM_TRIALS = 2000
_QUERY_BATCH_SIZE = 256


class CollisionIndex:
    """LSH index that finds the k-th neighbour with probability `recall`, and closer ones with higher probability."""

    def __init__(self, vectors: np.ndarray, recall: float):
        self._vectors = vectors
        rng = np.random.default_rng(0)
        dim = vectors.shape[1]
        # Orthogonal directions give lower-variance collision counts than independent ones.
        shape = (dim, min(dim, _NUM_TABLES))
        bases = [
            np.linalg.qr(rng.standard_normal(shape)).Q.T
            for _ in range(ceil(_NUM_TABLES / dim))
        ]
        self._directions = np.vstack(bases)[:_NUM_TABLES] * sqrt(dim)
        trial_projections = (
            normalize_rows(rng.standard_normal((_NUM_TRIALS, dim))) @ self._directions.T
        )
        self._enough = int(
            np.quantile(
                (np.abs(trial_projections) <= _HALF_WIDTH).sum(axis=1), 1 - recall
            )
        )

        projections = self._directions @ vectors.T
        self._members = np.argsort(projections)
        self._positions = np.take_along_axis(projections, self._members, axis=1)

    def search(
        self, queries: np.ndarray, k: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and distances of all candidates evaluated for each query's `k` nearest neighbours."""
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            for distances in self._distances(
                queries[batch], np.minimum(k[batch], len(self._vectors))
            ):
                candidates = np.flatnonzero(~np.isnan(distances))
                yield candidates, distances[candidates]

    def _distances(self, queries: np.ndarray, k: np.ndarray) -> np.ndarray:
        """Return a distance matrix with one row per query and NaN for vectors that were not evaluated."""
        num_vectors = len(self._vectors)
        indices = self._members.ravel()
        centres = queries @ self._directions.T
        lows = self._find(centres, "left")
        highs = lows.copy()
        radii = self._first_radii(centres, lows, k)
        collisions = np.zeros((len(queries), num_vectors), np.int16)
        distances = np.full((len(queries), num_vectors), np.nan)

        active = np.arange(len(queries))
        while len(active):
            half_width = _HALF_WIDTH * radii[active, None]
            pending = []
            windows = self._find(centres[active] - half_width, "left"), self._find(
                centres[active] + half_width, "right"
            )
            for query, low, high in zip(active, *windows):
                new_ranges = zip(
                    [*low.tolist(), *highs[query].tolist()],
                    [*lows[query].tolist(), *high.tolist()],
                )
                counts = collisions[query]
                query_distances = distances[query]
                counts += np.bincount(
                    np.concatenate([indices[a:b] for a, b in new_ranges]),
                    minlength=num_vectors,
                )
                lows[query], highs[query] = low, high

                new_candidates = np.flatnonzero(
                    (counts >= self._enough) & np.isnan(query_distances)
                )
                query_distances[new_candidates] = np.linalg.norm(
                    self._vectors[new_candidates] - queries[query], axis=1
                )
                kth_distance = np.partition(query_distances, k[query] - 1)[k[query] - 1]
                if not kth_distance <= radii[query]:
                    # Collision counts grow no faster than the windows, so this step doesn't overshoot.
                    growth = self._enough / max(
                        np.partition(counts, -k[query])[-k[query]], 1
                    )
                    radii[query] = np.fmin(
                        kth_distance,
                        radii[query] * min(max(growth, _LEAST_GROWTH), _MOST_GROWTH),
                    )
                    pending.append(query)
            active = np.array(pending, np.int64)
        return distances

    def _find(self, projections: np.ndarray, side: str) -> np.ndarray:
        """Return the insertion point for each query and table, as an index into the flattened tables."""
        indices = [
            np.searchsorted(table, column, side)
            for table, column in zip(self._positions, projections.T)
        ]
        return np.column_stack(indices) + np.arange(_NUM_TABLES) * len(self._vectors)

    def _first_radii(
        self, centres: np.ndarray, indices: np.ndarray, k: np.ndarray
    ) -> np.ndarray:
        """Choose initial radii so a typical window covers about `k` entries and is wider than the rounding error."""
        upper_indices = np.minimum(
            indices + k[:, None] // 2,
            np.arange(1, _NUM_TABLES + 1) * len(self._vectors) - 1,
        )
        gaps = np.median(
            np.abs(self._positions.ravel()[upper_indices] - centres), axis=1
        )
        return (
            np.maximum(gaps, 1e-12 * np.abs(centres).max(axis=1) + np.finfo(float).tiny)
            / _HALF_WIDTH
        )
