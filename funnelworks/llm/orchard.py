"""Vectorized exact nearest-neighbour search over a codebook.

See Orchard, "A fast nearest-neighbor search algorithm" (ICASSP 1991). Each entry stores a list of the other entries
sorted by distance. The search scans the list of a point's current best entry and switches lists whenever it finds a
closer one. By the triangle inequality, no neighbour beyond twice the current best distance can be as close to the
point, so the scan stops there.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

END_OF_LIST = np.iinfo(np.int64).max


class NearestNeighbours(NamedTuple):
    """Each point's nearest entry and squared distance, and the total number of distances computed."""

    entries: np.ndarray
    distances: np.ndarray
    measured: int


class OrchardIndex:
    """Precomputed neighbour lists for a codebook of integer vectors."""

    def __init__(self, entries: np.ndarray) -> None:
        self._entries = entries
        pairwise_distances = np.array(
            [_squared_distances(entries, entry) for entry in entries]
        )
        np.fill_diagonal(pairwise_distances, END_OF_LIST)
        self._neighbours = pairwise_distances.argsort(axis=1, kind="stable")
        # A neighbour at distance n is within twice a point's distance d if d^2 >= n^2 / 4.
        self._reached_from = -(-np.sort(pairwise_distances, axis=1) // 4)
        self._reached_from[:, -1] = END_OF_LIST

        self._widest = np.ptp(entries, axis=0).argmax()
        self._along_widest = entries[:, self._widest].argsort(kind="stable")

    def nearest(self, points: np.ndarray) -> NearestNeighbours:
        """Find the nearest entry for each point, breaking ties by the lowest index."""
        best = self._first_guesses(points)
        distances = _squared_distances(points, self._entries[best])
        active = np.arange(len(points))
        cursors = np.zeros(len(points), np.int64)
        visited = np.zeros((len(points), len(self._entries)), bool)
        visited[active, best] = True
        while len(active):
            in_range = self._reached_from[best[active], cursors] <= distances[active]
            active = active[in_range]
            cursors = cursors[in_range]
            neighbours = self._neighbours[best[active], cursors]
            cursors += 1

            unvisited = np.flatnonzero(~visited[active, neighbours])
            rows = active[unvisited]
            candidates = neighbours[unvisited]
            visited[rows, candidates] = True
            new_distances = _squared_distances(
                points.take(rows, 0), self._entries.take(candidates, 0)
            )
            better = np.flatnonzero(
                new_distances < distances[rows] + (candidates < best[rows])
            )
            best[rows[better]], distances[rows[better]], cursors[unvisited[better]] = (
                candidates[better],
                new_distances[better],
                0,
            )
        return NearestNeighbours(best, distances, np.count_nonzero(visited))

    def _first_guesses(self, points: np.ndarray) -> np.ndarray:
        """Return each point's nearest entry along the axis on which the entries have the widest range."""
        values = self._entries[self._along_widest, self._widest]
        return self._along_widest[
            np.searchsorted((values[:-1] + values[1:]) // 2, points[:, self._widest])
        ]


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    differences = points - others
    return np.einsum("ij,ij->i", differences, differences)
