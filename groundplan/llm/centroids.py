"""Balanced centroids and their nearest-neighbour graph: the part of a vector index replicated to every task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_BRANCHING_FACTOR = 16
_LLOYD_ITERATIONS = 12
_GRAPH_DEGREE = 24
_ENTRY_POINTS = 16
_POINTS_PER_BATCH = 512


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between the rows of ``a`` and ``b``."""
    return np.maximum(
        (a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1), 0
    )


def _assign_evenly(distances: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Assign each point to the nearest cluster with spare capacity, giving closer points priority in each round."""
    labels = np.full(len(distances), -1)
    capacity = capacity.copy()
    while len(unassigned := np.flatnonzero(labels < 0)):
        nearest = np.where(capacity > 0, distances[unassigned], np.inf).argmin(axis=1)
        order = np.lexsort((distances[unassigned, nearest], nearest))
        unassigned = unassigned[order]
        nearest = nearest[order]
        accepted = (
            np.arange(len(nearest)) - np.searchsorted(nearest, nearest)
            < capacity[nearest]
        )
        labels[unassigned[accepted]] = nearest[accepted]
        capacity -= np.bincount(nearest[accepted], minlength=len(capacity))
    return labels


def _fit_balanced_centroids(
    points: np.ndarray, count: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield the centroids of ``count`` equal-sized clusters using hierarchical balanced k-means."""
    if count == 1:
        yield points.mean(axis=0)
        return
    leaf_offsets = (
        np.linspace(0, count, min(count, _BRANCHING_FACTOR) + 1).round().astype(int)
    )
    capacity = np.diff(leaf_offsets * len(points) // count)
    centroids = points[rng.choice(len(points), len(capacity), replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        labels = _assign_evenly(squared_distances(points, centroids), capacity)
        centroids = np.stack(
            [points[labels == cluster].mean(axis=0) for cluster in range(len(capacity))]
        )
    for cluster, n_leaves in enumerate(np.diff(leaf_offsets)):
        yield from _fit_balanced_centroids(points[labels == cluster], n_leaves, rng)


def _build_neighbor_graph(centroids: np.ndarray) -> np.ndarray:
    """Build adjacency lists, choosing half of each centroid's neighbours by distance and half by relative distance.

    Relative distance is normalised by the candidate's own nearest-neighbour distance, which makes outliers reachable.
    Each centroid also links to the next by index to keep the graph connected.
    """
    blocks = np.array_split(
        np.arange(len(centroids)), -(-len(centroids) // _POINTS_PER_BATCH)
    )

    def compute_distances(block: np.ndarray) -> np.ndarray:
        distances = squared_distances(centroids[block], centroids)
        distances[np.arange(len(block)), block] = np.inf
        return distances

    nearest_distances = np.concatenate(
        [compute_distances(block).min(axis=1) for block in blocks]
    )
    links = []
    for block in blocks:
        distances = compute_distances(block)
        priorities = distances / nearest_distances.clip(1e-12, 1e12)
        np.put_along_axis(
            priorities,
            np.argsort(distances, axis=1)[:, : _GRAPH_DEGREE // 2],
            -1,
            axis=1,
        )
        priorities[np.arange(len(block)), (block + 1) % len(centroids)] = -1
        links.append(np.argsort(priorities, axis=1)[:, :_GRAPH_DEGREE].astype(np.int32))
    return np.concatenate(links)


class CentroidGraph(NamedTuple):
    """Centroids and the indices of each centroid's neighbours."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, count: int, seed: int = 0) -> CentroidGraph:
        """Fit ``count`` centroids, capped at the number of points, and build their neighbour graph."""
        centroids = np.stack(
            list(
                _fit_balanced_centroids(
                    points, min(count, len(points)), np.random.default_rng(seed)
                )
            )
        )
        return cls(centroids, _build_neighbor_graph(centroids))

    def _walk(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        entry_ids = (
            np.linspace(0, len(self.centroids) - 1, width).round().astype(np.int32)
        )
        beam = np.tile(entry_ids, (len(points), 1))
        distances = squared_distances(points, self.centroids[entry_ids])
        is_open = np.ones(beam.shape, bool)
        visited = np.zeros((len(points), len(self.centroids)), bool)
        visited[:, entry_ids] = True
        while len(rows := np.flatnonzero(is_open.any(axis=1))):
            best = np.where(is_open[rows], distances[rows], np.inf).argmin(axis=1)
            is_open[rows, best] = False
            neighbors = self.links[beam[rows, best]]
            deltas = self.centroids[neighbors] - points[rows, None]
            neighbor_distances = np.where(
                visited[rows[:, None], neighbors],
                np.inf,
                np.einsum("ijk,ijk->ij", deltas, deltas),
            )
            visited[rows[:, None], neighbors] = True
            top_k = np.argsort(
                np.hstack([distances[rows], neighbor_distances]), axis=1, kind="stable"
            )[:, :width]
            for current, new in (
                (beam, neighbors),
                (distances, neighbor_distances),
                (is_open, np.ones(neighbors.shape, bool)),
            ):
                current[rows] = np.take_along_axis(
                    np.hstack([current[rows], new]), top_k, axis=1
                )
        return beam, distances

    def nearest(self, points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Find each point's ``count`` nearest centroids and squared distances by best-first search, closest first."""
        width = min(max(count, _ENTRY_POINTS), len(self.centroids))
        results = [
            self._walk(points[i : i + _POINTS_PER_BATCH], width)
            for i in range(0, len(points), _POINTS_PER_BATCH)
        ]
        centroid_ids, distances = map(np.concatenate, zip(*results))
        return centroid_ids[:, :count], distances[:, :count]

    def within_ratio(
        self, points: np.ndarray, count: int, ratio: float, fill: np.ndarray
    ) -> np.ndarray:
        """Return (point, centroid) indices of nearest centroids within ``ratio`` times the minimum squared distance.

        More centroids are added for a point, if available, until their ``fill`` values sum to at least 1.
        """
        pending, pairs = np.arange(len(points)), []
        while len(pending):
            centroid_ids, distances = self.nearest(points[pending], count)
            cum_fill = np.cumsum(fill[centroid_ids], axis=1)
            is_done = (cum_fill[:, -1] >= 1) | (count >= len(self.centroids))
            is_selected = (
                (distances / ratio <= distances[:, :1])
                | (cum_fill - fill[centroid_ids] < 1)
            ) & is_done[:, None]
            pairs.append(
                [pending[np.nonzero(is_selected)[0]], centroid_ids[is_selected]]
            )
            pending, count = pending[~is_done], 2 * count
        return np.concatenate(pairs, axis=1).astype(np.int32)

    def homes(
        self, points: np.ndarray, count: int, ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign each point to its nearest centroids within ``ratio``, returning (point, centroid) indices.

        A centroid is pruned if it is much closer to an already assigned centroid than to the point. Their posting
        lists are almost always probed together, so storing the point in both would be redundant.
        """
        centroid_ids, distances = self.nearest(points, count)
        is_assigned = distances / ratio <= distances[:, :1]
        for rank in range(1, centroid_ids.shape[1]):
            for prev_rank in range(rank):
                deltas = (
                    self.centroids[centroid_ids[:, rank]]
                    - self.centroids[centroid_ids[:, prev_rank]]
                )
                is_assigned[:, rank] &= ~is_assigned[:, prev_rank] | (
                    16 * (deltas * deltas).sum(axis=1) > distances[:, rank]
                )
        return np.nonzero(is_assigned)[0], centroid_ids[is_assigned]
