"""The in-memory part of a vector index: balanced centroids and their nearest-neighbour graph.

All points are unit vectors, and distances are squared Euclidean.
"""

from dataclasses import dataclass

import numpy as np

from supplywarden.distributed.batches import iter_row_slices

_DEGREE = 24
_BEAM_WIDTH = 16
_ENTRY_POINTS = 64
_SPLIT_PASSES = 5
_MAX_VALUES_PER_BATCH = 1 << 22


def fit_balanced_centroids(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit centroids for ``n_clusters`` equal-sized clusters by recursive balanced 2-means bisection.

    Sibling clusters are adjacent in the result.
    """
    centre = points.mean(axis=0)
    if n_clusters == 1:
        norm = np.linalg.norm(centre)
        return (centre / norm if norm else points[0])[None]
    split_index = len(points) * (n_clusters // 2) // n_clusters
    direction = points[np.argmin(points @ centre)] - centre
    for _ in range(_SPLIT_PASSES):
        left, right = np.split(
            points[np.argpartition(points @ direction, split_index)], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    halves = fit_balanced_centroids(left, n_clusters // 2), fit_balanced_centroids(
        right, n_clusters - n_clusters // 2
    )
    return np.vstack(halves)


def build_centroid_edges(centroids: np.ndarray) -> np.ndarray:
    """Return each centroid's nearest neighbours, always including the next one for connectivity."""
    n_centroids = len(centroids)
    edges = np.empty((n_centroids, min(_DEGREE, max(1, n_centroids - 1))), np.int32)
    for block in iter_row_slices(n_centroids, _MAX_VALUES_PER_BATCH // n_centroids):
        node_ids = np.arange(n_centroids)[block]
        distances = -centroids[block] @ centroids.T
        distances[node_ids - block.start, node_ids] = np.inf
        distances[node_ids - block.start, (node_ids + 1) % n_centroids] = -np.inf
        edges[block] = np.argpartition(distances, edges.shape[1] - 1)[
            :, : edges.shape[1]
        ]
    return edges


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids and their adjacency lists from :func:`build_centroid_edges`."""

    centroids: np.ndarray
    links: np.ndarray

    @property
    def block_rows(self) -> int:
        """The number of points to pass per search call to keep memory usage bounded."""
        n_centroids, n_dims = self.centroids.shape
        return max(1, _MAX_VALUES_PER_BATCH // max(n_centroids, _ENTRY_POINTS * n_dims))

    def _distances(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.maximum(
            2 - 2 * np.einsum("pw,pnw->pn", points, self.centroids[nodes]), 0
        )

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find each point's nearest centroids and their distances using best-first beam search."""
        n_centroids = len(self.centroids)
        entry_nodes = np.linspace(
            0, n_centroids, min(n_centroids, _ENTRY_POINTS), endpoint=False
        ).astype(np.int32)
        visited = np.zeros((len(points), n_centroids), bool)
        visited[:, entry_nodes] = True
        distances = np.maximum(2 - 2 * points @ self.centroids[entry_nodes].T, 0)
        top_k = np.argsort(distances, kind="stable")[:, :_BEAM_WIDTH]
        nodes = entry_nodes[top_k]
        distances = np.take_along_axis(distances, top_k, 1)
        unexpanded = np.ones(nodes.shape, bool)
        while len(rows := np.flatnonzero(unexpanded.any(axis=1))):
            beam_index = unexpanded[rows].argmax(axis=1)
            unexpanded[rows, beam_index] = False
            neighbours = self.links[nodes[rows, beam_index]]
            unvisited = ~visited[rows[:, None], neighbours]
            visited[rows[:, None], neighbours] = True
            new_distances = np.where(
                unvisited, self._distances(points[rows], neighbours), np.inf
            )
            top_k = np.argsort(
                np.hstack([distances[rows], new_distances]), kind="stable"
            )
            top_k = top_k[:, : nodes.shape[1]]
            for beam, candidates in (
                (nodes, neighbours),
                (distances, new_distances),
                (unexpanded, unvisited),
            ):
                beam[rows] = np.take_along_axis(
                    np.hstack([beam[rows], candidates]), top_k, 1
                )
        return nodes, distances

    def assign(
        self, points: np.ndarray, max_replicas: int, boundary_ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's posting list IDs, nearest first and flattened, and the count per point.

        A point is replicated to lists within ``boundary_ratio`` times its minimum distance. A list
        is pruned if its centroid is closer to an already assigned centroid than to the point,
        because queries probe both lists.
        """
        nodes, distances = self.nearest(points)
        centroids = self.centroids[nodes]
        pairwise_distances = 2 - 2 * centroids @ centroids.transpose(0, 2, 1)
        assigned = distances <= boundary_ratio * distances[:, :1]
        for rank in range(1, nodes.shape[1]):
            already_assigned = assigned[:, :rank]
            occluded = already_assigned & (
                pairwise_distances[:, rank, :rank] <= distances[:, rank, None]
            )
            assigned[:, rank] &= ~occluded.any(axis=1) & (
                already_assigned.sum(axis=1) < max_replicas
            )
        return nodes[assigned], assigned.sum(axis=1)

    def select(
        self, points: np.ndarray, ratio: float, list_sizes: np.ndarray, at_least: int
    ) -> np.ndarray:
        """Return a mask of the posting lists within ``ratio`` times each point's minimum distance.

        The radius is expanded if the selected ``list_sizes`` would sum to less than ``at_least``.
        """
        nodes, distances = self.nearest(points)
        meets_minimum = np.cumsum(list_sizes[nodes], axis=1) >= at_least
        radius = np.where(meets_minimum, distances, np.inf).min(axis=1)
        radius = np.maximum(
            radius, ratio * np.maximum(distances[:, 0], np.finfo(np.float32).eps)
        )
        selected = np.zeros((len(points), len(self.centroids)), bool)
        np.put_along_axis(selected, nodes, distances <= radius[:, None], 1)
        visited = selected.copy()
        rows, nodes = np.nonzero(selected)
        while len(rows):
            reached = np.zeros_like(visited)
            for neighbours in self.links.T:
                reached[rows, neighbours[nodes]] = True
            rows, nodes = np.nonzero(reached & ~visited)
            visited |= reached
            within_radius = np.zeros(len(rows), bool)
            for batch in iter_row_slices(
                len(rows), _MAX_VALUES_PER_BATCH // points.shape[1]
            ):
                batch_distances = self._distances(
                    points[rows[batch]], nodes[batch, None]
                )
                within_radius[batch] = batch_distances[:, 0] <= radius[rows[batch]]
            rows = rows[within_radius]
            nodes = nodes[within_radius]
            selected[rows, nodes] = True
        return selected
