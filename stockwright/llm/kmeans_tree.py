"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

from collections import deque
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np

_LLOYD_ITERATIONS = 12


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product. Loses precision for close points."""
    distances = points @ (-2 * other_points.T)
    distances += np.einsum("ij,ij->i", other_points, other_points)
    distances += np.einsum("ij,ij->i", points, points)[:, None]
    return distances


def _fit_kmeans(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Fit at most ``k`` distinct centroids, using k-means++ initialization."""
    centroids = [points[rng.integers(len(points))]]
    min_distances = np.square(points - centroids[0]).sum(axis=1)
    while len(centroids) < k and min_distances.any():
        centroids.append(
            points[rng.choice(len(points), p=min_distances / min_distances.sum())]
        )
        min_distances = np.minimum(
            min_distances, np.square(points - centroids[-1]).sum(axis=1)
        )
    centroids = np.array(centroids)
    for _ in range(_LLOYD_ITERATIONS):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return centroids


class KMeansTree:
    """A k-means tree numbered breadth-first from root 0, so a node's children form a contiguous range."""

    def __init__(self, sample: np.ndarray, branching_factor: int, max_leaf_size: float):
        """Split the sample until each leaf has at most ``max_leaf_size`` points or only identical points."""
        rng = np.random.default_rng(0)
        centroids = [sample.mean(axis=0)]
        self.children = []
        queue = deque([sample])
        while queue:
            points, first_child = queue.popleft(), len(centroids)
            if len(points) > max_leaf_size:
                child_centroids = _fit_kmeans(
                    points,
                    min(branching_factor, int(len(points) / max_leaf_size) + 1),
                    rng,
                )
                assignments = squared_distances(points, child_centroids).argmin(axis=1)
                if len(nonempty_clusters := np.unique(assignments)) > 1:
                    centroids.extend(child_centroids[nonempty_clusters])
                    queue.extend(
                        points[assignments == cluster] for cluster in nonempty_clusters
                    )
            self.children.append(range(first_child, len(centroids)))
        self.centres = np.array(centroids)

    def leaves(self) -> Iterator[int]:
        """Yield all leaves depth-first, so leaves of the same subtree are adjacent."""
        stack = [0]
        while stack:
            node = stack.pop()
            stack.extend(reversed(self.children[node]))
            if not self.children[node]:
                yield node

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if children := self.children[node]:
                assignments = squared_distances(
                    points[rows], self.centres[children]
                ).argmin(axis=1)
                stack.extend(
                    (children[child], rows[assignments == child])
                    for child in np.unique(assignments)
                )
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        Each descent follows the nearest child and pushes its siblings onto a priority queue keyed by
        distance. The next descent starts from the nearest queued branch.
        """
        heap = [(0.0, 0)]
        while heap:
            _, node = heappop(heap)
            while children := self.children[node]:
                distances = np.square(
                    self.centres[children.start : children.stop] - query
                ).sum(axis=1)
                (_, node), *siblings = sorted(zip(distances.tolist(), children))
                for branch in siblings:
                    heappush(heap, branch)
            yield node
