"""A hierarchical k-means tree of unit vectors with best-bin-first search (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from rulepress.llm.batches import lengths_to_offsets

_LLOYD_STEPS = 12


@dataclass(frozen=True)
class KMeansTree:
    """A tree in breadth-first order. Node ``i`` has child nodes ``children[i]:children[i + 1]``.

    Node 0 is the root. Centroids have unit norm, so cosine similarity is comparable across depths.
    """

    centres: np.ndarray
    children: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching_factor: int, leaf_size: float, seed: int
    ) -> KMeansTree:
        """Split the sample until each leaf has about ``leaf_size`` rows or only identical rows."""
        rng = np.random.default_rng(seed)
        centroids = [np.zeros(sample.shape[1])]
        members = [np.arange(len(sample))]
        n_children = []
        while len(n_children) < len(members):
            indices = members[len(n_children)]
            k = min(branching_factor, round(len(indices) / leaf_size), len(indices))
            clusters = _spherical_kmeans(sample[indices], k, rng) if k > 1 else []
            clusters = clusters if len(clusters) > 1 else []
            centroids += (centroid for centroid, _ in clusters)
            members += (indices[mask] for _, mask in clusters)
            n_children.append(len(clusters))
        return cls(np.array(centroids), lengths_to_offsets(np.array(n_children)) + 1)

    def leaves(self) -> list[int]:
        """Return the leaves from left to right, which keeps nearby clusters adjacent."""
        leaf_ids, stack = [], [0]
        while stack:
            node = stack.pop()
            child_ids = range(self.children[node], self.children[node + 1])
            stack += reversed(child_ids)
            if not child_ids:
                leaf_ids.append(node)
        return leaf_ids

    def descend(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaf_ids = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            start, end = self.children[node : node + 2]
            leaf_ids[indices] = node
            if start < end:
                nearest = start + (vectors[indices] @ self.centres[start:end].T).argmax(
                    axis=1
                )
                stack += (
                    (child, indices[nearest == child]) for child in np.unique(nearest)
                )
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, using a priority queue of unvisited branches."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            start = self.children[node]
            end = self.children[node + 1]
            if start == end:
                yield node
                continue
            for branch in zip(
                (self.centres[start:end] @ -query).tolist(), range(start, end)
            ):
                heapq.heappush(queue, branch)


def _spherical_kmeans(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the centroid and membership mask of each non-empty cluster."""
    centroids = points[rng.choice(len(points), k, replace=False)]
    for _ in range(_LLOYD_STEPS):
        is_member = (points @ centroids.T).argmax(axis=1) == np.arange(k)[:, None]
        sums = is_member.astype(points.dtype) @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    nearest = (points @ centroids.T).argmax(axis=1)
    return [(centroids[cluster], nearest == cluster) for cluster in np.unique(nearest)]
