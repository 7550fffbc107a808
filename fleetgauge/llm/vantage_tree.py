"""Exact nearest-centroid search for batches of integer vectors, using a vantage-point tree (Yianilos, 1993).

Results depend only on integer squared distances. Square roots are used only to prune via the triangle inequality.
"""

from typing import NamedTuple

import numpy as np

from fleetgauge.llm.arrays import find_run_starts

LEAF_SIZE = 8
# Well above the square-root rounding error of any 63-bit integer, so branches that may contain a tie are not pruned.
_SLACK = 2.0**-12


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances, with one row per vector and one column per centroid."""
    squared_norms = [
        np.einsum("ij,ij->i", matrix, matrix) for matrix in (vectors, centroids)
    ]
    return (
        squared_norms[0][:, None]
        + squared_norms[1]
        - 2 * np.einsum("ij,kj->ik", vectors, centroids)
    )


class VantageTree(NamedTuple):
    """A vantage-point tree over centroids, rooted at node 0.

    ``members`` holds a leaf's centroid indices in ascending order, or an internal node's vantage point. An internal
    node's two ``children`` hold its nearer and farther halves. ``shells`` holds, for each node, the minimum and maximum
    distance from its parent's vantage point to the centroids in its subtree.
    """

    centroids: np.ndarray
    members: list[np.ndarray]
    children: list[list[int]]
    shells: list[tuple[float, float]]

    @classmethod
    def over(cls, centroids: np.ndarray, leaf_size: int = LEAF_SIZE) -> "VantageTree":
        tree = cls(centroids, [], [], [])

        def build_subtree(indices: np.ndarray, shell: tuple[float, float]) -> int:
            node = len(tree.members)
            is_leaf = len(indices) <= max(leaf_size, 2)
            # Indices are sorted by distance from the parent's vantage point. The last is outermost and splits best.
            tree.members.append(np.sort(indices) if is_leaf else indices[-1:])
            tree.children.append([])
            tree.shells.append(shell)
            if not is_leaf:
                distances = np.sqrt(
                    squared_distances(centroids[indices[:-1]], centroids[indices[-1:]])[
                        :, 0
                    ]
                )
                for half in np.array_split(np.argsort(distances, kind="stable"), 2):
                    tree.children[node].append(
                        build_subtree(
                            indices[half], (distances[half[0]], distances[half[-1]])
                        )
                    )
            return node

        build_subtree(np.arange(len(centroids)), (0.0, np.inf))
        return tree

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid index and squared distance, breaking ties by the smaller index.

        Uses best-first search. Each vector has its own priority queue of unvisited branches, stored as one row of
        ``nodes`` and ``bounds``. Each step pops the branch with the smallest lower bound, and the search stops once
        that bound exceeds the vector's best distance.
        """
        best_idx = np.zeros(len(vectors), np.int32)
        best_sq_dist = np.full(len(vectors), np.iinfo(np.int64).max)
        active_rows = np.arange(len(vectors))
        nodes = np.zeros((len(vectors), 1), np.int32)
        bounds = np.zeros((len(vectors), 1))
        while len(active_rows):
            slots = bounds.argmin(axis=1)
            popped_nodes = nodes[np.arange(len(active_rows)), slots]
            nodes = np.pad(nodes, [(0, 0), (0, 1)])
            bounds = np.pad(bounds, [(0, 0), (0, 1)], constant_values=np.inf)
            order = np.argsort(popped_nodes, kind="stable")
            for queues in np.split(order, find_run_starts(popped_nodes[order])[1:]):
                node = popped_nodes[queues[0]]
                rows = active_rows[queues]
                member_sq_dists = squared_distances(
                    vectors[rows], self.centroids[self.members[node]]
                )
                idx = self.members[node][member_sq_dists.argmin(axis=1)]
                sq_dist = member_sq_dists.min(axis=1)
                is_better = (sq_dist < best_sq_dist[rows]) | (
                    (sq_dist == best_sq_dist[rows]) & (idx < best_idx[rows])
                )
                best_idx[rows[is_better]], best_sq_dist[rows[is_better]] = (
                    idx[is_better],
                    sq_dist[is_better],
                )

                distance = np.sqrt(sq_dist)
                parent_bound = bounds[queues, slots[queues]]
                bounds[queues, slots[queues]] = np.inf
                for child, slot in zip(self.children[node], (slots[queues], -1)):
                    inner, outer = self.shells[child]
                    nodes[queues, slot] = child
                    bounds[queues, slot] = np.maximum(
                        parent_bound, np.maximum(inner - distance, distance - outer)
                    )
            is_active = (
                bounds.min(axis=1) <= np.sqrt(best_sq_dist[active_rows]) + _SLACK
            )
            active_rows = active_rows[is_active]
            nodes = nodes[is_active]
            bounds = bounds[is_active]
        return best_idx, best_sq_dist
