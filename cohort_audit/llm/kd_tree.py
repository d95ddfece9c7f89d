"""A balanced kd-tree with incremental nearest-neighbour search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from cohort_audit.llm.ragged import concat_ranges


class KdTree:
    """A kd-tree with ``depth`` levels of splits, each at the median of the axis with the largest range.

    Nodes are numbered from 1 as in a heap. There must be at least ``2**depth`` points, unless the depth is 0.
    """

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = depth
        self.order = np.arange(len(points))
        self.offsets = np.arange((1 << depth) + 1) * len(points) >> depth
        self.axes = np.zeros(1 << depth, int)
        self.cuts = np.zeros(1 << depth)
        for node in range(1, 1 << depth):
            num_leaves = 1 << depth - node.bit_length() + 1
            start, middle, end = self.offsets[
                node * num_leaves
                - (1 << depth)
                + np.array([0, num_leaves // 2, num_leaves])
            ]
            indices = self.order[start:end]
            self.axes[node] = np.ptp(points[indices], axis=0).argmax()
            indices[:] = indices[
                np.argpartition(points[indices, self.axes[node]], middle - start)
            ]
            self.cuts[node] = points[self.order[middle], self.axes[node]]

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf containing each point. Leaf regions cover the entire space."""
        nodes = np.ones(len(points), int)
        for _ in range(self.depth):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self.axes[nodes]] >= self.cuts[nodes]
            )
        return nodes - (1 << self.depth)

    def leaves_within(
        self, query: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaves whose regions are within ``radius`` of ``query``, and the minimum distance to each."""
        nodes = np.ones(1, int)
        deltas = np.zeros((1, len(query)))
        for _ in range(self.depth):
            split_deltas = query[self.axes[nodes]] - self.cuts[nodes]
            far_deltas = deltas.copy()
            far_deltas[np.arange(len(nodes)), self.axes[nodes]] = split_deltas
            near_nodes = 2 * nodes + (split_deltas >= 0)
            far_in_radius = np.linalg.norm(far_deltas, axis=1) <= radius
            nodes = np.append(near_nodes, near_nodes[far_in_radius] ^ 1)
            deltas = np.vstack([deltas, far_deltas[far_in_radius]])
        return nodes - (1 << self.depth), np.linalg.norm(deltas, axis=1)

    def nearest_first(
        self, points: np.ndarray, query: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices and distances of the tree's ``points``, nearest to ``query`` first, in batches that double in size.

        Leaves are visited lazily, once they could contain a point in the next batch.
        """
        leaves, lower_bounds = self.leaves_within(query, np.inf)
        leaves = leaves[np.argsort(lower_bounds)]
        lower_bounds = np.sort(lower_bounds)
        candidates = self.order[:0]
        distances = np.zeros(0)
        num_visited = 0
        while num_visited < len(leaves) or len(candidates):
            if (
                num_visited < len(leaves)
                and np.count_nonzero(distances <= lower_bounds[num_visited])
                < batch_size
            ):
                next_leaves = leaves[num_visited : 2 * num_visited + 1]
                num_visited = 2 * num_visited + 1
                indices = self.order[
                    concat_ranges(
                        self.offsets[next_leaves],
                        self.offsets[next_leaves + 1] - self.offsets[next_leaves],
                    )
                ]
                candidates = np.append(candidates, indices)
                distances = np.append(distances, distances_to(points[indices], query))
                continue
            order = np.argpartition(distances, min(batch_size, len(candidates)) - 1)
            yield candidates[order[:batch_size]], distances[order[:batch_size]]
            candidates = candidates[order[batch_size:]]
            distances = distances[order[batch_size:]]
            batch_size = 2 * batch_size


def distances_to(points: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each row to ``query``. Identical rows get exactly equal distances."""
    differences = points - query
    return np.sqrt(np.square(differences, out=differences).sum(axis=1))
