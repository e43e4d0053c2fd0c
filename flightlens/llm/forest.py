"""A random projection forest, stored as NumPy arrays so that tasks can traverse it for a whole batch at once.

All trees are complete, have the same depth and use heap indexing: the children of node `i` are `2i + 1` and `2i + 2`.
Leaf ids are unique across the forest.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


def _augment_for_mips(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Map to unit vectors with one extra dimension, reducing maximum inner product to nearest neighbour search."""
    scaled = vectors / longest
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - np.einsum("nd,nd->n", scaled, scaled)))]
    )


def _sample_split(
    points: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, float]:
    """Sample a direction according to the points' covariance and return it with their median projection."""
    if len(points) < 2:
        return np.zeros(points.shape[1]), 0.0
    direction = rng.standard_normal(len(points)) @ (points - points.mean(axis=0))
    direction /= np.linalg.norm(direction) or 1.0
    return direction, float(np.median(points @ direction))


@dataclass(frozen=True)
class Forest:
    """Random projection trees, defined by their splitting hyperplanes.

    Node `i` of tree `t` routes a point to the right child if its projection on `normals[t, i]` exceeds `cuts[t, i]`.
    """

    normals: np.ndarray
    cuts: np.ndarray
    longest: float

    @classmethod
    def grow(
        cls, sample: np.ndarray, longest: float, trees: int, depth: int, seed: int
    ) -> "Forest":
        """Build trees of the given `depth` from a sample of vectors whose norms are at most `longest`."""
        rng = np.random.default_rng(seed)
        points = _augment_for_mips(sample, longest)
        normals = np.zeros((trees, 2**depth - 1, points.shape[1]), np.float32)
        thresholds = np.zeros(normals.shape[:2], np.float32)
        for tree in range(trees):
            indices_by_node = [np.arange(len(points))]
            for node in range(2**depth - 1):
                node_points = points[indices_by_node[node]]
                normals[tree, node], thresholds[tree, node] = _sample_split(
                    node_points, rng
                )
                is_right = node_points @ normals[tree, node] > thresholds[tree, node]
                indices_by_node += [
                    indices_by_node[node][~is_right],
                    indices_by_node[node][is_right],
                ]
        return cls(normals, thresholds, longest)

    @property
    def leaves(self) -> int:
        """The total number of leaves across all trees."""
        return self.cuts.size + len(self.cuts)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in every tree."""
        points, (num_trees, num_internal_nodes) = (
            _augment_for_mips(vectors, self.longest),
            self.cuts.shape,
        )
        nodes = np.zeros((num_trees, len(points)), np.int32)
        for tree, node_ids in enumerate(nodes):
            for _ in range(num_internal_nodes.bit_length()):
                is_right = (
                    np.einsum("nd,nd->n", points, self.normals[tree, node_ids])
                    > self.cuts[tree, node_ids]
                )
                node_ids[:] = 2 * node_ids + 1 + is_right
            node_ids += tree * (num_internal_nodes + 1) - num_internal_nodes
        return nodes.T

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order for a query.

        The trees share one priority queue. A branch's cost is the sum of squared margins over the ancestor splits
        where the query falls on the opposite side.
        """
        point = np.append(query / (np.linalg.norm(query) or 1.0), 0).astype(np.float32)
        num_trees, num_internal_nodes = self.cuts.shape
        queue = [(0.0, tree, 0) for tree in range(num_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < num_internal_nodes:
                margin = float(
                    self.normals[tree, node].dot(point) - self.cuts[tree, node]
                )
                heapq.heappush(
                    queue, (cost + margin * margin, tree, 2 * node + 2 - (margin > 0))
                )
                node = 2 * node + 1 + (margin > 0)
            yield tree * (num_internal_nodes + 1) + node - num_internal_nodes
