"""A random-projection forest for maximum inner product search over one shard of vectors."""

import heapq
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Balanced trees in heap order: node 1 is the root, and node n has children 2n and 2n + 1.

    Node n of tree t routes x to its right child if ``normals[t, n] @ x`` exceeds ``offsets[t, n]``.
    ``leaves[t, leaf]`` holds the row indices in a leaf.
    """

    normals: np.ndarray
    offsets: np.ndarray
    leaves: np.ndarray

    @staticmethod
    def grow(
        vectors: np.ndarray, trees: int, leaf_size: int, seed: int = 0
    ) -> "Forest":
        """Build trees by recursive median splits along the line through two random vectors."""
        points = _augment_to_unit_sphere(vectors)
        rng = np.random.default_rng(seed)
        depth = max(0, math.ceil(math.log2(len(points) / leaf_size)))
        rows_per_leaf = math.ceil(len(points) / 2**depth)
        normals = np.zeros((trees, 2**depth, points.shape[1]), np.float32)
        offsets = np.zeros((trees, 2**depth), np.float32)
        leaves = np.empty(
            (trees, 2**depth, rows_per_leaf), np.min_scalar_type(len(points))
        )
        for tree in range(trees):
            # Pad with duplicate rows so that all nodes at a level have the same size.
            rows = np.resize(rng.permutation(len(points)), (1, leaves[tree].size))
            for level in range(depth):
                nodes = slice(2**level, 2 ** (level + 1))
                node_size = rows.shape[1]
                first = rng.integers(node_size, size=(len(rows), 1))
                second = (
                    first + rng.integers(1, node_size, size=first.shape)
                ) % node_size
                pivots = points[
                    np.take_along_axis(rows, np.hstack([first, second]), axis=1)
                ]
                normals[tree, nodes] = _l2_normalize(pivots[:, 0] - pivots[:, 1])
                projections = (points[rows] @ normals[tree, nodes, :, None])[:, :, 0]
                offsets[tree, nodes] = np.median(projections, axis=1)
                order = np.argpartition(projections, node_size // 2, axis=1)
                rows = np.take_along_axis(rows, order, axis=1).reshape(
                    -1, node_size // 2
                )
            leaves[tree] = rows
        # Drop the augmented coordinate, which is always 0 for queries.
        return Forest(normals[:, :, :-1].copy(), offsets, leaves)

    def visit(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaves of all trees in best-first order.

        All trees share one priority queue. A node's cost is the sum of the squared distances from
        the query to the hyperplanes crossed to reach it.
        """
        num_trees, first_leaf = self.offsets.shape
        # One product over all hyperplanes is faster than a separate product per visited node.
        margins = self.normals @ _l2_normalize(query).astype(np.float32) - self.offsets
        queue = [(0.0, tree, 1) for tree in range(num_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < first_leaf:
                margin = margins.item(tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield self.leaves[tree, node - first_leaf]

    def candidates(self, query: np.ndarray, leaves: int) -> np.ndarray:
        """Return the sorted, distinct row indices in the first ``leaves`` leaves visited."""
        visited = np.concatenate(list(itertools.islice(self.visit(query), leaves)))
        return np.flatnonzero(np.bincount(visited))

    def leaves_to_reach(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the number of leaves the query must visit to find each of ``rows``."""
        first_seen = np.zeros(self.leaves[0].size, np.int64)
        for num_visited, leaf in enumerate(self.visit(query), 1):
            first_seen[leaf[first_seen[leaf] == 0]] = num_visited
            if first_seen[rows].all():
                break
        return first_seen[rows]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    tiny = np.finfo(vectors.dtype).tiny
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True).clip(tiny)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True).clip(tiny)


def _augment_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Scale the vectors and append a coordinate that gives each one unit norm.

    This reduces maximum inner product search to nearest neighbours (Neyshabur and Srebro, 2015).
    """
    scaled = vectors / np.abs(vectors).max()
    squared_norms = np.square(scaled).sum(axis=1, keepdims=True)
    augmented = np.hstack([scaled, np.sqrt(squared_norms.max() - squared_norms)])
    return (augmented / np.sqrt(squared_norms.max())).astype(np.float32)
