"""A balanced, array-backed kd-tree for low-dimensional points."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """A kd-tree in heap layout: the root is 1, node ``n`` has children ``2n`` and ``2n + 1``, leaves are at ``depth``."""

    axes: np.ndarray
    cuts: np.ndarray
    depth: int

    @classmethod
    def build(cls, points: np.ndarray, depth: int) -> KdTree:
        """Build the tree by splitting each node's points at the median of their highest-variance axis."""
        axes = np.zeros(2**depth, np.int64)
        cuts = np.zeros(2**depth)
        points_by_node = {1: points}
        for node in range(1, 2**depth):
            node_points = points_by_node.pop(node)
            if len(node_points):
                axes[node] = node_points.var(axis=0).argmax()
                cuts[node] = np.median(node_points[:, axes[node]])
            is_right = node_points[:, axes[node]] > cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_right],
                node_points[is_right],
            )
        return cls(axes, cuts, depth)

    @property
    def n_leaves(self) -> int:
        return 2**self.depth

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf containing each point."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self.axes[nodes]] > self.cuts[nodes]
            )
        return nodes - self.n_leaves

    def gaps(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each leaf's bounding box."""
        lows = np.full((1, points.shape[1]), -np.inf)
        highs = np.full((1, points.shape[1]), np.inf)
        for level in range(self.depth):
            nodes = slice(2**level, 2 ** (level + 1))
            left = 2 * np.arange(2**level)
            lows = lows.repeat(2, axis=0)
            highs = highs.repeat(2, axis=0)
            highs[left, self.axes[nodes]] = np.minimum(
                highs[left, self.axes[nodes]], self.cuts[nodes]
            )
            lows[left + 1, self.axes[nodes]] = np.maximum(
                lows[left + 1, self.axes[nodes]], self.cuts[nodes]
            )
        squared_distances = np.zeros((len(points), self.n_leaves))
        for coords, low, high in zip(points.T[:, :, None], lows.T, highs.T):
            squared_distances += (coords - np.clip(coords, low, high)) ** 2
        return squared_distances
