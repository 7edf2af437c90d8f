"""A regression tree trained in memory within a single task, with exact thresholds and no depth limit.

Each point is a row of a feature matrix. The last feature is a category code, which uses one-vs-rest splits.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEAF = -1
# The child that a point is routed to. A point that stays in a leaf is marked 0.
LEFT, RIGHT = 1, 2


class Tree(NamedTuple):
    """A tree stored as per-node arrays: split feature (``axis``), ``threshold``, child indices and mean target."""

    axis: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    mean: np.ndarray

    @classmethod
    def grow(
        cls,
        points: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
        leaf_weight: float = 0,
    ) -> Tree:
        """Split nodes to minimize squared error until each is pure or has a total weight of at most ``leaf_weight``.

        All nodes at the same depth are split at once. For each feature, row indices stay sorted by node and value.
        """
        features = np.ascontiguousarray(points.T)
        levels = []
        n_nodes = 1
        node_offset = 0
        sort_orders, sizes = list(features.argsort(axis=1, kind="stable")), np.array(
            [len(points)]
        )
        # Pack each weight (real) and weighted residual (imaginary) into a complex number to gather and sum both at once.
        packed_stats = weights.astype(complex)
        sides = np.empty(len(points), np.int8)
        while n_nodes:
            rows, starts, nodes = (
                sort_orders[0],
                sizes.cumsum() - sizes,
                np.arange(n_nodes).repeat(sizes),
            )
            row_weights = weights.take(rows)
            row_targets = targets.take(rows)
            node_weights = np.add.reduceat(row_weights, starts)
            means = np.add.reduceat(row_weights * row_targets, starts) / node_weights
            packed_stats.imag[rows] = row_weights * (row_targets - means.take(nodes))
            candidates = [
                _best_splits(
                    x.take(order),
                    packed_stats.take(order),
                    nodes,
                    starts,
                    node_weights,
                    i == len(features) - 1,
                )
                for i, (x, order) in enumerate(zip(features, sort_orders, strict=True))
            ]
            gains, thresholds = np.array(candidates).transpose(1, 0, 2)
            axis = gains.argmax(axis=0)
            threshold = thresholds[axis, np.arange(n_nodes)]
            is_impure = np.logical_or.reduceat(
                row_targets != row_targets.take(starts).take(nodes), starts
            )
            should_split = (
                is_impure & (node_weights > leaf_weight) & (gains.max(axis=0) >= 0)
            )

            # Number all left children before all right children, so a stable partition preserves every sort order.
            split_indices = should_split.cumsum() - 1
            n_splits = should_split.sum()
            node_offset = node_offset + n_nodes
            left = node_offset + split_indices
            levels.append(
                (
                    np.where(should_split, axis, LEAF),
                    threshold,
                    left,
                    left + n_splits,
                    means,
                )
            )
            goes_left = _goes_left(
                features, rows, axis.take(nodes), threshold.take(nodes)
            )
            sides[rows] = (RIGHT - goes_left.view(np.int8)) * should_split.take(nodes)
            n_left = np.add.reduceat(goes_left, starts, dtype=int).compress(
                should_split
            )
            sizes = np.append(n_left, sizes.compress(should_split) - n_left)
            sort_orders = [
                _partition_by_side(order, sides.take(order)) for order in sort_orders
            ]
            n_nodes = 2 * n_splits
        return cls(*map(np.concatenate, zip(*levels, strict=True)))

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf node index for each point."""
        features = np.ascontiguousarray(points.T)
        children = np.column_stack([self.right, self.left]).ravel()
        leaf_indices = np.zeros(len(points), int)
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), int)
        while len(non_leaf := np.flatnonzero(self.axis.take(nodes) != LEAF)):
            if len(non_leaf) < len(rows):
                leaf_indices[rows] = nodes
                rows = rows.take(non_leaf)
                nodes = nodes.take(non_leaf)
            nodes = children.take(
                2 * nodes
                + _goes_left(
                    features, rows, self.axis.take(nodes), self.threshold.take(nodes)
                )
            )
        leaf_indices[rows] = nodes
        return leaf_indices


def _goes_left(
    features: np.ndarray, rows: np.ndarray, axis: np.ndarray, threshold: np.ndarray
) -> np.ndarray:
    x = features.take(axis * features.shape[1] + rows)
    return (x == threshold) | ((x < threshold) & (axis != len(features) - 1))


def _partition_by_side(order: np.ndarray, sides: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [order.compress(sides == LEFT), order.compress(sides == RIGHT)]
    )


def _best_splits(
    x: np.ndarray,
    packed_stats: np.ndarray,
    nodes: np.ndarray,
    starts: np.ndarray,
    node_weights: np.ndarray,
    is_categorical: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best gain and threshold for one feature. The gain is -1 where the feature is constant."""
    is_boundary = np.ones(len(x) + 1, bool)
    prefix_sums = np.empty(len(x) + 1, complex)
    np.not_equal(x[1:], x[:-1], out=is_boundary[1:-1])
    is_boundary[starts], prefix_sums[0] = True, 0
    packed_stats.cumsum(out=prefix_sums[1:])
    boundaries = np.flatnonzero(is_boundary)
    candidate_nodes = nodes.take(boundaries[:-1])
    boundary_sums = prefix_sums.take(boundaries)
    left_sums = boundary_sums[1:] - (
        boundary_sums[:-1]
        if is_categorical
        else prefix_sums.take(starts).take(candidate_nodes)
    )
    denominator = left_sums.real * (
        1 - left_sums.real / node_weights.take(candidate_nodes)
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = left_sums.imag**2 / denominator
    gains[np.flatnonzero(denominator <= 0)] = -1

    best_gains = np.full(len(starts), -1.0)
    best_boundaries = np.full(len(starts), len(x))
    np.maximum.at(best_gains, candidate_nodes, gains)
    best_candidates = np.flatnonzero(gains == best_gains.take(candidate_nodes))
    np.minimum.at(
        best_boundaries,
        candidate_nodes.take(best_candidates),
        boundaries.take(best_candidates + 1),
    )
    lower = x.take(best_boundaries - 1)
    upper = x.take(best_boundaries, mode="clip")
    midpoint = lower / 2 + upper / 2
    return best_gains, (
        lower if is_categorical else np.where(midpoint < upper, midpoint, lower)
    )
