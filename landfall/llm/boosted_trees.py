"""Histogram-based gradient-boosted trees for binary classification."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from landfall.llm.training import sigmoid

NUM_TREES = 80
TREE_DEPTH = 4
NUM_BINS = 64
LEARNING_RATE = 0.2
# L2 regularization of leaf values, and the minimum gain and child Hessian required for a split.
L2_PENALTY = 1.0
MIN_GAIN = 0.2
MIN_CHILD_HESSIAN = 0.3
FEATURE_FRACTION = 0.7


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees of equal depth, stored as arrays: node ``n`` has children ``2n+1``, ``2n+2``.

    In tree ``t`` a row goes right at node ``n`` if its feature ``features[t, n]`` exceeds
    ``thresholds[t, n]``. A node that doesn't split has an infinite threshold.
    """

    base_margin: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's probability of label 1. Traversal is vectorized over rows and trees."""
        tree_indices = np.arange(len(self.features))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(rows), len(tree_indices)), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                rows, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return sigmoid(
            self.base_margin
            + self.leaves[tree_indices, nodes - num_internal_nodes].sum(axis=1)
        )

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        num_trees: int = NUM_TREES,
        depth: int = TREE_DEPTH,
    ) -> BoostedTrees:
        """Fit by Newton boosting on the logistic loss. With no rows, every prediction is 0.5."""
        bin_edges = np.array([_compute_bin_edges(column) for column in rows.T])
        binned = np.array(
            [np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)]
        )
        base_margin = float(
            np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        )
        margins = np.full(len(labels), base_margin)
        rng = np.random.default_rng(0)
        trees = []
        for _ in range(num_trees):
            probabilities = sigmoid(margins)
            sampled_features = rng.permutation(len(bin_edges))[
                : max(1, round(FEATURE_FRACTION * len(bin_edges)))
            ]
            features, bins, leaf_values, leaf_indices = _grow_tree(
                binned[sampled_features],
                probabilities - labels,
                probabilities * (1 - probabilities),
                depth,
            )
            margins += leaf_values[leaf_indices]
            trees.append(
                (
                    sampled_features[features],
                    bin_edges[sampled_features[features], bins],
                    leaf_values,
                )
            )
        return cls(base_margin, *map(np.array, zip(*trees)))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return ``NUM_BINS`` upper bin edges, midway between adjacent values. The last is infinite.

    Most are at quantiles. The rest are in the widest gaps, which may separate rare groups of rows.
    """
    distinct, counts = np.unique(values, return_counts=True)
    quantiles = np.linspace(0, 1, NUM_BINS * 3 // 4, endpoint=False)[1:]
    quantile_indices = np.searchsorted(np.cumsum(counts), quantiles * len(values))
    edge_indices = np.union1d(
        quantile_indices, np.argsort(np.diff(distinct))[-NUM_BINS // 4 :]
    )
    edge_indices = edge_indices[edge_indices < len(distinct) - 1]
    midpoints = (distinct[edge_indices] + distinct[edge_indices + 1]) / 2
    return np.append(midpoints, np.full(NUM_BINS - len(midpoints), np.inf))


def _grow_tree(
    binned: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow a tree level-wise. Return split features and bins, leaf values and each row's leaf."""
    nodes, features, bins = np.zeros(len(gradients), np.intp), [], []
    for num_nodes in 2 ** np.arange(depth):
        histogram_indices = [nodes * NUM_BINS + column for column in binned]
        left_gradient, left_hessian = (
            np.stack(
                [
                    np.bincount(i, weights, num_nodes * NUM_BINS).reshape(num_nodes, -1)
                    for i in histogram_indices
                ],
                1,
            ).cumsum(axis=2)
            for weights in (gradients, hessians)
        )
        gains = _compute_split_gains(left_gradient, left_hessian).reshape(num_nodes, -1)
        split_feature, split_bin = np.divmod(gains.argmax(axis=1), NUM_BINS)
        split_bin[gains.max(axis=1) < MIN_GAIN] = NUM_BINS - 1
        nodes = 2 * nodes + (
            binned[split_feature[nodes], np.arange(len(nodes))] > split_bin[nodes]
        )
        features.append(split_feature)
        bins.append(split_bin)
    leaf_gradient, leaf_hessian = (
        np.bincount(nodes, weights, 2**depth) for weights in (gradients, hessians)
    )
    leaf_values = -LEARNING_RATE * leaf_gradient / (leaf_hessian + L2_PENALTY)
    return np.concatenate(features), np.concatenate(bins), leaf_values, nodes


def _compute_split_gains(
    left_gradient: np.ndarray, left_hessian: np.ndarray
) -> np.ndarray:
    """Return each split's loss reduction, indexed by node, feature and last bin on the left."""
    total_gradient = left_gradient[..., -1:]
    total_hessian = left_hessian[..., -1:]
    gains = (
        left_gradient**2 / (left_hessian + L2_PENALTY)
        + (total_gradient - left_gradient) ** 2
        / (total_hessian - left_hessian + L2_PENALTY)
        - total_gradient**2 / (total_hessian + L2_PENALTY)
    )
    smaller_hessian = np.minimum(left_hessian, total_hessian - left_hessian)
    return np.where(smaller_hessian >= MIN_CHILD_HESSIAN, gains, 0)
