"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays.

Trees use histogram-based split finding with second-order gains (Chen and Guestrin, KDD 2016). A split on a
constrained feature must order its child values according to the constraint, and propagates bounds so that
descendant splits cannot violate it. Each tree is therefore monotonic, and so is the ensemble.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_NODE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("left", "i4"),
        ("right", "i4"),
        ("value", "f8"),
    ]
)


@dataclass(frozen=True)
class BoostingSettings:
    n_trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    n_bins: int = 128
    l2: float = 1.0
    min_leaf_hessian: float = 0.25


@dataclass(frozen=True)
class TreeEnsemble:
    """Tree nodes stored in parallel arrays. Leaves point to themselves, so every traversal takes `depth` steps."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict log-odds for an (n_rows, n_features) matrix, vectorizing each level across all rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            right_mask = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = np.where(right_mask, self.right[nodes], self.left[nodes])
        return self.bias + self.value[nodes].sum(axis=1)

    def probability(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.log_odds(features))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    settings: BoostingSettings = BoostingSettings(),
) -> TreeEnsemble:
    """Fit an ensemble to 0/1 labels with per-feature monotonic constraints: 1 increasing, -1 decreasing, 0 none.

    With no training rows, the ensemble has no trees and predicts a probability of 0.5 for every input.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, np.array(constraints), settings)
    log_odds, roots = np.full(len(features), bias), []
    for _ in range(settings.n_trees if len(features) else 0):
        probabilities = sigmoid(log_odds)
        root, score_updates = builder.add_tree(
            probabilities - labels, probabilities * (1 - probabilities)
        )
        roots.append(root)
        log_odds += score_updates
    nodes = np.array(builder.nodes, _NODE)
    return TreeEnsemble(
        *(nodes[name].copy() for name in _NODE.names),
        np.array(roots, np.int32),
        settings.depth,
        bias
    )


class _TreeBuilder:
    """Builds trees from a binned training set, appending their nodes to a shared list."""

    def __init__(
        self, features: np.ndarray, constraints: np.ndarray, settings: BoostingSettings
    ):
        self.rows = features
        self.trends = constraints
        self.settings = settings
        self.nodes: list[tuple] = []
        ranks = np.array(
            [np.searchsorted(np.sort(column), column) for column in features.T]
        ).T
        self.bins = ranks * settings.n_bins // max(len(features), 1)

    def add_tree(
        self, gradients: np.ndarray, hessians: np.ndarray
    ) -> tuple[int, np.ndarray]:
        """Fit one tree and return its root index and per-row score updates."""
        score_updates = np.zeros(len(gradients))

        def build_subtree(
            row_indices: np.ndarray, depth: int, lower: float, upper: float
        ) -> int:
            node = len(self.nodes)
            gradient = gradients[row_indices]
            hessian = hessians[row_indices]
            value = (
                self.settings.learning_rate
                * self._best_leaf(gradient.sum(), hessian.sum(), lower, upper)[0]
            )
            self.nodes.append((0, 0.0, node, node, value))
            split = (
                self._best_split(row_indices, gradient, hessian, lower, upper)
                if depth
                else None
            )
            if split is None:
                score_updates[row_indices] = value
                return node
            feature, last_left_bin, midpoint = split
            left_mask = self.bins[row_indices, feature] <= last_left_bin
            feature_values = self.rows[row_indices, feature]
            threshold = (
                feature_values[left_mask].max() + feature_values[~left_mask].min()
            ) / 2
            constraint = self.trends[feature]
            child_bounds = (
                [(lower, midpoint), (midpoint, upper)][::constraint]
                if constraint
                else [(lower, upper)] * 2
            )
            children = [
                build_subtree(row_indices[mask], depth - 1, *bounds)
                for mask, bounds in zip((left_mask, ~left_mask), child_bounds)
            ]
            self.nodes[node] = (feature, threshold, *children, 0.0)
            return node

        return (
            build_subtree(
                np.arange(len(gradients)), self.settings.depth, -np.inf, np.inf
            ),
            score_updates,
        )

    def _best_leaf(
        self, gradient: np.ndarray, hessian: np.ndarray, lower: float, upper: float
    ) -> tuple:
        """Return the optimal leaf value within the bounds and its loss reduction."""
        regularized_hessian = hessian + self.settings.l2
        value = np.clip(-gradient / regularized_hessian, lower, upper)
        return value, -(gradient * value + regularized_hessian * value**2 / 2)

    def _best_split(
        self,
        row_indices: np.ndarray,
        gradient: np.ndarray,
        hessian: np.ndarray,
        lower: float,
        upper: float,
    ) -> tuple[int, int, float] | None:
        """Return the best valid split as (feature, bin, midpoint of child values), or None if none reduces the loss."""
        n_features = len(self.trends)
        n_bins = self.settings.n_bins
        histogram_indices = (
            self.bins[row_indices] + np.arange(n_features) * n_bins
        ).ravel()
        left_gradient, left_hessian = (
            np.bincount(
                histogram_indices, np.repeat(weights, n_features), n_features * n_bins
            )
            .reshape(-1, n_bins)
            .cumsum(axis=1)
            for weights in (gradient, hessian)
        )
        right_hessian = hessian.sum() - left_hessian
        left_value, left_gain = self._best_leaf(
            left_gradient, left_hessian, lower, upper
        )
        right_value, right_gain = self._best_leaf(
            gradient.sum() - left_gradient, right_hessian, lower, upper
        )
        gain = (
            left_gain
            + right_gain
            - self._best_leaf(gradient.sum(), hessian.sum(), lower, upper)[1]
        )
        gain[
            np.minimum(left_hessian, right_hessian) < self.settings.min_leaf_hessian
        ] = 0
        gain[self.trends[:, None] * (right_value - left_value) < 0] = 0
        best = np.unravel_index(gain.argmax(), gain.shape)
        return (
            (int(best[0]), int(best[1]), (left_value[best] + right_value[best]) / 2)
            if gain[best] > 1e-6
            else None
        )
