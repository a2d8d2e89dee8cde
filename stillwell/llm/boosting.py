"""Calibrated gradient-boosted trees over small integer features, compiled to SQL.

The trees are trained with Newton steps on the logistic loss (Chen and Guestrin, 2016), using a bounded table of
distinct feature rows and their counts. Inference is a single SQL expression, so it needs no Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``penalty`` is the L2 regularization on leaf values."""

    trees: int = 48
    depth: int = 5
    learning_rate: float = 0.3
    penalty: float = 1.0


@dataclass(frozen=True)
class TrainingExamples:
    """Rows of non-negative ``features`` with binary ``labels``, weighted by their occurrence ``counts``."""

    features: np.ndarray
    labels: np.ndarray
    counts: np.ndarray

    def __getitem__(self, index: np.ndarray) -> TrainingExamples:
        return TrainingExamples(
            self.features[index], self.labels[index], self.counts[index]
        )


@dataclass(frozen=True)
class SplitNode:
    feature: int
    at_most: int
    then: SplitNode | float
    otherwise: SplitNode | float


@dataclass(frozen=True)
class TreeEnsemble:
    """A binary classifier whose log-odds are ``slope * margin + shift``, where the margin sums the tree outputs."""

    trees: tuple[SplitNode | float, ...]
    slope: float = 1.0
    shift: float = 0.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self._margins(features) + self.shift)

    def sql(self, features_sql: str) -> str:
        """Return a SQL expression for the predicted probability, given one for the feature array."""
        margin = " + ".join(_tree_to_sql(tree, features_sql) for tree in self.trees)
        return f"1 / (1 + exp(-({self.slope!r}D * ({margin}) + {self.shift!r}D)))"

    def calibrated(self, holdout: TrainingExamples) -> TreeEnsemble:
        """Return a copy with slope and shift refitted on holdout data by Platt scaling (Platt, 1999)."""
        num_pos = holdout.counts @ holdout.labels
        num_neg = holdout.counts @ (1 - holdout.labels)
        targets = np.where(
            holdout.labels, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2)
        )
        inputs = np.stack([self._margins(holdout.features), np.ones(len(targets))])
        coef = np.zeros(2)
        for _ in range(25):
            probs = _sigmoid(coef @ inputs)
            # Regularize towards the current coefficients to keep the fit stable on small or degenerate holdout sets.
            gradient = (
                inputs @ (holdout.counts * (probs - targets))
                + coef
                - [self.slope, self.shift]
            )
            coef -= np.linalg.solve(
                inputs * (holdout.counts * probs * (1 - probs)) @ inputs.T + np.eye(2),
                gradient,
            )
        return replace(self, slope=float(coef[0]), shift=float(coef[1]))

    def threshold(self, holdout: TrainingExamples, precision: float) -> float:
        """Return the threshold that maximizes recall at no less than ``precision``, or 0.5 without positive labels."""
        if not holdout.labels.any():
            return 0.5
        negated_probs, bin_indices = np.unique(
            -self.probabilities(holdout.features), return_inverse=True
        )
        positives, totals = (
            np.bincount(bin_indices, holdout.counts * weight)
            for weight in (holdout.labels, 1)
        )
        eligible = np.flatnonzero(
            (positives > 0) & (positives.cumsum() >= precision * totals.cumsum())
        )
        return (
            float(np.append(-negated_probs, 0)[eligible[-1] : eligible[-1] + 2].mean())
            if len(eligible)
            else 1.0
        )

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )


def train_boosted_trees(
    examples: TrainingExamples, config: BoostingConfig = BoostingConfig()
) -> TreeEnsemble:
    """Train an ensemble by fitting each tree to the residuals of the previous trees."""
    trees = []
    margins = np.zeros(len(examples.labels))
    for _ in range(config.trees):
        probs = _sigmoid(margins)
        grad_hess = examples.counts * np.stack(
            [examples.labels - probs, probs * (1 - probs)]
        )
        trees.append(_grow(examples.features, grad_hess, config.depth, config))
        margins += _predict_tree(trees[-1], examples.features)
    return TreeEnsemble(tuple(trees))


def _grow(
    features: np.ndarray, grad_hess: np.ndarray, depth: int, config: BoostingConfig
) -> SplitNode | float:
    """Grow a tree from stacked negative gradients and Hessians, splitting only if the gain exceeds the penalty."""

    def leaf_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + config.penalty)

    total = grad_hess.sum(axis=1)
    if depth and len(features):
        n_features = features.shape[1]
        n_bins = features.max() + 1
        bins = (features + np.arange(n_features) * n_bins).ravel()
        histograms = np.stack(
            [
                np.bincount(bins, np.repeat(row, n_features), n_features * n_bins)
                for row in grad_hess
            ]
        )
        left_sums = histograms.reshape(2, n_features, n_bins).cumsum(axis=2)
        gains = (
            leaf_score(left_sums)
            + leaf_score(total[:, None, None] - left_sums)
            - leaf_score(total)
        )
        if gains.max() > config.penalty:
            feature, threshold = map(int, np.unravel_index(gains.argmax(), gains.shape))
            masks = features[:, feature] <= threshold, features[:, feature] > threshold
            children = [
                _grow(features[mask], grad_hess[:, mask], depth - 1, config)
                for mask in masks
            ]
            return SplitNode(feature, threshold, *children)
    return float(config.learning_rate * total[0] / (total[1] + config.penalty))


def _predict_tree(tree: SplitNode | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, SplitNode):
        return tree
    goes_left = features[:, tree.feature] <= tree.at_most
    return np.where(
        goes_left,
        _predict_tree(tree.then, features),
        _predict_tree(tree.otherwise, features),
    )


def _tree_to_sql(tree: SplitNode | float, features_sql: str) -> str:
    if not isinstance(tree, SplitNode):
        return f"{tree!r}D"
    left_sql = _tree_to_sql(tree.then, features_sql)
    right_sql = _tree_to_sql(tree.otherwise, features_sql)
    return (
        f"if({features_sql}[{tree.feature}] <= {tree.at_most}, {left_sql}, {right_sql})"
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
