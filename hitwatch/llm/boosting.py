"""Gradient-boosted decision trees for a bounded sample of dense feature rows."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

BINS = 256

# L2 regularization added to a leaf's Hessian sum to prevent extreme values in small leaves.
L2_PENALTY = 1.0

# Minimum loss reduction required to split a node.
MIN_GAIN = 0.5


@dataclass(frozen=True)
class Split:
    """An internal node. Rows with a ``feature`` value <= ``cut`` go to ``low``. Leaves are floats."""

    feature: int
    cut: float
    low: "Split | float"
    high: "Split | float"


Tree = Split | float


def collect_examples(
    examples: DataFrame, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect ``features``, ``label`` and ``draw`` from a bounded sample, sorted by ``draw``."""
    table = examples.select("features", "label", "draw").toArrow().sort_by("draw")
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    )
    return features, table["label"].to_numpy().astype(float), table["draw"].to_numpy()


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def prior_margin(labels: np.ndarray) -> float:
    """Return the log odds of the positive class, smoothed to stay finite if a class is missing."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def predict_margins(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Return the ensemble's predicted log odds for each row."""
    return sum(
        (_predict_tree(tree, features) for tree in trees), np.zeros(len(features))
    )


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    *,
    trees: int,
    depth: int,
    rate: float = 0.2
) -> list[Tree]:
    """Fit trees by Newton boosting on the logistic loss. The first element is the constant prior.

    Each tree uses a random two-thirds subsample of the features to decorrelate the trees.
    """
    ensemble: list[Tree] = [prior_margin(labels)]
    if len(np.unique(labels)) < 2:
        return ensemble
    features = np.asfortranarray(features)
    bin_edges = np.quantile(features, np.arange(1, BINS) / BINS, axis=0)
    bins = np.stack([np.searchsorted(*pair) for pair in zip(bin_edges.T, features.T)])
    margins = predict_margins(ensemble, features)
    rng = np.random.default_rng(0)

    def build_tree(rows: np.ndarray, feature_ids: np.ndarray, max_depth: int) -> Tree:
        residual = labels[rows] - probs[rows]
        hess = probs[rows] * (1 - probs[rows])
        newton_step = residual.sum() / (hess.sum() + L2_PENALTY)
        if not max_depth:
            return float(rate * newton_step)
        binned = [bins[feature].take(rows) for feature in feature_ids]
        left_residual, left_hess = (
            np.cumsum([np.bincount(column, weights, BINS) for column in binned], axis=1)
            for weights in (residual, hess)
        )
        gains = (
            left_residual**2 / (left_hess + L2_PENALTY) - residual.sum() * newton_step
        )
        gains += (residual.sum() - left_residual) ** 2 / (
            hess.sum() - left_hess + L2_PENALTY
        )
        if gains.max() < 2 * MIN_GAIN:
            return float(rate * newton_step)
        best_idx, split_bin = divmod(gains.argmax(), BINS)
        is_left = binned[best_idx] <= split_bin
        values = features[rows, feature_ids[best_idx]]
        threshold = float(values[is_left].max() + values[~is_left].min()) / 2
        children = (
            build_tree(rows[mask], feature_ids, max_depth - 1)
            for mask in (is_left, ~is_left)
        )
        return Split(int(feature_ids[best_idx]), threshold, *children)

    for _ in range(trees):
        probs = sigmoid(margins)
        feature_ids = np.sort(rng.permutation(len(bins))[len(bins) // 3 :])
        ensemble.append(build_tree(np.arange(len(labels)), feature_ids, depth))
        margins += _predict_tree(ensemble[-1], features)
    return ensemble


def _predict_tree(tree: Tree, features: np.ndarray) -> np.ndarray | float:
    if isinstance(tree, float):
        return tree
    left = _predict_tree(tree.low, features)
    right = _predict_tree(tree.high, features)
    return np.where(features[:, tree.feature] <= tree.cut, left, right)
