"""A binary classification tree (CART) that is small enough to apply inside any task."""

from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """Rows whose ``feature`` is at most ``threshold`` go ``low``. A leaf is its class."""

    feature: int
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


Tree = Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, depth: int, min_leaf: int
) -> Tree:
    """Split by least Gini impurity. Ties go to the first feature, and an even leaf is true."""
    majority = bool(2 * labels.sum() >= len(labels))
    if not depth or labels.all() or not labels.any():
        return majority
    cuts = [
        (*_find_best_split(values, labels, min_leaf), i)
        for i, values in enumerate(features.T)
    ]
    impurity, threshold, feature = min(cuts, key=lambda cut: cut[0])
    if impurity == np.inf:
        return majority
    is_low = features[:, feature] <= threshold
    low, high = (
        fit_tree(features[s], labels[s], depth - 1, min_leaf) for s in (is_low, ~is_low)
    )
    return low if low == high else Split(feature, threshold, low, high)


def classify(tree: Tree, row: list[float]) -> bool:
    while isinstance(tree, Split):
        tree = tree.low if row[tree.feature] <= tree.threshold else tree.high
    return tree


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    order = np.argsort(values)
    values = values[order]
    true_low = np.cumsum(labels[order])[:-1]
    low = np.arange(1, len(values))
    high = len(values) - low
    true_high = labels.sum() - true_low
    impurity = true_low * (1 - true_low / low) + true_high * (1 - true_high / high)
    impurity[(values[:-1] == values[1:]) | (np.minimum(low, high) < min_leaf)] = np.inf
    best = impurity.argmin()
    return impurity[best], float(values[best] + values[best + 1]) / 2
