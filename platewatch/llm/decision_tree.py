"""A small decision tree classifier, fitted with NumPy and evaluated as a Spark expression."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Split:
    """Node that routes rows with `feature` <= `threshold` to `below`. Leaves are boolean labels."""

    feature: str
    threshold: float
    below: "Split | bool"
    above: "Split | bool"


Tree = Split | bool


def fit_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int,
    min_leaf: int,
) -> Tree:
    """Fit a tree greedily by Gini impurity, breaking ties by feature order, then lower threshold."""
    majority_label = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority_label
    splits = {
        name: _best_threshold(values, labels, min_leaf)
        for name, values in features.items()
    }
    feature = min(splits, key=lambda name: splits[name][0])
    impurity, threshold = splits[feature]
    if np.isinf(impurity):
        return majority_label

    def fit_subtree(mask: np.ndarray) -> Tree:
        subset = {name: values[mask] for name, values in features.items()}
        return fit_tree(subset, labels[mask], max_depth - 1, min_leaf)

    below = fit_subtree(features[feature] <= threshold)
    above = fit_subtree(features[feature] > threshold)
    return below if below == above else Split(feature, threshold, below, above)


def predict(tree: Tree, features: Mapping[str, Column]) -> Column:
    """Return the tree's prediction as a nested `when`/`otherwise` expression."""
    if isinstance(tree, bool):
        return F.lit(tree)
    below = predict(tree.below, features)
    above = predict(tree.above, features)
    return F.when(features[tree.feature] <= tree.threshold, below).otherwise(above)


def _best_threshold(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    """Return the impurity and threshold of the lowest-impurity split on one feature."""
    order = np.argsort(values, kind="stable")
    values, left_size, left_positives = (
        values[order],
        np.arange(1, len(values)),
        labels[order].cumsum()[:-1],
    )
    child_counts = (left_size, left_positives), (
        len(values) - left_size,
        labels.sum() - left_positives,
    )
    impurity = sum(
        positives * (size - positives) / size for size, positives in child_counts
    )
    is_valid = (values[1:] > values[:-1]) & (
        np.minimum(left_size, len(values) - left_size) >= min_leaf
    )
    impurity[~is_valid] = np.inf
    best_idx = impurity.argmin()
    return float(impurity[best_idx]), float(values[best_idx] + values[best_idx + 1]) / 2
