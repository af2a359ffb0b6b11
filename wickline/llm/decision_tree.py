"""A small classification tree that is fitted in memory and evaluated as a Spark expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Split:
    feature: str
    threshold: float
    at_most: Tree
    above: Tree


Tree = Split | bool


def fit_tree(
    features: np.ndarray,
    labels: np.ndarray,
    feature_names: Sequence[str],
    max_depth: int,
    min_leaf: int,
) -> Tree:
    """Fit a tree greedily by Gini impurity. Leaves predict the majority class, or false if tied or empty."""
    majority_class = bool(2 * labels.sum() > len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority_class
    splits = [
        (*_find_best_split(values, labels, min_leaf), feature_idx)
        for feature_idx, values in enumerate(features.T)
    ]
    impurity, threshold, feature_idx = min(splits, key=lambda split: split[0])
    if impurity == np.inf:
        return majority_class
    left_mask = features[:, feature_idx] <= threshold
    left, right = (
        fit_tree(features[mask], labels[mask], feature_names, max_depth - 1, min_leaf)
        for mask in (left_mask, ~left_mask)
    )
    return (
        left
        if left == right
        else Split(feature_names[feature_idx], threshold, left, right)
    )


def predict(tree: Tree, row: Column) -> Column:
    """Build the tree's prediction expression for a struct column with one field per feature."""
    if isinstance(tree, bool):
        return lit(tree)
    return when(
        row[tree.feature] <= tree.threshold, predict(tree.at_most, row)
    ).otherwise(predict(tree.above, row))


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    order = np.argsort(values, kind="stable")
    values = values[order]
    cum_positives = labels[order].cumsum()
    left_counts = np.arange(1, len(values))
    left_positives = cum_positives[:-1]
    right_counts = len(values) - left_counts
    right_positives = cum_positives[-1] - left_positives
    impurity = left_positives * (1 - left_positives / left_counts) + right_positives * (
        1 - right_positives / right_counts
    )
    impurity[
        (values[:-1] == values[1:]) | (np.minimum(left_counts, right_counts) < min_leaf)
    ] = np.inf
    best_idx = impurity.argmin()
    return float(impurity[best_idx]), float(values[best_idx] + values[best_idx + 1]) / 2
