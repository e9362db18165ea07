"""Exact Shapley values for tree models, marginalizing absent features using the nodes' training weights.

A leaf's contribution to a coalition's value is a product with one factor per feature on its path: an indicator that
the row satisfies the split conditions if the feature is in the coalition, and otherwise the fraction of training
weight that does. The Shapley value of such a product is the integral of a low-degree polynomial (Owen, 1972), which
Gauss-Legendre quadrature evaluates exactly with a few nodes. The cost is therefore linear in the number of leaves, and
coalitions are never enumerated.
"""

from typing import NamedTuple

import numpy as np

from sunfleet.models.model import LEAF, TreeModel, Trees

_CELLS_PER_BATCH = 2**17


class _LeafPaths(NamedTuple):
    """Each leaf's `value` and its path conditions, the latter as arrays of shape (leaves, features).

    Feature values in (`above`, `up_to`] lead to the leaf. `share` is the fraction of training weight that does.
    """

    value: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    share: np.ndarray


def _extract_leaf_paths(trees: Trees, used_features: np.ndarray) -> _LeafPaths:
    """Traverse all trees breadth-first, narrowing the bounds on `used_features` at each split."""
    nodes, leaves_by_level = trees.roots, []
    lower, upper, fraction = (
        np.full((len(nodes), len(used_features)), initial)
        for initial in (-np.inf, np.inf, 1.0)
    )
    while len(nodes):
        if len(leaves_by_level) + len(nodes) > len(trees.node):
            raise ValueError("a tree's nodes form a cycle")
        is_leaf = trees.feature[nodes] == LEAF
        leaves_by_level.append(
            (
                trees.value[nodes[is_leaf]],
                lower[is_leaf],
                upper[is_leaf],
                fraction[is_leaf],
            )
        )
        splits = nodes[~is_leaf]
        nodes = np.concatenate([trees.left[splits], trees.right[splits]])
        lower, upper, fraction = (
            np.tile(array[~is_leaf], (2, 1)) for array in (lower, upper, fraction)
        )
        child_idx = np.arange(len(nodes)).reshape(2, -1)
        feature_idx = np.searchsorted(used_features, trees.feature[splits])
        np.minimum.at(upper, (child_idx[0], feature_idx), trees.threshold[splits])
        np.maximum.at(lower, (child_idx[1], feature_idx), trees.threshold[splits])
        weights = trees.weight[nodes].reshape(2, -1)
        weights = weights + (weights.sum(axis=0) == 0)
        fraction[child_idx, feature_idx] *= weights / weights.sum(axis=0)
    return _LeafPaths(*map(np.concatenate, zip(*leaves_by_level, strict=True)))


def _path_contributions(
    in_bounds: np.ndarray, fraction: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute feature contributions for leaves of value 1, with shape (leaves, path length, rows).

    `in_bounds` flags whether each row satisfies each path condition. `points` and `weights` define the quadrature.
    """
    gain = in_bounds - fraction
    integral = np.zeros(in_bounds.shape)
    for point, weight in zip(points, weights, strict=True):
        factor = fraction + point * gain
        # A factor is 0 only where its gain is 0, so substituting 1 as the divisor does not affect the result.
        integral += (
            weight
            * factor.prod(axis=1, keepdims=True)
            / np.where(factor == 0, 1, factor)
        )
    return gain * integral


def shapley_values(model: TreeModel, matrix: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the base value and the Shapley values of shape (features, rows). Missing values take the right branch."""
    base_value = 0.0
    contributions = np.zeros(matrix.shape)
    values = np.where(np.isnan(matrix), np.inf, matrix)
    for trees in model.parts:
        used_features = np.unique(trees.feature[trees.feature != LEAF])
        leaves = _extract_leaf_paths(trees, used_features)
        base_value += leaves.value @ leaves.share.prod(axis=1)
        on_path = (leaves.above > -np.inf) | (leaves.up_to < np.inf)
        lengths = on_path.sum(axis=1)
        for length in np.unique(lengths[lengths > 0]):
            points, weights = np.polynomial.legendre.leggauss((length + 1) // 2)
            leaf_idx, batch_size = np.flatnonzero(lengths == length), max(
                _CELLS_PER_BATCH // (length * matrix.shape[1]), 1
            )
            for batch in (
                leaf_idx[start : start + batch_size, None]
                for start in range(0, len(leaf_idx), batch_size)
            ):
                path = np.nonzero(on_path[batch[:, 0]])[1].reshape(-1, length)
                lower, upper, fraction = (
                    array[batch, path, None] for array in leaves[1:]
                )
                inputs = values[used_features[path]]
                unit_contributions = _path_contributions(
                    (lower < inputs) & (inputs <= upper),
                    fraction,
                    (points + 1) / 2,
                    weights / 2,
                )
                contributions[used_features] += np.tensordot(
                    (np.arange(len(used_features))[:, None, None] == path)
                    * leaves.value[batch],
                    unit_contributions,
                )
    n_trees = sum(len(trees.roots) for trees in model.parts)
    return base_value / n_trees, contributions / n_trees
