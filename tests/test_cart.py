"""Tests for in-task CART training against a reference implementation that uses exact arithmetic."""

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sunfleet.models.cart import grow_forest
from sunfleet.models.family import Sample
from sunfleet.models.forests import RandomForest, bootstrap_weights
from sunfleet.models.model import LEAF, TreeModel, Trees


def fit_reference_tree(rows: list[tuple], max_depth: int, node_id: int = 0) -> dict:
    """Fit a tree on (features, label) rows and return a dict of node ID to (feature, threshold, size, mean)."""

    def squared_error(subset):
        return sum(Fraction(y) ** 2 for _, y in subset) - sum(
            Fraction(y) for _, y in subset
        ) ** 2 / len(subset)

    candidate_splits = []
    if max_depth and len({y for _, y in rows}) > 1:
        for feature in range(len(rows[0][0])):
            values = sorted({x[feature] for x, _ in rows if not np.isnan(x[feature])})
            for threshold in (
                (low + high) / 2
                for low, high in zip(values, values[1:])
                if high - low > 1e-7
            ):
                subsets = [
                    [row for row in rows if (row[0][feature] <= threshold) == left]
                    for left in (True, False)
                ]
                candidate_splits.append(
                    (sum(map(squared_error, subsets)), feature, threshold, subsets)
                )
    _, feature, threshold, subsets = min(
        candidate_splits, key=lambda split: split[:3], default=(0, LEAF, 0, [])
    )
    nodes = {
        node_id: (feature, threshold, len(rows), sum(y for _, y in rows) / len(rows))
    }
    for child_id, child_rows in enumerate(subsets, start=2 * node_id + 1):
        nodes |= fit_reference_tree(child_rows, max_depth - 1, child_id)
    return nodes


def make_edge_case_matrix(rng: np.random.Generator, n_rows: int) -> np.ndarray:
    """Build a feature matrix with duplicates, near-equal values, NaNs, a constant and binary indicators.

    The indicators are mutually exclusive in about half of the generated matrices.
    """
    month = rng.integers(3, size=n_rows)
    discrete_values = rng.integers(4, size=n_rows) / 4
    return np.array(
        [
            month == 0,
            discrete_values + rng.integers(2, size=n_rows) * 1e-9,
            np.where(rng.random(n_rows) < 0.3, np.nan, rng.random(n_rows)),
            np.full(n_rows, np.nan),
            np.ones(n_rows),
            discrete_values,
            month == 1,
            month >= rng.integers(1, 3),
        ]
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    seed=st.integers(0, 2**32), n_rows=st.integers(1, 40), max_depth=st.integers(1, 6)
)
def test_trees_match_reference_implementation(seed, n_rows, max_depth):
    rng = np.random.default_rng(seed)
    matrix = make_edge_case_matrix(rng, n_rows)
    labels = rng.integers(4, size=n_rows) / 2 + 100
    weights = np.array(
        [np.ones(n_rows, dtype=int), [1, *rng.integers(3, size=n_rows - 1)]]
    )
    (trees,) = grow_forest(matrix, labels, weights, max_depth).parts
    for tree_id, counts in enumerate(weights):
        expected = fit_reference_tree(
            [(matrix[:, row], labels[row]) for row in np.repeat(range(n_rows), counts)],
            max_depth,
        )
        actual = {
            trees.node[i]: (
                trees.feature[i],
                trees.threshold[i],
                trees.weight[i],
                trees.value[i],
            )
            for i in np.flatnonzero(trees.tree == tree_id)
        }
        assert actual == {
            node_id: pytest.approx(stats) for node_id, stats in expected.items()
        }


@pytest.fixture
def sample() -> Sample:
    rng = np.random.default_rng(0)
    matrix = make_edge_case_matrix(rng, 20_000)
    hashes = rng.integers(-(2**63), 2**63, size=20_000)
    return Sample(
        matrix, matrix[1] + matrix[0] + rng.random(20_000), np.zeros(20_000), hashes
    )


def test_predict_grid_matches_fitting_each_candidate_separately(sample):
    family = RandomForest(depths=[1, 3, 8], sizes=[1, 2, 5])
    for params, predicted in zip(
        family.grid, family.predict_grid(sample, sample.matrix), strict=True
    ):
        np.testing.assert_allclose(
            predicted,
            family.fit_sample(sample, params).predict(sample.matrix),
            rtol=1e-12,
        )


def test_reloaded_model_predictions_ignore_node_and_feature_order(sample):
    model = RandomForest().fit_sample(sample, {"max_depth": 6, "n_trees": 5})
    feature_names = [f"feature {i}" for i in range(len(sample.matrix))]
    rng = np.random.default_rng(1)
    node_tables = [
        part.to_arrow(feature_names).take(rng.permutation(len(part.node)))
        for part in reversed(model.parts)
    ]
    reloaded = TreeModel(
        [Trees.from_arrow(nodes, feature_names[::-1]) for nodes in node_tables]
    )
    assert np.array_equal(
        reloaded.predict(sample.matrix[::-1]), model.predict(sample.matrix)
    )
    with pytest.raises(ValueError, match="splits on a feature"):
        Trees.from_arrow(node_tables[0], feature_names[1:])


def test_bootstrap_weights_are_poisson_and_independent(sample):
    weights = bootstrap_weights(sample.hour_hash, 20, seed=42)
    assert (weights.mean(), weights.var(), (weights == 0).mean()) == pytest.approx(
        (1, 1, np.exp(-1)), abs=0.01
    )
    assert np.abs(np.corrcoef(weights) - np.eye(20)).max() < 0.03
    assert not np.array_equal(weights, bootstrap_weights(sample.hour_hash, 20, seed=43))
