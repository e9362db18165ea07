"""Tests that tree building does not compute thresholds for rejected candidate splits."""

import numpy as np

from sunfleet.models.cart import RankEncodedFeatures, grow_trees


class ThresholdCountingFeatures(RankEncodedFeatures):
    n_thresholds = 0

    def _threshold(self, lower, upper):
        self.n_thresholds += np.size(lower)
        return super()._threshold(lower, upper)


def test_threshold_is_computed_only_for_best_split():
    values = np.arange(1000.0)
    features = ThresholdCountingFeatures(
        np.array([np.random.default_rng(0).permutation(values), values])
    )

    trees = grow_trees(
        features,
        np.where(values < 300, 1.0, 5.0),
        np.ones((1, 1000), np.int8),
        max_depth=3,
    )

    assert (trees.feature[0], trees.threshold[0]) == (1, 299.5)
    assert trees.weight.tolist() == [1000, 300, 700]
    assert features.n_thresholds == 1
