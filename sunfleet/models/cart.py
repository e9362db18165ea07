"""Exact squared-error regression trees (Breiman et al., 1984), grown within a single task.

Operations are vectorized over all nodes of a level, across a batch of trees. The children of node n are numbered
2n + 1 and 2n + 2. `sunfleet.models.level_wise` grows the same trees for plants too large for a single task.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

from sunfleet.models.model import LEAF, TreeModel, Trees

# A threshold lies midway between adjacent values that are more than this far apart.
MIN_SPLIT_GAP = 1e-7
# Gains within this relative tolerance of the best are ties, broken by lowest feature index, then lowest threshold.
TIE_TOLERANCE = 1e-9
# Gains below this fraction of a node's squared error are rounding noise, and tie with a gain of 0.
NOISE_TOLERANCE = 1e-20
# Node ids must fit in 32 bits.
MAX_DEPTH = 30

_SAMPLES_PER_BATCH = 2**17


class _NodeSamples:
    """The samples of one tree level, each with its row, node, weight and weighted residual from the node mean (`pull`).

    Values that do not depend on the sort feature are computed once and reused for all features.
    """

    def __init__(
        self,
        row: np.ndarray,
        node: np.ndarray,
        weight: np.ndarray,
        weighted_residual: np.ndarray,
    ):
        self.row = row
        self.node = node
        self.weight = weight
        self.pull = weighted_residual

    @cached_property
    def amounts(self) -> np.ndarray:
        return _pack_complex(self.weight, self.pull)

    @cached_property
    def places(self) -> np.ndarray:
        return np.arange(len(self.row))

    @cached_property
    def by_node(self) -> "_Runs":
        sizes = np.bincount(self.node)
        return _Runs.of(np.repeat(np.arange(len(sizes)), sizes))


def _pack_complex(weight: np.ndarray, weighted_residual: np.ndarray) -> np.ndarray:
    """Pack weights and weighted residuals into complex numbers, so that one pass can gather or sum both."""
    packed = np.empty(len(weight), np.complex128)
    packed.real, packed.imag = weight, weighted_residual
    return packed


class _Runs(NamedTuple):
    """Runs of sorted node indices. `goes_on` marks entries followed by the same node; `ends` indexes where it changes."""

    node: np.ndarray
    goes_on: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, node: np.ndarray) -> "_Runs":
        same_as_next = node[1:] == node[:-1]
        return cls(node, same_as_next, np.flatnonzero(~same_as_next))


class _SplitCandidates(NamedTuple):
    """Candidate splits, with the total weight and weighted residual (`pull`) of each left child.

    Few candidates are selected, so features and thresholds are computed only for the indices passed to `describe`.
    """

    node: np.ndarray
    weight: np.ndarray
    pull: np.ndarray
    describe: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class RankEncodedFeatures:
    """A feature matrix (features × rows) with each value encoded as its dense rank within the feature.

    Mutually exclusive binary features, such as the month flags, share a single code. If the values are `binned`,
    a threshold is the upper edge of a bin instead of the midpoint between two values.
    """

    def __init__(self, matrix: np.ndarray, binned: bool = False):
        self.matrix = np.ascontiguousarray(matrix)
        self._binned = binned
        ranked = {
            idx: np.unique(column, return_inverse=True)
            for idx, column in enumerate(matrix)
        }
        flags = [
            idx
            for idx, (values, _) in ranked.items()
            if len(values) == 2 and np.ptp(values) > MIN_SPLIT_GAP
        ]
        if flags and sum(ranked[idx][1] for idx in flags).max() > 1:
            flags = []
        self._flags = np.array(flags, dtype=np.int64)
        self._flag_thresholds = np.array(
            [self._threshold(*ranked[idx][0]) for idx in flags]
        )
        self._flag_codes = sum(
            code * ranked[idx][1] for code, idx in enumerate(flags, start=1)
        )
        self._ordered = {
            idx: encoded
            for idx, encoded in ranked.items()
            if idx not in flags and len(encoded[0]) > 1
        }
        # Features whose distinct values are all more than `MIN_SPLIT_GAP` apart.
        self._spaced = {
            idx
            for idx, (values, _) in self._ordered.items()
            if (np.diff(values) > MIN_SPLIT_GAP).all()
        }

    def _threshold(self, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        return lower if self._binned else (lower + upper) / 2

    def candidates(
        self, samples: _NodeSamples, n_nodes: int
    ) -> Iterator[_SplitCandidates]:
        for feature_idx in self._ordered:
            yield self._ordered_candidates(feature_idx, samples, n_nodes)
        if len(self._flags):
            yield self._flag_candidates(samples, n_nodes)

    def _ordered_candidates(
        self, feature_idx: int, samples: _NodeSamples, n_nodes: int
    ) -> _SplitCandidates:
        """Order samples by a (node, value) key, using a histogram if there are few keys, and return a split per gap."""
        values, codes = self._ordered[feature_idx]
        code_bits = (len(values) - 1).bit_length()
        key = samples.node << code_bits
        key |= codes.take(samples.row)
        if n_nodes << code_bits <= 2 * len(key):
            weight = np.bincount(key, samples.weight)
            residual_sum = np.bincount(key, samples.pull)
            key = np.flatnonzero(weight > 0)
            prefix_sums = _pack_complex(weight.take(key), residual_sum.take(key))
            runs = _Runs.of(key >> code_bits)
        else:
            # Sorting the keys with their indices packed into the low bits is much faster than an argsort.
            index_bits = len(key).bit_length()
            key <<= index_bits
            key |= samples.places
            key.sort()
            prefix_sums = samples.amounts.take(key & ((1 << index_bits) - 1))
            runs = samples.by_node
            key >>= index_bits

        key &= (1 << code_bits) - 1
        if feature_idx in self._spaced:
            is_gap = key[1:] != key[:-1]
        else:
            is_gap = np.diff(values.take(key)) > MIN_SPLIT_GAP
        is_gap &= runs.goes_on
        gaps = np.flatnonzero(is_gap)
        node_offsets = np.zeros(n_nodes, np.complex128)
        np.cumsum(prefix_sums, out=prefix_sums)
        node_offsets[runs.node.take(runs.ends + 1)] = prefix_sums.take(runs.ends)
        node = runs.node.take(gaps)
        left_sums = prefix_sums.take(gaps)
        left_sums -= node_offsets.take(node)

        def describe(idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return np.full(len(idx), feature_idx), self._threshold(
                values[key[gaps[idx]]], values[key[gaps[idx] + 1]]
            )

        return _SplitCandidates(node, left_sums.real, left_sums.imag, describe)

    def _flag_candidates(self, samples: _NodeSamples, n_nodes: int) -> _SplitCandidates:
        n_codes = len(self._flags) + 1
        key = samples.node * n_codes + self._flag_codes.take(samples.row)
        weight = np.bincount(key, samples.weight)
        residual_sum = np.bincount(key, samples.pull)
        key = np.flatnonzero(weight > 0)
        node, code = np.divmod(key, n_codes)
        left_weight = np.bincount(node, weight[key], n_nodes)[node] - weight[key]
        valid = np.flatnonzero((code > 0) & (left_weight > 0))
        # Rows with the flag set go right. A node's weighted residuals sum to 0, so the left sum is the negated right sum.
        flag = code[valid] - 1
        left_sum = -residual_sum[key[valid]]
        return _SplitCandidates(
            node[valid],
            left_weight[valid],
            left_sum,
            lambda idx: (self._flags[flag[idx]], self._flag_thresholds[flag[idx]]),
        )


def _find_best_splits(
    features: RankEncodedFeatures,
    samples: _NodeSamples,
    weight: np.ndarray,
    squared_error: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature (`LEAF` if there is none) and threshold."""
    feature = np.full(len(weight), LEAF)
    threshold = np.zeros(len(weight))
    best_gain, scored = np.zeros(len(weight)), []
    for candidates in (
        features.candidates(samples, len(weight)) if len(samples.row) else ()
    ):
        total = weight.take(candidates.node)
        gain = candidates.pull * candidates.pull
        gain *= total
        total -= candidates.weight
        total *= candidates.weight
        gain /= total
        np.maximum.at(best_gain, candidates.node, gain)
        scored.append((candidates.node, gain, candidates.describe))
    if scored:
        min_gain = best_gain * (1 - TIE_TOLERANCE) - NOISE_TOLERANCE * squared_error
        tied = []
        for node, gain, describe in scored:
            idx = np.flatnonzero(gain >= min_gain.take(node))
            tied.append((node.take(idx), *describe(idx)))
        nodes, feature_indices, thresholds = map(
            np.concatenate, zip(*tied, strict=True)
        )
        # Each feature's thresholds are already ascending, so a stable sort puts each node's best split first.
        order = np.argsort(
            nodes * len(features.matrix) + feature_indices, kind="stable"
        )
        best_idx = order[np.flatnonzero(np.diff(nodes[order], prepend=-1))]
        feature[nodes[best_idx]], threshold[nodes[best_idx]] = (
            feature_indices[best_idx],
            thresholds[best_idx],
        )
    return feature, threshold


def _within(
    node_mask: np.ndarray, node: np.ndarray, *columns: np.ndarray
) -> Sequence[np.ndarray]:
    """Filter `columns` to the samples whose `node` is selected by `node_mask`."""
    if node_mask.all():
        return columns
    indices = np.flatnonzero(node_mask.take(node))
    return [column.take(indices) for column in columns]


def grow_trees(
    features: RankEncodedFeatures,
    label: np.ndarray,
    weights: np.ndarray,
    max_depth: int,
    first_tree: int = 0,
) -> Trees:
    """Grow one tree per row of `weights` (trees × rows), which holds how many times each tree samples each row."""
    node_idx, row = np.nonzero(weights)
    sample_weight = weights[node_idx, row].astype(np.float64)
    tree = first_tree + np.arange(len(weights))
    node = np.zeros(len(weights), dtype=np.int64)
    levels = []
    while len(node):
        # Shifting by one of the node's own labels makes a constant node's mean exact and its error 0.
        labels = label.take(row)
        shift = np.empty(len(node))
        shift[node_idx] = labels
        weight = np.bincount(node_idx, sample_weight, len(node))
        mean = (
            shift
            + np.bincount(
                node_idx, sample_weight * (labels - shift.take(node_idx)), len(node)
            )
            / weight
        )
        residual = labels - mean.take(node_idx)
        weighted_residual = sample_weight * residual
        sse = np.bincount(node_idx, weighted_residual * residual, len(node))

        can_split = (sse > 0) & (len(levels) < max_depth)
        row, node_idx, sample_weight, weighted_residual = _within(
            can_split, node_idx, row, node_idx, sample_weight, weighted_residual
        )
        feature, threshold = _find_best_splits(
            features,
            _NodeSamples(row, node_idx, sample_weight, weighted_residual),
            weight,
            sse,
        )
        levels.append((tree, node, feature, threshold, mean, weight, sse / weight))

        is_split = feature != LEAF
        if (can_split & ~is_split).any():
            row, node_idx, sample_weight = _within(
                is_split, node_idx, row, node_idx, sample_weight
            )
        goes_left = features.matrix.take(
            (feature * len(label)).take(node_idx) + row
        ) <= threshold.take(node_idx)
        node_idx = (2 * np.cumsum(is_split) - 1).take(node_idx) - goes_left
        tree = np.repeat(tree[is_split], 2)
        node = (2 * node[is_split, None] + [1, 2]).ravel()

    tree, node, feature, threshold, mean, weight, impurity = map(
        np.concatenate, zip(*levels, strict=True)
    )
    # Nodes are in breadth-first order: the roots, then the children of each split node in turn.
    is_split = feature != LEAF
    left = (len(weights) + 2 * (np.cumsum(is_split) - 1)) * is_split
    return Trees(
        tree, node, feature, threshold, left, left + is_split, mean, weight, impurity
    )


def grow_forest(
    matrix: np.ndarray, label: np.ndarray, weights: np.ndarray, max_depth: int
) -> TreeModel:
    """Run `grow_trees` in batches of bounded size. A tree with an empty sample falls back to all rows."""
    features = RankEncodedFeatures(matrix)
    batch_size = max(1, _SAMPLES_PER_BATCH // len(label))
    weights = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    batches = {
        start: weights[start : start + batch_size]
        for start in range(0, len(weights), batch_size)
    }
    return TreeModel(
        [
            grow_trees(features, label, batch, max_depth, start)
            for start, batch in batches.items()
        ]
    )
