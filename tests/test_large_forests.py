"""Tests for memory usage when loading and scoring large forests."""

import tracemalloc

import numpy as np
import pyarrow as pa
from sunfleet.models.model import LEAF, TreeModel, Trees, load_model


def make_full_tree(tree_id: int, depth: int) -> Trees:
    node = np.arange(2 ** (depth + 1) - 1)
    rng = np.random.default_rng(tree_id)
    is_split, (threshold, value) = node < 2**depth - 1, rng.random((2, len(node)))
    left = (2 * node + 1) * is_split
    ones = np.ones(len(node))
    feature = np.where(is_split, node % 2, LEAF)
    return Trees(
        np.full(len(node), tree_id),
        node,
        feature,
        threshold,
        left,
        left + is_split,
        value,
        ones,
        ones,
    )


def trace_memory(func):
    """Call `func` and return its result, retained memory and peak memory (both in bytes)."""
    tracemalloc.start()
    try:
        return func(), *tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()


def test_large_forest_is_loaded_in_batches():
    forest = TreeModel([make_full_tree(tree_id, 17) for tree_id in range(10)])
    matrix = np.random.rand(2, 50)
    nodes = forest.to_columns(["a", "b"])["nodes"]
    empty = pa.array([None, []], nodes.type)
    table = pa.table(
        {
            "nodes": pa.chunked_array([empty, nodes[5:], empty, nodes[:5], empty]),
            "linear": pa.nulls(16),
        }
    )
    loaded_model, retained_bytes, peak_bytes = trace_memory(
        lambda: load_model(table, ["a", "b"])
    )
    assert np.array_equal(loaded_model.leaf_values(matrix), forest.leaf_values(matrix))
    assert peak_bytes < 1.3 * retained_bytes


def test_predicting_small_batch_does_not_copy_large_tree():
    tree = make_full_tree(0, 18)
    matrix = np.random.rand(2, 20)
    predictions, _, peak_bytes = trace_memory(lambda: TreeModel([tree]).predict(matrix))
    for row, prediction in zip(matrix.T, predictions, strict=True):
        node = 0
        while tree.feature[node] != LEAF:
            node = (
                tree.left[node]
                if row[tree.feature[node]] <= tree.threshold[node]
                else tree.right[node]
            )
        assert prediction == tree.value[node]
    assert peak_bytes < 2 * len(tree.node)
