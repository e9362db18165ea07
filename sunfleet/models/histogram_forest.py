"""Histogram-based training of a single random forest on any number of rows.

Each feature is bucketed into at most 64 quantile bins. Rows with the same bin for every feature form a *cell* and are
indistinguishable to any tree. The rows are therefore shuffled once, and each tree's bootstrap sample is aggregated per
cell. Growing one level of all trees then takes one pass over the cells, whose count is bounded by the binning
regardless of the number of rows.

Input rows must have compact-form features scaled to [0, 1], a `label` on the order of 1, and a distinct per-row hash
`draw`. The result is independent of row order and partitioning.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sunfleet.columns import MONTH_FLAGS
from sunfleet.models.forests import bootstrap_weights
from sunfleet.models.model import LEAF, SMALL_ROW_GROUP_OPTIONS, TreeModel, Trees
from sunfleet.operators.features import compact_columns, numeric_features
from sunfleet.operators.relational import summarize
from sunfleet.session import ship_package, get_task_slots, get_compute_partition_count
from sunfleet.workspace import materialize

_BIN_BITS = 6
N_BINS = 2**_BIN_BITS
# Each feature's range is quantized into this many steps. Thresholds are integer multiples of one step.
_N_QUANTIZATION_STEPS = 4096
# Labels are rounded to multiples of this value so that their sums are exact in any order.
_LABEL_STEP = 2.0**-20
_NODES_PER_PASS = 2**14
_NODES_PER_GROUP = 32
_BLOCK_TYPES = (np.int64, np.int32, np.float64)
_SPLIT_COLUMNS = (
    "at bigint, helps boolean, slot bigint, bin bigint, weight double, total double, right_weight double,"
    " right_total double"
)


class _RoutingTable(NamedTuple):
    """Per-node routing: the split feature's bit offset in a cell, a bitmask of bins that go right, and the left child.

    The right child's index is `left + 1`. A leaf points to itself.
    """

    shift: np.ndarray
    right_bins: np.ndarray
    left: np.ndarray

    def follow(
        self, node_idx: np.ndarray, cells: np.ndarray, n_levels: int
    ) -> np.ndarray:
        for _ in range(n_levels):
            node_idx = self.left[node_idx] + (
                (
                    self.right_bins[node_idx]
                    >> ((cells >> self.shift[node_idx]) & (N_BINS - 1))
                )
                & 1
            )
        return node_idx


def _compute_bin_edges(
    quantized_df: DataFrame, names: Sequence[str]
) -> list[np.ndarray]:
    """Return each feature's inclusive upper bin edges in quantization steps, omitting the last bin."""
    values_df = quantized_df.selectExpr(
        f"posexplode(array({', '.join(names)})) AS (slot, step)"
    )
    histogram = np.array(
        sorted(summarize(values_df, ["slot", "step"], "count(*) AS size").collect())
    )
    edges = []
    for slot in range(len(names)):
        _, steps, counts = histogram[histogram[:, 0] == slot].T
        ends = np.arange(len(steps) - 1)
        if len(steps) > N_BINS:
            ends = np.intersect1d(
                ends,
                np.searchsorted(
                    np.cumsum(counts), counts.sum() * np.arange(1, N_BINS) / N_BINS
                ),
            )
        edges.append((steps[ends] + steps[ends + 1] - 1) // 2)
    return edges


def _add_bootstrap_weights(
    n_trees: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one block per sorted batch: its `cells`, plus bootstrap `weights` and label `totals` per tree and cell."""
    for batch in batches:
        cell, label, row_hash = (
            batch[name].to_numpy() for name in ("cell", "label", "draw")
        )
        if not np.isfinite(label).all():
            raise ValueError("a label is not a finite number")
        starts = np.flatnonzero(np.diff(cell, prepend=-1))
        weights = bootstrap_weights(row_hash, n_trees, seed)
        block = {
            "cells": cell[starts],
            "weights": np.add.reduceat(weights, starts, axis=1, dtype=np.int32),
            "totals": np.add.reduceat(
                weights * (np.rint(label / _LABEL_STEP) * _LABEL_STEP), starts, axis=1
            ),
        }
        yield pa.record_batch(
            {name: [values.tobytes()] for name, values in block.items()}
        )


def _build_bootstrap_blocks(
    quantized_df: DataFrame, edges: dict[str, np.ndarray], n_trees: int, seed: int
) -> DataFrame:
    """Aggregate all rows into materialized blocks. A skewed cell is split across tasks and spans several blocks."""
    bin_tables = {
        name: np.searchsorted(feature_edges, np.arange(_N_QUANTIZATION_STEPS + 1))
        for name, feature_edges in edges.items()
    }
    bin_exprs = [
        *(
            f"array({', '.join(map(str, table))})[{name}]"
            for name, table in bin_tables.items()
        ),
        "month",
    ]
    cell_expr = " + ".join(
        f"shiftleft(bigint({expr}), {_BIN_BITS * slot})"
        for slot, expr in enumerate(bin_exprs)
    )
    sorted_df = (
        quantized_df.selectExpr(f"{cell_expr} AS cell", "label", "draw")
        .repartitionByRange(
            get_compute_partition_count(quantized_df.sparkSession), "cell", "draw"
        )
        .sortWithinPartitions("cell")
    )
    blocks = sorted_df.mapInArrow(
        partial(_add_bootstrap_weights, n_trees, seed),
        "cells binary, weights binary, totals binary",
    )
    return materialize(blocks, **SMALL_ROW_GROUP_OPTIONS)


def _build_histograms(
    routes: _RoutingTable,
    depth: int,
    nodes: range,
    n_slots: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's weight and label sums per node, feature and bin, in groups keyed by their `first` node."""
    histograms = np.zeros((2, len(nodes), n_slots, N_BINS))
    for block in (
        block for batch in batches for block in zip(*batch.columns, strict=True)
    ):
        cells, weights, totals = map(
            np.frombuffer, (field.as_buffer() for field in block), _BLOCK_TYPES
        )
        in_bag = np.flatnonzero(weights)
        tree = in_bag // len(cells)
        cells = cells[in_bag % len(cells)]
        node_idx = routes.follow(tree, cells, depth)
        in_range = np.flatnonzero((node_idx >= nodes.start) & (node_idx < nodes.stop))
        offsets = (node_idx[in_range] - nodes.start) * n_slots * N_BINS
        cells = cells[in_range]
        in_bag = in_bag[in_range]
        cell_stats = np.float64(weights[in_bag]), totals[in_bag]
        for slot in range(n_slots):
            flat_idx = (
                offsets + slot * N_BINS + ((cells >> _BIN_BITS * slot) & (N_BINS - 1))
            )
            for histogram, values in zip(histograms, cell_stats, strict=True):
                np.add.at(histogram.reshape(-1), flat_idx, values)
    for group_start in range(0, len(nodes), _NODES_PER_GROUP):
        if (group := histograms[:, group_start : group_start + _NODES_PER_GROUP]).any():
            yield pa.record_batch(
                {"first": [nodes.start + group_start], "sums": [group.tobytes()]}
            )


def _find_best_splits(n_slots: int, partials: pa.Table) -> pa.Table:
    """Return the best split for each node in a group, with the `weight` and `total` of the node and its right child."""
    histograms = sum(
        np.frombuffer(part.as_buffer()) for part in partials["sums"]
    ).reshape(2, -1, n_slots, N_BINS)
    parent = histograms[:, :, :1].sum(axis=3, keepdims=True)
    right = parent - histograms.cumsum(axis=3)
    # The last slot is the month, split one-vs-rest with a single month going right. Month 0 has no flag to split on.
    right[:, :, -1] = histograms[:, :, -1] * (np.arange(N_BINS) > 0)
    (left_weight, left_total), (right_weight, right_total) = parent - right, right
    mean_diff = left_total / np.maximum(left_weight, 1) - right_total / np.maximum(
        right_weight, 1
    )
    gains = (mean_diff * mean_diff * left_weight * right_weight).reshape(
        len(mean_diff), -1
    )
    node, (slot, split_bin) = np.arange(len(gains)), np.divmod(
        gains.argmax(axis=1), N_BINS
    )
    split = {
        "at": partials["first"][0].as_py() + node,
        "helps": gains.max(axis=1) > 0,
        "slot": slot,
        "bin": split_bin,
    }
    split_stats = *parent[:, :, 0, 0], *right[:, node, slot, split_bin]
    return pa.table(
        split
        | dict(
            zip(
                ("weight", "total", "right_weight", "right_total"),
                split_stats,
                strict=True,
            )
        )
    )


def _find_level_splits(
    blocks: DataFrame, routes: _RoutingTable, depth: int, level: range, n_slots: int
) -> dict[str, np.ndarray]:
    """Run `_find_best_splits` for one tree level and return the results in node order."""
    passes = (
        blocks.mapInArrow(
            partial(_build_histograms, routes, depth, nodes, n_slots),
            "first bigint, sums binary",
        )
        .groupBy("first")
        .applyInArrow(
            lambda partials: _find_best_splits(n_slots, partials), _SPLIT_COLUMNS
        )
        .toArrow()
        for nodes in (
            level[start : start + _NODES_PER_PASS]
            for start in range(0, len(level), _NODES_PER_PASS)
        )
    )
    splits = pa.concat_tables(passes).sort_by("at")
    return {name: splits[name].to_numpy() for name in splits.column_names}


def grow_histogram_forest(
    df: DataFrame, features: Sequence[str], n_trees: int, max_depth: int, seed: int
) -> TreeModel:
    """Fit bagged squared-error regression trees on all rows, considering every feature at each split.

    Null feature values are treated as 0. Node `impurity` is not computed.
    """
    spark = df.sparkSession
    names = numeric_features(features)
    n_slots = len(compact_columns(features))
    ship_package(spark)
    quantize_exprs = (
        f"int(ceil(least(greatest(nanvl({name}, 0), 0), 1) * {_N_QUANTIZATION_STEPS})) AS {name}"
        for name in names
    )
    quantized_df = materialize(
        df.selectExpr(*quantize_exprs, "coalesce(month, 0) AS month", "label", "draw")
    )
    edges = dict(zip(names, _compute_bin_edges(quantized_df, names), strict=True))
    blocks = _build_bootstrap_blocks(quantized_df, edges, n_trees, seed).coalesce(
        get_task_slots(spark)
    )

    # Lookup tables by (slot, bin): each split's feature index, threshold and bitmask of bins that go right.
    feature_indices = np.full((n_slots, N_BINS), LEAF)
    thresholds = np.full((n_slots, N_BINS), 0.5)
    for slot, (name, feature_edges) in enumerate(edges.items()):
        feature_indices[slot], thresholds[slot, : len(feature_edges)] = (
            features.index(name),
            feature_edges / _N_QUANTIZATION_STEPS,
        )
    feature_indices[-1, list(MONTH_FLAGS.values())] = list(
        map(features.index, MONTH_FLAGS)
    )
    masks = np.array([*[-2] * len(names), 1])[:, None] << np.arange(N_BINS)

    def build_leaves(
        start: int,
        tree: np.ndarray,
        node: np.ndarray,
        weight: np.ndarray,
        total: np.ndarray,
    ) -> dict:
        defaults = {"feature": LEAF, "threshold": 0.0, "shift": 0, "right_bins": 0}
        columns = {
            "tree": tree,
            "node": node,
            "weight": weight,
            "total": total,
            "left": start + np.arange(len(tree)),
        }
        return columns | {
            name: np.full(len(tree), value) for name, value in defaults.items()
        }

    nodes, level_end = (
        build_leaves(
            0, np.arange(n_trees), np.zeros(n_trees, np.int64), *np.zeros((2, n_trees))
        ),
        0,
    )
    for depth in range(max_depth):
        level = range(level_end, level_end := len(nodes["tree"]))
        if not level:
            break
        splits = _find_level_splits(
            blocks,
            _RoutingTable(*(nodes[name] for name in _RoutingTable._fields)),
            depth,
            level,
            n_slots,
        )
        nodes["weight"][splits["at"]], nodes["total"][splits["at"]] = (
            splits["weight"],
            splits["total"],
        )
        splits = {name: values[splits["helps"]] for name, values in splits.items()}
        node_idx = splits["at"]
        split_idx = (splits["slot"], splits["bin"])
        nodes["feature"][node_idx], nodes["threshold"][node_idx] = (
            feature_indices[split_idx],
            thresholds[split_idx],
        )
        nodes["shift"][node_idx], nodes["right_bins"][node_idx] = (
            _BIN_BITS * splits["slot"],
            masks[split_idx],
        )
        nodes["left"][node_idx] = level_end + 2 * np.arange(len(node_idx))
        child_stats = (
            np.stack(
                [splits[name] - splits[f"right_{name}"], splits[f"right_{name}"]],
                axis=1,
            ).ravel()
            for name in ("weight", "total")
        )
        child_ids = (
            np.repeat(nodes["tree"][node_idx], 2),
            (2 * nodes["node"][node_idx, None] + [1, 2]).ravel(),
        )
        children = build_leaves(level_end, *child_ids, *child_stats)
        nodes = {
            name: np.concatenate([values, children[name]])
            for name, values in nodes.items()
        }

    structure = (
        nodes[name] for name in ("tree", "node", "feature", "threshold", "left")
    )
    right = nodes["left"] + (nodes["feature"] != LEAF)
    means = nodes["total"] / np.maximum(nodes["weight"], 1)
    return TreeModel(
        [Trees(*structure, right, means, nodes["weight"], np.full(len(means), np.nan))]
    )
