"""Level-wise regression tree training with Spark aggregations, for series of any size.

Each level takes one pass to aggregate the label by node and feature value, then a window over those aggregates to
select each node's split. The split rules match `sunfleet.models.cart`, so both produce the same trees. Only the top
levels need distributed training: once a node's rows fit in a single task, its whole subtree is grown locally.

Input rows contain the key columns that identify their tree, a `weight`, a `label`, and features in compact form
scaled to [0, 1].
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sunfleet.columns import MONTH_FLAGS
from sunfleet.functions import sql_literal_list
from sunfleet.models.cart import (
    MIN_SPLIT_GAP,
    NOISE_TOLERANCE,
    TIE_TOLERANCE,
    RankEncodedFeatures,
    grow_trees,
)
from sunfleet.models.model import build_table, build_feature_matrix
from sunfleet.operators.features import compact_columns, numeric_features
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import summarize, union_all, with_columns
from sunfleet.session import ship_package, get_task_slots, get_compute_partition_count
from sunfleet.workspace import materialize

# Label statistics, as name -> (aggregate function, per-row expression).
_MOMENTS = {
    "n": ("sum", "weight"),
    "total": ("sum", "weight * label"),
    "squares": ("sum", "weight * label * label"),
    "lowest": ("min", "label"),
    "highest": ("max", "label"),
}
_MOMENT_AGGREGATES = [
    f"{agg_func}({expr}) AS {name}" for name, (agg_func, expr) in _MOMENTS.items()
]
_CHECKPOINT_INTERVAL = 5

# If a feature could have more cells than this, the split search is partitioned into ranges of at most this size.
_MAX_CELLS_IN_TASK = 200_000
_N_RANGES = round(1 / MIN_SPLIT_GAP / _MAX_CELLS_IN_TASK)


def _window_frame_sql(end: str) -> str:
    return f"ROWS BETWEEN UNBOUNDED PRECEDING AND {end}"


def _node_stats_sql(moments: str) -> str:
    """Return SQL that computes a node's value, weight and impurity from a struct of its moments."""
    mean = f"least(greatest({moments}.total / {moments}.n, {moments}.lowest), {moments}.highest)"
    variance = f"greatest({moments}.squares / {moments}.n - pow({mean}, 2), 0D)"
    impurity = f"if({moments}.lowest = {moments}.highest, 0D, {variance})"
    return (
        f"struct({mean} AS node_value, {moments}.n AS weight, {impurity} AS impurity)"
    )


def _feature_month_sql(features: Sequence[str]) -> str:
    """Return SQL that maps `feature_no` to its month, or to -1 if the feature is not a month flag."""
    return f"array({', '.join(str(MONTH_FLAGS.get(name, -1)) for name in features)})[feature_no]"


def _aggregate_value_cells(
    rows: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Aggregate label moments by key, `feature_no` and cell (a bucket of feature values from `lo` to `hi`).

    Cells are `MIN_SPLIT_GAP` wide, so no threshold can fall inside one, and each feature has at most ten million
    cells regardless of row count. The month column is aggregated once and then expanded into its one-hot flags.
    """
    feature_cols = compact_columns(features)
    numeric_indices = [f"array({features.index(name)})" for name in feature_cols[:-1]]
    flag_indices = f"array({', '.join(str(idx) for idx, name in enumerate(features) if name in MONTH_FLAGS)})"
    cells = summarize(
        rows.selectExpr(
            *keys,
            "weight",
            "label",
            f"posexplode(array({', '.join(feature_cols)})) AS (slot, value)",
        ),
        [*keys, "slot", f"floor(value / {MIN_SPLIT_GAP}) AS cell"],
        "min(value) AS lo",
        "max(value) AS hi",
        *_MOMENT_AGGREGATES,
    )
    return cells.selectExpr(
        "*",
        f"explode(array({', '.join([*numeric_indices, flag_indices])})[slot]) AS feature_no",
    ).selectExpr(
        "* EXCEPT (slot, lo, hi)",
        *(
            f"if(slot < {len(numeric_indices)}, {bound}, double(lo = {_feature_month_sql(features)})) AS {bound}"
            for bound in ("lo", "hi")
        ),
    )


def _range_partition_cells(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partition each feature's cells into value ranges that tasks can search independently.

    Each range gets up to two extra cells that hold the combined moments of all lower and all higher ranges.
    """
    feature_keys = [*keys, "feature_no"]
    ranged_cells = materialize(
        cells.selectExpr(
            "*", f"coalesce(floor(lo * {_N_RANGES}), {_N_RANGES + 1}) AS range_no"
        )
    )
    agg_exprs = {
        "lo": "min(lo)",
        **{name: f"{agg_func}({name})" for name, (agg_func, _) in _MOMENTS.items()},
    }
    totals = summarize(
        ranged_cells,
        [*feature_keys, "range_no"],
        *(f"{expr} AS {name}" for name, expr in agg_exprs.items()),
    )

    def aggregate_preceding(direction: str) -> DataFrame:
        window = f"OVER (PARTITION BY {', '.join(feature_keys)} ORDER BY range_no {direction} {_window_frame_sql('1 PRECEDING')})"
        moments = (f"{expr} {window} AS {name}" for name, expr in agg_exprs.items())
        return totals.selectExpr(*feature_keys, "range_no", *moments).where(
            "n IS NOT NULL"
        )

    return union_all(
        [ranged_cells, aggregate_preceding("ASC"), aggregate_preceding("DESC")]
    ).repartition(*keys, "range_no")


def _build_split_candidates(
    cells: DataFrame, keys: Sequence[str], binned: bool
) -> DataFrame:
    """Return a candidate split per gap between adjacent cells, with its `gain` and the stats `below` and `above` it."""
    partition_clause = f"PARTITION BY {', '.join(keys)}, feature_no"
    asc_spec = f"{partition_clause} ORDER BY lo NULLS LAST, cell"
    desc_spec = f"{partition_clause} ORDER BY lo DESC NULLS FIRST, cell DESC"

    def cumulative_moments_sql(window_spec: str, end: str) -> str:
        window = f"OVER ({window_spec} {_window_frame_sql(end)})"
        moments = (
            f"{agg_func}({name}) {window} AS {name}"
            for name, (agg_func, _) in _MOMENTS.items()
        )
        return f"struct({', '.join(moments)})"

    return (
        cells.selectExpr(
            *keys,
            "feature_no",
            "hi",
            f"lead(lo) OVER ({asc_spec}) AS next_lo",
            f"{cumulative_moments_sql(asc_spec, 'CURRENT ROW')} AS low_side",
            f"{cumulative_moments_sql(desc_spec, '1 PRECEDING')} AS high_side",
        )
        .where(f"next_lo - hi > {MIN_SPLIT_GAP}")
        .where(
            "least(low_side.lowest, high_side.lowest) < greatest(low_side.highest, high_side.highest)"
        )
        .selectExpr(
            *keys,
            "feature_no",
            f"{'hi' if binned else '(hi + next_lo) / 2'} AS threshold",
            f"{_node_stats_sql('low_side')} AS below",
            f"{_node_stats_sql('high_side')} AS above",
            "pow(below.node_value - above.node_value, 2) / (1 / below.weight + 1 / above.weight) AS gain",
        )
    )


def _filter_best_gain(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    noise_margin = f"{NOISE_TOLERANCE} * (below.weight * below.impurity + above.weight * above.impurity)"
    return (
        candidates.selectExpr(
            "*", f"max(gain) OVER (PARTITION BY {', '.join(keys)}) AS best_gain"
        )
        .where(f"gain >= best_gain * (1 - {TIE_TOLERANCE}) - {noise_margin}")
        .drop("best_gain")
    )


def best_splits(
    rows: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    most_rows: int,
    binned: bool = False,
) -> DataFrame:
    """Return the best split per key: its `feature`, `threshold`, `gain`, and the node stats `below` and `above` it.

    `most_rows` is an upper bound on the row count per key. Keys with a constant label or no candidate split are
    omitted. If the features are `binned`, the threshold is a bin's upper edge rather than the midpoint of two values.
    """
    cells = _aggregate_value_cells(rows, keys, features)
    if binned or most_rows <= _MAX_CELLS_IN_TASK:
        candidates = _build_split_candidates(cells.repartition(*keys), keys, binned)
    else:
        range_keys = [*keys, "range_no"]
        candidates = _filter_best_gain(
            _build_split_candidates(
                _range_partition_cells(cells, keys), range_keys, binned
            ),
            range_keys,
        )
    best_per_key = summarize(
        _filter_best_gain(candidates, keys),
        keys,
        "min(struct(feature_no, threshold, gain, below, above)) AS best",
    )
    return best_per_key.selectExpr(
        *keys,
        "best.*",
        f"array({sql_literal_list(features)})[best.feature_no] AS feature",
    )


def _grow_subtrees(
    rows: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    max_depth: int,
    binned: bool,
) -> DataFrame:
    """Grow the subtree for each key and `node` in a single task, and return its nodes, including the root."""
    node_ddl = "node int, feature string, threshold double, node_value double, weight bigint, impurity double"
    schema = StructType.fromDDL(
        f"{rows.select(*keys).schema.toNullable().toDDL()}, {node_ddl}"
    )
    arrow_schema, features = to_arrow_schema(schema), list(features)

    def grow_subtree(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        *tree_key, root_id = (value.as_py() for value in key)
        encoded = RankEncodedFeatures(
            build_feature_matrix(group, features, None), binned
        )
        remaining_depth = max_depth + 1 - (root_id + 1).bit_length()
        subtree = grow_trees(
            encoded,
            group["label"].to_numpy(),
            group["weight"].to_numpy()[None],
            remaining_depth,
        )
        nodes = subtree.to_arrow(features)
        depth = np.frexp(subtree.node + 1)[1] - 1
        columns = {name: nodes.field(name) for name in schema.names[len(keys) :]}
        columns["node"] = (root_id << depth) + subtree.node
        return build_table(
            arrow_schema, columns, dict(zip(keys, tree_key, strict=True))
        )

    spark = rows.sparkSession
    ship_package(spark)
    repartitioned = rows.repartition(
        max(get_compute_partition_count(spark), 4 * get_task_slots(spark)),
        *keys,
        "node",
    )
    return repartitioned.groupBy(*keys, "node").applyInArrow(grow_subtree, schema)


def grow_nodes(
    rows: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    most_rows: int,
    max_depth: int,
    binned: bool = False,
    max_local_rows: int = 0,
) -> DataFrame:
    """Grow one tree per key and return one row per node. See `best_splits` for the shared arguments.

    Once a node's weight is at most `max_local_rows`, its subtree is grown in a single task instead of by aggregation.
    """
    node_key = [*keys, "node"]
    roots = summarize(rows, keys, *_MOMENT_AGGREGATES).selectExpr(
        *keys, f"struct({', '.join(_MOMENTS)}) AS moments"
    )
    roots = Lookup.of(
        roots.selectExpr(*keys, "0 AS node", f"{_node_stats_sql('moments')} AS figures")
    )

    input_cols = [*keys, "weight", "label", *compact_columns(features)]
    when_clauses = " ".join(
        f"WHEN {features.index(name)} THEN {name}"
        for name in numeric_features(features)
    )
    goes_left = f"CASE feature_no {when_clauses} ELSE double(month = {_feature_month_sql(features)}) END <= threshold"
    child_exprs = (
        f"2 * node + if({goes_left}, 1, 2) AS node",
        f"if({goes_left}, left_size, right_size) AS size",
    )
    assigned_rows = roots.select(*node_key, "figures.weight AS size").attach(
        rows.selectExpr(*input_cols), keys
    )
    levels, subtree_inputs = [], []
    while True:
        subtree_inputs.append(assigned_rows.where(f"size <= {max_local_rows}"))
        assigned_rows = assigned_rows.where(f"size > {max_local_rows}")
        level_splits = Lookup.of(
            best_splits(assigned_rows, node_key, features, most_rows, binned)
        )
        levels.append(level_splits.table)
        if len(levels) == max_depth or not level_splits.n_rows:
            break
        size_exprs = ("below.weight AS left_size", "above.weight AS right_size")
        split_rules = level_splits.select(
            *node_key, "feature_no", "threshold", *size_exprs
        )
        assigned_rows = split_rules.attach(assigned_rows, node_key).selectExpr(
            *input_cols, *child_exprs
        )
        if (
            max_local_rows
            or not level_splits.is_small
            or len(levels) % _CHECKPOINT_INTERVAL == 0
        ):
            assigned_rows = materialize(assigned_rows)

    splits = union_all(levels)
    children = splits.selectExpr(
        *keys, "stack(2, 2 * node + 1, below, 2 * node + 2, above) AS (node, figures)"
    )
    aggregated_nodes = (
        roots.table.unionByName(children)
        .where(
            f"figures.weight > {max_local_rows} OR {node_depth_sql('node')} = {max_depth}"
        )
        .join(splits.selectExpr(*node_key, "feature", "threshold"), node_key, "left")
        .selectExpr(*node_key, "feature", "threshold", "figures.*")
    )
    if not max_local_rows:
        return aggregated_nodes
    return aggregated_nodes.unionByName(
        _grow_subtrees(union_all(subtree_inputs), keys, features, max_depth, binned)
    )


def node_depth_sql(node: str) -> str:
    """Return SQL for a node's depth, where the children of node n are numbered 2n + 1 and 2n + 2."""
    return f"(length(bin({node} + 1)) - 1)"


def pack_trees(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert `grow_nodes` output to the storage format: one row per key and `tree`, with `nodes` bounded by depth."""
    node_struct = """struct(tree, node, feature, if(feature IS NULL, NULL, threshold) AS threshold,
        if(feature IS NULL, NULL, 2 * node + 1) AS left_node, if(feature IS NULL, NULL, 2 * node + 2) AS right_node,
        node_value, weight, impurity)"""
    return summarize(
        nodes, [*keys, "tree"], f"sort_array(collect_list({node_struct})) AS nodes"
    ).drop("tree")


def bin_features(
    rows: DataFrame, features: Sequence[str], bin_bits: int = 8
) -> DataFrame:
    """Round each feature up to its bin's upper edge, using ``2 ** bin_bits`` approximate quantile bins per plant."""
    n_bins = 2**bin_bits
    quantiles = ", ".join(f"{step / n_bins}D" for step in range(1, n_bins))
    edges = summarize(
        rows,
        ["plant_id"],
        *(
            f"percentile_approx({f}, array({quantiles}), {4 * n_bins}) || array(max({f})) AS {f}_edges"
            for f in features
        ),
    )
    with_bins = with_columns(
        Lookup.of(edges).attach(rows, ["plant_id"]),
        {f"{name}_bin": "0" for name in features},
    )
    for stride in (n_bins >> step for step in range(1, bin_bits + 1)):
        bisect_sql = "{0}_bin + if({0}_edges[{0}_bin + {1} - 1] < {0}, {1}, 0)"
        with_bins = with_columns(
            with_bins,
            {f"{name}_bin": bisect_sql.format(name, stride) for name in features},
        )
    upper_edge_exprs = {
        name: f"if({name} IS NULL, NULL, {name}_edges[{name}_bin])" for name in features
    }
    return with_columns(with_bins, upper_edge_exprs).selectExpr(*rows.columns)
