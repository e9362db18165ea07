"""In-memory fitted models used inside Spark tasks, and their serialization to and from table rows.

A model is stored as one or more rows. Each row holds complete trees in `nodes`, a linear model's terms in `linear`,
or the `kind` and `arrays` of a `CustomModel`. Multiple `CustomModel` rows are loaded as an `Committee`.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from sunfleet.columns import COLUMN_PREFIX, MONTH_FLAGS
from sunfleet.sources.tables import NODES_TYPE

# The term with a null feature is the intercept.
LINEAR_TYPE = "array<struct<feature: string, coefficient: double>>"
ARRAYS_TYPE = "array<struct<name: string, values: array<double>>>"
MODEL_SCHEMA = (
    f"nodes {NODES_TYPE}, linear {LINEAR_TYPE}, kind string, arrays {ARRAYS_TYPE}"
)

# Parquet options for model tables. Spark reads thousands of rows per batch regardless of their size, but a batch
# never spans row groups. To bound batch size, keep row groups small and check their size after every row.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(2**22),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

LEAF = -1

_NODES_PER_PART = 2**18


class Trees(NamedTuple):
    """A batch of trees stored as parallel arrays with one entry per node. `left` and `right` index these arrays."""

    tree: np.ndarray
    node: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    weight: np.ndarray
    impurity: np.ndarray

    @property
    def roots(self) -> np.ndarray:
        return np.flatnonzero(self.node == 0)

    def values_at(
        self, matrix: np.ndarray, depths: Sequence[float]
    ) -> Iterator[np.ndarray]:
        """Yield predictions of shape (n_trees, n_rows) with the trees truncated at each of the ascending `depths`.

        `matrix` has shape (n_features, n_rows). Missing values go to the right child.
        """
        roots, n_rows = self.roots, matrix.shape[1]
        reached_nodes = np.repeat(roots, n_rows)
        active = np.arange(len(reached_nodes))
        node_idx = reached_nodes.copy()
        row_idx = np.tile(np.arange(n_rows), len(roots))
        flat_matrix, level = matrix.ravel(), 0
        # A child lookup table speeds up each step, but only pays off with at least as many (tree, row) pairs as nodes.
        children = (
            np.stack([self.right, self.left], axis=1).ravel()
            if len(self.node) <= len(active)
            else None
        )
        for depth in depths:
            while level < depth and len(active):
                if level > len(self.node):
                    raise ValueError("a tree's nodes form a cycle")
                feature = self.feature[node_idx]
                non_leaf = np.flatnonzero(feature != LEAF)
                if len(non_leaf) < len(node_idx):
                    active = active[non_leaf]
                    node_idx = node_idx[non_leaf]
                    row_idx = row_idx[non_leaf]
                    feature = feature[non_leaf]
                is_left = (
                    flat_matrix[feature * n_rows + row_idx] <= self.threshold[node_idx]
                )
                if children is None:
                    node_idx = np.where(
                        is_left, self.left[node_idx], self.right[node_idx]
                    )
                else:
                    node_idx = children[2 * node_idx + is_left]
                reached_nodes[active] = node_idx
                level += 1
            yield self.value[reached_nodes].reshape(len(roots), n_rows)

    @classmethod
    def from_arrow(cls, nodes: pa.StructArray, features: Sequence[str]) -> Trees:
        def get_column(name: str) -> np.ndarray:
            return nodes.field(name).to_numpy(zero_copy_only=False)

        names = nodes.field("feature").dictionary_encode(null_encoding="encode")
        index_by_name = {None: LEAF, **{name: idx for idx, name in enumerate(features)}}
        if unknown := set(names.dictionary.to_pylist()) - index_by_name.keys():
            raise ValueError(
                f"a model splits on a feature that the rows lack: {sorted(unknown)}"
            )
        feature = np.array(
            [index_by_name[name] for name in names.dictionary.to_pylist()]
        )[names.indices.to_numpy()]

        tree = get_column("tree").astype(np.int64)
        node = get_column("node")
        sort_order = np.lexsort((node, tree))
        left, right = (
            sort_order[
                np.searchsorted(
                    ((tree << 32) + node)[sort_order],
                    (tree << 32) + children.astype(np.int64),
                )
            ]
            for children in (
                np.where(feature == LEAF, 0, get_column(side))
                for side in ("left_node", "right_node")
            )
        )
        node_stats = map(get_column, ("node_value", "weight", "impurity"))
        return cls(
            tree, node, feature, get_column("threshold"), left, right, *node_stats
        )

    def to_arrow(self, features: Sequence[str]) -> pa.StructArray:
        is_leaf = self.feature == LEAF
        fields = {
            "tree": pa.array(self.tree, pa.int32()),
            "node": pa.array(self.node, pa.int32()),
            "feature": pa.array(features).take(pa.array(self.feature, mask=is_leaf)),
            "threshold": pa.array(self.threshold, mask=is_leaf),
            "left_node": pa.array(self.node[self.left], pa.int32(), mask=is_leaf),
            "right_node": pa.array(self.node[self.right], pa.int32(), mask=is_leaf),
            "node_value": pa.array(self.value),
            "weight": pa.array(self.weight.astype(np.int64)),
            "impurity": pa.array(self.impurity),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mean_of_trees(values: np.ndarray) -> np.ndarray:
    """Average over trees (axis 0), clipping so that identical predictions yield exactly that value."""
    return np.clip(values.mean(axis=0), values.min(axis=0), values.max(axis=0))


class TreeModel(NamedTuple):
    """A tree ensemble that predicts the mean of the leaf values for each row."""

    parts: list[Trees]

    def leaf_values(self, matrix: np.ndarray, depth: float = np.inf) -> np.ndarray:
        """Return leaf values of shape (n_trees, n_rows), ordered by tree ID."""
        values = np.concatenate(
            [next(part.values_at(matrix, [depth])) for part in self.parts]
        )
        return values[
            np.argsort(np.concatenate([part.tree[part.roots] for part in self.parts]))
        ]

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        return mean_of_trees(self.leaf_values(matrix))

    def to_columns(self, features: Sequence[str]) -> dict[str, pa.Array]:
        offsets = pa.array(
            np.cumsum([0, *(len(part.node) for part in self.parts)]), pa.int32()
        )
        nodes = pa.concat_arrays([part.to_arrow(features) for part in self.parts])
        return {"nodes": pa.ListArray.from_arrays(offsets, nodes)}


class LinearModel(NamedTuple):
    """A linear model that treats missing feature values as 0."""

    intercept: float
    coefficients: np.ndarray

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        return self.intercept + self.coefficients @ np.where(
            np.isnan(matrix), 0.0, matrix
        )

    def to_columns(self, features: Sequence[str]) -> dict[str, pa.Array]:
        terms = zip(
            [None, *features], [self.intercept, *self.coefficients], strict=True
        )
        return {
            "linear": pa.array(
                [
                    [
                        {"feature": name, "coefficient": float(value)}
                        for name, value in terms
                    ]
                ]
            )
        }


CUSTOM_MODEL_REGISTRY: dict[str, type[CustomModel]] = {}


def _serialize_field(name: str, values: np.ndarray) -> dict:
    """Flatten a field to doubles. Unless it is 1-D float64, append its dtype and shape to the name, colon-separated."""
    if values.dtype.kind not in "biuf":
        raise TypeError(f"a model's field {name} must hold numbers, not {values.dtype}")
    metadata = (
        []
        if values.dtype == np.float64 and values.ndim == 1
        else [values.dtype, *values.shape]
    )
    return {
        "name": ":".join(map(str, [name, *metadata])),
        "values": values.astype(np.float64).ravel(),
    }


def _loaded_field(stored: pa.StructScalar) -> tuple[str, np.ndarray]:
    (name, *metadata), values = stored["name"].as_py().split(":"), np.array(
        stored["values"].values
    )
    return name, (
        values.astype(metadata[0]).reshape(list(map(int, metadata[1:])))[()]
        if metadata
        else values
    )


class CustomModel(ABC):
    """Base class for user-defined models: dataclasses of numbers or numeric arrays that implement `predict`.

    Only the class name and the arrays are persisted, never code. Any program that has imported the class can
    evaluate these models and predict with them.
    """

    def __init_subclass__(cls):
        CUSTOM_MODEL_REGISTRY[cls.__name__] = cls

    @abstractmethod
    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Return one prediction per column of a scaled feature matrix of shape (n_features, n_rows)."""

    def to_columns(self, features: Sequence[str]) -> dict[str, pa.Array]:
        arrays = [
            _serialize_field(name, np.asarray(values))
            for name, values in vars(self).items()
        ]
        return {"kind": pa.array([type(self).__name__]), "arrays": pa.array([arrays])}

    @classmethod
    def as_columns(cls, **fields: str) -> list[str]:
        """Build the column expressions for a model fitted in Spark, given a SQL expression for each field."""
        arrays = ", ".join(
            f"named_struct('name', '{name}', 'values', {expr})"
            for name, expr in fields.items()
        )
        return [f"'{cls.__name__}' AS kind", f"array({arrays}) AS arrays"]


class Committee(NamedTuple):
    """An ensemble that averages the predictions of models each fitted on a subset of a plant's rows."""

    members: list[CustomModel]

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        return mean_of_trees(
            np.sort(
                [predict_validated(member, matrix) for member in self.members], axis=0
            )
        )


AnyModel = TreeModel | LinearModel | CustomModel | Committee


def validate_predictions(predictions: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the predictions as a float array. Raise ValueError unless there is exactly one finite value per row."""
    values = np.asarray(predictions, np.float64).reshape(n_rows)
    if not np.isfinite(values).all():
        raise ValueError("a prediction is not a finite number")
    return values


def predict_validated(model: AnyModel, matrix: np.ndarray) -> np.ndarray:
    """Return the model's predictions after checking them with `validate_predictions`."""
    return validate_predictions(model.predict(matrix), matrix.shape[1])


def serialize_custom_classes() -> dict[str, bytes]:
    """Pickle each registered custom class separately, so `load_model` unpickles only those that a task needs."""
    return {
        name: cloudpickle.dumps(model_cls)
        for name, model_cls in CUSTOM_MODEL_REGISTRY.items()
    }


def _iter_node_batches(node_lists: pa.ChunkedArray) -> Iterator[pa.StructArray]:
    """Yield a model's nodes in batches of rows, so a large forest is never copied or sorted all at once."""
    sizes = pc.list_value_length(node_lists).fill_null(0).to_numpy()
    non_empty = np.flatnonzero(sizes)
    starts = non_empty[1:][
        np.diff((np.cumsum(sizes) - sizes)[non_empty] // _NODES_PER_PART) > 0
    ]
    for start, end in pairwise([0, *starts, len(node_lists)]):
        batch = node_lists[start:end]
        yield (
            batch.chunk(0) if batch.num_chunks == 1 else batch.combine_chunks()
        ).flatten()


def load_model(
    rows: pa.Table,
    features: Sequence[str],
    pickled_classes: Mapping[str, bytes] | None = None,
) -> AnyModel:
    """Deserialize a model from its table rows, for use with a matrix of the given `features`."""
    if pickled_classes and (kind := rows["kind"][0].as_py()):
        members = [
            cloudpickle.loads(pickled_classes[kind])(**dict(map(_loaded_field, fields)))
            for fields in rows["arrays"]
        ]
        return Committee(members) if len(members) > 1 else members[0]
    if terms := rows["linear"][0].as_py():
        coefficients = {term["feature"]: term["coefficient"] for term in terms}
        if not coefficients.keys() <= {None, *features}:
            raise ValueError(
                f"a model weighs a feature that is not among {list(features)}"
            )
        return LinearModel(
            coefficients[None],
            np.array([coefficients.get(name, 0.0) for name in features]),
        )
    return TreeModel(
        [
            Trees.from_arrow(nodes, features)
            for nodes in _iter_node_batches(rows["nodes"])
        ]
    )


def _plant_feature_matrix(rows: pa.Table, names: Sequence[str]) -> np.ndarray:
    """Build one plant's (n_names, n_rows) matrix from `own_values` (exactly `names`, in order) or else `further`."""
    if "own_values" in rows.column_names:
        return (
            pc.list_flatten(rows["own_values"])
            .to_numpy()
            .reshape(len(rows), len(names))
            .T
        )
    maps = rows["further"].combine_chunks()
    entries = pa.ListArray.from_arrays(maps.offsets, maps.values)
    (keys, values), matrix = entries.flatten().flatten(), np.full(
        (len(names) + 1, len(rows)), np.nan
    )
    feature_idx = pc.index_in(keys, pa.array(names, keys.type)).fill_null(len(names))
    matrix[feature_idx.to_numpy(), pc.list_parent_indices(entries).to_numpy()] = (
        values.to_numpy(zero_copy_only=False)
    )
    return matrix[:-1]


def build_feature_matrix(
    rows: pa.Table, features: Sequence[str], ranges: pa.ListScalar | None
) -> np.ndarray:
    """Expand compact features into an (n_features, n_rows) matrix, min-max scaled if scaler `ranges` are given.

    Missing values become NaN, as do features that are absent from the scaler.
    """
    extra_names = [
        name.removeprefix(COLUMN_PREFIX)
        for name in features
        if name.startswith(COLUMN_PREFIX)
    ]
    month = rows["month"].to_numpy()
    extra_columns = iter(
        _plant_feature_matrix(rows, extra_names) if extra_names else ()
    )

    def get_column(name: str) -> np.ndarray:
        if name.startswith(COLUMN_PREFIX):
            return next(extra_columns)
        return (
            month == MONTH_FLAGS[name] if name in MONTH_FLAGS else rows[name].to_numpy()
        )

    matrix = np.array([get_column(name) for name in features], dtype=np.float64)
    if ranges is None:
        return matrix
    names, *min_max = (
        ranges.values.field(name).to_numpy(zero_copy_only=False)
        for name in ("feature", "lo", "hi")
    )
    bounds = dict(zip(names, zip(*min_max, strict=True), strict=True))
    lo, hi = np.array(
        [bounds.get(name, (None, None)) for name in features], dtype=np.float64
    ).T[:, :, None]
    return (matrix - lo) / np.where(hi == lo, 1, hi - lo)


def build_table(schema: pa.Schema, columns: dict, constants: dict) -> pa.Table:
    """Build a table from equal-length `columns` (one row if none), filling other fields from `constants` or null."""
    n_rows = len(next(iter(columns.values()), [None]))
    constant_columns = {
        field.name: pa.repeat(pa.scalar(constants.get(field.name), field.type), n_rows)
        for field in schema
        if field.name not in columns
    }
    return pa.table(columns | constant_columns, schema)
