"""Batch scoring of input rows against a table of models.

Rows and models are co-partitioned and sorted so that each key's models directly precede its rows. A task then streams
through its partition with one key's models in memory, so nothing is broadcast and no group is collected. Hot keys are
salted into chunks, and their models are replicated to each chunk. Scalers are joined to the models, so the rows stay
narrow and are shuffled only once. A model that fails to load or predict reports an `error` without affecting others.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sunfleet.columns import FEATURES
from sunfleet.models.data import TrainingData
from sunfleet.models.model import (
    MODEL_SCHEMA,
    AnyModel,
    build_table,
    predict_validated,
    build_feature_matrix,
    load_model,
    mean_of_trees,
    serialize_custom_classes,
)
from sunfleet.operators.features import compact_columns
from sunfleet.operators.lookup import Lookup, salt_hot_keys
from sunfleet.operators.relational import conform_to_schema, union_all, with_columns
from sunfleet.session import ship_package, get_compute_partition_count
from sunfleet.sources.tables import NODES_TYPE, RANGES_TYPE

ROWS_PER_CHUNK = 20_000

# The node fields needed for prediction. `weight` and `impurity` come last, and `arrays_zip` pads them with nulls.
_TRAVERSAL_FIELDS = (
    "tree",
    "node",
    "feature",
    "threshold",
    "left_node",
    "right_node",
    "node_value",
)
_TRAVERSAL_NODES_SQL = f"arrays_zip({', '.join(f'nodes.{name}' for name in _TRAVERSAL_FIELDS)}, array(), array())"

# Maps a model, a feature matrix and its source rows to a dict of equal-length output columns.
ModelFunction = Callable[[AnyModel, np.ndarray, pa.Table], dict]


def _runs(batch: pa.Table, keys: Sequence[str]) -> Iterator[tuple[dict, pa.Table]]:
    """Split a sorted batch into (key, rows) pairs, one per run of equal keys."""
    key_changed = np.any(
        [pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy() for name in keys],
        axis=0,
    )
    bounds = [0, *np.flatnonzero(key_changed) + 1, len(batch)]
    runs = (batch.slice(start, end - start) for start, end in pairwise(bounds))
    return zip(batch.select(keys).take(bounds[:-1]).to_pylist(), runs, strict=True)


def try_call[T](func: Callable[[], T]) -> tuple[T | None, str | None]:
    """Call `func` and return (result, error). Catches broadly, as corrupt nodes or user code can raise anything."""
    try:
        return func(), None
    except (Exception, SystemExit) as error:
        return None, repr(error)


class _LoadedModel(NamedTuple):
    key: dict
    model: AnyModel | None
    error: str | None
    features: list[str]
    ranges: pa.ListScalar | None

    def output(
        self,
        func: ModelFunction,
        matrix: np.ndarray,
        rows: pa.Table,
        passthrough: dict,
        schema: pa.Schema,
    ):
        def build_output() -> pa.Table:
            return build_table(
                schema, passthrough | func(self.model, matrix, rows), self.key
            )

        table, error = (None, self.error) if self.error else try_call(build_output)
        return (
            build_table(schema, passthrough, self.key | {"error": error})
            if error
            else table
        )


class _ChunkModels:
    """The models for the chunk being scored, loaded lazily when its first input rows arrive."""

    def __init__(
        self,
        key: dict,
        model_keys: Sequence[str],
        features: list[str],
        pickled_classes: dict[str, bytes],
    ):
        self.key = key
        self.model_keys = model_keys
        self.features = features
        self.kinds = pickled_classes
        self.model_rows: list[pa.Table] = []

    def _load(self, key: dict, rows: pa.Table) -> _LoadedModel:
        features = rows["features"][0].as_py() or self.features
        ranges = rows["ranges"][0]
        model, error = try_call(lambda: load_model(rows, features, self.kinds))
        return _LoadedModel(
            key, model, error, features, ranges if ranges.is_valid else None
        )

    @cached_property
    def models(self) -> list[_LoadedModel]:
        rows = pa.concat_tables(self.model_rows)
        rows_by_model = defaultdict(list)
        for idx, key in enumerate(rows.select(self.model_keys).to_pylist()):
            rows_by_model[tuple(key.items())].append(rows.slice(idx, 1))
        return [
            self._load(dict(key), pa.concat_tables(slices))
            for key, slices in rows_by_model.items()
        ]

    def score(
        self,
        rows: pa.Table,
        func: ModelFunction,
        passthrough: Sequence[str],
        schema: pa.Schema,
    ) -> Iterator:
        matrix_spec = None
        for loaded in self.models if self.model_rows else ():
            if (loaded.features, loaded.ranges) != matrix_spec:
                matrix_spec = loaded.features, loaded.ranges
                matrix = build_feature_matrix(rows, *matrix_spec)
                matrix.flags.writeable = False
            yield loaded.output(
                func, matrix, rows, {name: rows[name] for name in passthrough}, schema
            )


@dataclass(frozen=True)
class Scorer:
    """Scores each row with the `models` that match it on the join keys in `on`.

    Rows hold features in compact form. These are scaled with the model's own `ranges`, falling back to the plant's
    scaler unless `scalers` is None. The `by` columns distinguish models that share a join key. `sizes` optionally
    provides `n_rows` per key, or an upper bound, to avoid counting the rows.
    """

    models: DataFrame
    scalers: Lookup | None
    on: Sequence[str] = ("plant_id",)
    by: Sequence[str] = ()
    sizes: Lookup | None = None
    features: Sequence[str] = FEATURES
    rows_per_chunk: int = ROWS_PER_CHUNK

    def _for_predictions(self) -> "Scorer":
        """Return a scorer with the training-only node statistics nulled out, to avoid shuffling them."""
        if "nodes" not in self.models.columns:
            return self
        typed = with_columns(self.models, {"nodes": f"CAST(nodes AS {NODES_TYPE})"})
        return replace(
            self,
            models=with_columns(
                typed, {"nodes": f"CAST({_TRAVERSAL_NODES_SQL} AS {NODES_TYPE})"}
            ),
        )

    def predict(
        self, rows: DataFrame, *passthrough: str, checked: bool = False
    ) -> DataFrame:
        """Return `predicted` (null if the model fails) and the `on`, `by` and `passthrough` columns per row and model.

        If `checked`, non-finite predictions also count as failures, and an `error` column describes each failure.
        """

        def predict_batch(model, matrix, batch):
            values = (
                predict_validated(model, matrix)
                if checked
                else np.reshape(model.predict(matrix), len(batch))
            )
            return {"predicted": pa.array(values, from_pandas=True)}

        scored = self._for_predictions().row_by_row(
            rows, passthrough, predict_batch, "predicted double"
        )
        return scored if checked else scored.drop("error")

    def spread(self, rows: DataFrame, *passthrough: str) -> DataFrame:
        """Like `predict`, but for tree models: also return `n_trees` and the `lowest` and `highest` leaf values."""

        def predict_with_range(model, matrix, batch):
            leaves = model.leaf_values(matrix)
            stats = {
                "predicted": mean_of_trees(leaves),
                "lowest": leaves.min(axis=0),
                "highest": leaves.max(axis=0),
            }
            return {"n_trees": np.full(len(batch), len(leaves))} | stats

        output_ddl = "n_trees int, predicted double, lowest double, highest double"
        return self.row_by_row(rows, passthrough, predict_with_range, output_ddl).drop(
            "error"
        )

    def segment_errors(self, rows: DataFrame) -> DataFrame:
        """Return partial sums of `squared_error` against `generation` by model and `segment`, or a model's `error`."""

        def sum_squared_errors(model, matrix, batch):
            residuals = (
                predict_validated(model, matrix) - batch["generation"].to_numpy()
            )
            sums = np.bincount(batch["segment"].to_numpy(), residuals**2)
            return {"segment": np.arange(len(sums)), "squared_error": sums}

        return self.apply(
            rows,
            ["row_id", "segment", "generation"],
            sum_squared_errors,
            "segment int, squared_error double",
        )

    def row_by_row(
        self,
        rows: DataFrame,
        passthrough: Sequence[str],
        func: ModelFunction,
        output_ddl: str,
    ) -> DataFrame:
        """Apply a function that returns one result per row, preserving the `passthrough` columns even on `error`."""
        return self.apply(
            rows, passthrough, func, _fields(rows, passthrough, output_ddl), passthrough
        )

    def apply(
        self,
        rows: DataFrame,
        input_cols: Sequence[str],
        func: ModelFunction,
        output_ddl: str,
        passthrough: Sequence[str] = (),
    ) -> DataFrame:
        """Call `func` for each model and batch of matching rows. Each batch contains the features and `input_cols`.

        If the model fails to load or `func` raises, the output columns are null and `error` holds the reason.
        """
        model_keys = [*self.on, *self.by]
        partition_keys = [*self.on, "chunk"]
        features = list(self.features)
        schema = StructType.fromDDL(
            _fields(self.models, model_keys, f"{output_ddl}, error string")
        )
        arrow_schema = to_arrow_schema(schema)
        pickled_classes = serialize_custom_classes()

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunk = None
            for batch in batches:
                scored = []
                for key, run in _runs(pa.table(batch), [*partition_keys, "is_row"]):
                    is_row = key.pop("is_row")
                    if chunk is None or chunk.key != key:
                        chunk = _ChunkModels(key, model_keys, features, pickled_classes)
                    if is_row:
                        scored += chunk.score(run, func, passthrough, arrow_schema)
                    else:
                        chunk.model_rows.append(run)
                if scored:
                    yield from pa.concat_tables(scored).combine_chunks().to_batches()

        ship_package(rows.sparkSession)
        model_ddl = f"{MODEL_SCHEMA}, features array<string>, ranges {RANGES_TYPE}"
        model_rows = conform_to_schema(
            self.models, _fields(self.models, model_keys, model_ddl)
        ).selectExpr("*", "false AS is_row")
        if self.scalers:
            model_rows = self.scalers.select("plant_id", "ranges AS shared").attach(
                model_rows, ["plant_id"]
            )
            model_rows = with_columns(
                model_rows, {"ranges": "coalesce(ranges, shared)"}
            ).drop("shared")
        input_cols = [
            *input_cols,
            *(name for name in ("further", "own_values") if name in rows.columns),
        ]
        # Arrow takes quadratic time to write consecutive null lists, so give input rows empty arrays after the shuffle.
        fill_exprs = {
            name: f"if(is_row, array(), {name})"
            for name, dtype in model_rows.dtypes
            if dtype.startswith("array")
        }
        rows = rows.selectExpr(
            *dict.fromkeys([*self.on, *input_cols, *compact_columns(features)]),
            "true AS is_row",
        )
        copartitioned = (
            union_all(
                salt_hot_keys(
                    rows,
                    model_rows,
                    self.on,
                    self.rows_per_chunk,
                    self.sizes,
                    "size(nodes.node)",
                )
            )
            .repartition(
                get_compute_partition_count(rows.sparkSession), *partition_keys
            )
            .sortWithinPartitions(*partition_keys, "is_row")
        )
        return with_columns(copartitioned, fill_exprs).mapInArrow(
            score_partition, schema
        )


def build_scorer(data: TrainingData, models: DataFrame, *by: str) -> Scorer:
    """Build a scorer for rows from the dataset that the models were fitted on."""
    if data.own_widths and "features" not in models.columns:
        models = data.scalers.select("plant_id", data.plant_features).attach(
            models, ["plant_id"]
        )
    return Scorer(
        models, data.scalers, by=by, sizes=data.plants, features=data.features
    )


def _fields(df: DataFrame, names: Sequence[str], extra_ddl: str) -> str:
    return ", ".join(
        [
            *(f"{name} {df.schema[name].dataType.simpleString()}" for name in names),
            extra_ddl,
        ]
    )
