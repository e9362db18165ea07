"""Base classes that let a model family be tuned, refitted and persisted like the built-in ones."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sunfleet.functions import sql_literal_list
from sunfleet.models.data import TrainingData
from sunfleet.models.further import resolve_slot_names
from sunfleet.models.isolation import run_with_failure_isolation
from sunfleet.models.model import (
    MODEL_SCHEMA,
    SMALL_ROW_GROUP_OPTIONS,
    AnyModel,
    build_table,
    predict_validated,
    build_feature_matrix,
)
from sunfleet.models.scoring import try_call, build_scorer
from sunfleet.operators.relational import (
    conform_to_schema,
    empty_dataframe,
    summarize,
    union_all,
)
from sunfleet.session import ship_package, get_task_slots, get_compute_partition_count
from sunfleet.workspace import materialize

# A task identifies one model to fit: a plant and a grid candidate, trained on the segments up to `fold_no`.
TASK_KEYS = ("plant_id", "fold_no", "candidate")
_TASK_SCHEMA = "plant_id string, fold_no int, candidate int"
FITTED_SCHEMA = f"{_TASK_SCHEMA}, {MODEL_SCHEMA}, error string"
ERRORS_SCHEMA = f"{_TASK_SCHEMA}, fit_error double, valid_error double, error string"

# Comfortably covers twenty years of hourly rows. Larger plants use distributed training.
MAX_ROWS_IN_TASK = 250_000

# Seeds random sampling per row, making it independent of partitioning, retries and other plants.
HOUR_HASH = "xxhash64(plant_id, ts)"

Params = Mapping[str, float]


def list_plant_folds(data: TrainingData) -> DataFrame:
    return data.plants.table.selectExpr(
        "plant_id", f"explode(sequence(0, {data.split.n_folds - 1})) AS fold_no"
    )


class ModelFamily(ABC):
    """Base class for a model type with a `name` and a hyperparameter `grid` ordered by preference.

    If `score_decimals` is set, candidates whose scores match to that many decimals are treated as tied.
    """

    name: str
    grid: Sequence[Params]
    score_decimals: int | None = None

    @abstractmethod
    def fit(self, data: TrainingData, tasks: DataFrame) -> DataFrame:
        """Fit a model for each task and return the model rows in `FITTED_SCHEMA`.

        Implementations should set `error` for a plant that cannot be fitted. An expression that raises for that plant
        has the same effect, but the fit must then be rerun to identify the plant.
        """

    def fold_errors(self, data: TrainingData) -> DataFrame:
        """Return the training and validation sums of squared errors per candidate and fold, in `ERRORS_SCHEMA`."""
        tasks = list_plant_folds(data).selectExpr(
            "*", f"explode(sequence(0, {len(self.grid) - 1})) AS candidate"
        )
        fitted = materialize(
            conform_to_schema(self.fit(data, tasks), FITTED_SCHEMA),
            **SMALL_ROW_GROUP_OPTIONS,
        )
        scorer = build_scorer(data, fitted.where("error IS NULL"), *TASK_KEYS[1:])
        errors = summarize(
            scorer.segment_errors(data.training_rows),
            TASK_KEYS,
            "sum(if(segment <= fold_no, squared_error, 0)) AS fit_error",
            "sum(if(segment = fold_no + 1, squared_error, 0)) AS valid_error",
            "min(error) AS error",
        )
        return union_all(
            [errors, fitted.where("error IS NOT NULL").selectExpr(*TASK_KEYS, "error")]
        )

    @property
    def params(self) -> str:
        """SQL expression that returns the hyperparameters of a row's `candidate` as a map."""
        maps = (
            ", ".join(f"'{name}', {value}D" for name, value in params.items())
            for params in self.grid
        )
        return f"CAST(get(array({', '.join(f'map({entries})' for entries in maps)}), candidate) AS map<string, double>)"


class Sample(NamedTuple):
    """A plant's time-ordered data: scaled (n_features, n_rows) matrix, labels, segments and plant/timestamp hashes."""

    matrix: np.ndarray
    label: np.ndarray
    segment: np.ndarray
    hour_hash: np.ndarray

    def up_to(self, segment: int) -> "Sample":
        n_rows = np.searchsorted(self.segment, segment, side="right")
        return Sample(*(values[..., :n_rows] for values in self))


class InTaskFamily(ModelFamily):
    """A model family that fits each plant in memory. Spark groups the rows by plant and distributes the groups.

    Plants with more than `max_rows_in_task` training rows use `fit_large` and are never loaded into a single task.
    """

    max_rows_in_task: int = MAX_ROWS_IN_TASK

    @abstractmethod
    def fit_sample(self, sample: Sample, params: Params) -> AnyModel:
        """Fit one candidate."""

    @abstractmethod
    def fit_large(self, data: TrainingData, tasks: DataFrame) -> DataFrame:
        """Run a distributed `fit` for plants too large for one task. Missing output columns are treated as null."""

    def predict_grid(self, sample: Sample, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each candidate's predictions for `matrix`. Override this if candidates can share computation."""
        return (
            predict_validated(self.fit_sample(sample, params), matrix)
            for params in self.grid
        )

    def fit(self, data: TrainingData, tasks: DataFrame) -> DataFrame:
        return fit_families(data, [self], _explode_model_names(tasks, self)).drop(
            "model_name"
        )

    def _fit_task(self, sample: Sample, task: dict, features: Sequence[str]) -> dict:
        return self.fit_sample(
            sample.up_to(task["fold_no"]), self.grid[task["candidate"]]
        ).to_columns(features)

    def _score_fold(self, sample: Sample, task: dict, features: Sequence[str]) -> dict:
        train = sample.up_to(task["fold_no"])
        train_valid = sample.up_to(task["fold_no"] + 1)
        squared_errors = (
            (pred - train_valid.label) ** 2
            for pred in self.predict_grid(train, train_valid.matrix)
        )
        sums = np.array(
            [
                np.add.reduceat(errors, [0, len(train.label)])
                for errors in squared_errors
            ]
        )
        return {
            "candidate": np.arange(len(sums)),
            "fit_error": sums[:, 0],
            "valid_error": sums[:, 1],
        }


def _explode_model_names(df: DataFrame, *families: ModelFamily) -> DataFrame:
    return df.selectExpr(
        "*",
        f"explode(array({sql_literal_list(family.name for family in families)})) AS model_name",
    )


def _partition_plants_by_size(
    data: TrainingData, families: Sequence[ModelFamily]
) -> tuple[list, list]:
    """Split the plants into in-task `(data, families)` groups and distributed `(data, family)` groups."""
    in_task, distributed = [], [
        (data, family) for family in families if not isinstance(family, InTaskFamily)
    ]
    families_by_limit = defaultdict(list)
    for family in families:
        if isinstance(family, InTaskFamily):
            families_by_limit[family.max_rows_in_task].append(family)
    for limit, family_group in families_by_limit.items():
        if data.largest <= limit:
            in_task.append((data, family_group))
            continue
        small_plants, large_plants = (
            data.plants.where(f"n_train {op} {limit}") for op in ("<=", ">")
        )
        if not small_plants.table.isEmpty():
            in_task.append((data.only(small_plants), family_group))
        distributed += [(data.only(large_plants), family) for family in family_group]
    return in_task, [
        (group, family)
        for subset, family in distributed
        for group in subset.in_columns()
    ]


def fit_families(
    data: TrainingData, families: Sequence[ModelFamily], tasks: DataFrame
) -> DataFrame:
    """Fit each task with the family given by its `model_name`. In-task families share one shuffle."""

    def filter_tasks(
        subset: TrainingData, *selected_families: ModelFamily
    ) -> DataFrame:
        family_tasks = tasks.where(
            tasks.model_name.isin([family.name for family in selected_families])
        )
        return (
            family_tasks
            if subset is data
            else subset.plants.attach(family_tasks, ["plant_id"], "left_semi")
        )

    def fit_distributed(family: ModelFamily, subset: TrainingData) -> DataFrame:
        fit = family.fit_large if isinstance(family, InTaskFamily) else family.fit
        return conform_to_schema(
            fit(subset, filter_tasks(subset, family).selectExpr(*TASK_KEYS)),
            FITTED_SCHEMA,
        )

    in_task, distributed = _partition_plants_by_size(data, families)
    schema = f"{FITTED_SCHEMA}, model_name string"
    fitted = [empty_dataframe(tasks.sparkSession, schema)]
    for subset, family_group in in_task:
        runners = {family.name: family._fit_task for family in family_group}
        fitted.append(
            _run_per_plant(subset, filter_tasks(subset, *family_group), runners, schema)
        )
    for subset, family in distributed:
        models = _explode_model_names(
            run_with_failure_isolation(subset, partial(fit_distributed, family)), family
        )
        fitted.append(
            resolve_slot_names(models, data.scalers) if data.own_widths else models
        )
    return union_all(fitted)


def score_families(data: TrainingData, families: Sequence[ModelFamily]) -> DataFrame:
    """Compute each family's fold errors, tagged with `model_name`. In-task families share one shuffle."""
    in_task, distributed = _partition_plants_by_size(data, families)
    schema = f"{ERRORS_SCHEMA}, model_name string"
    errors = [empty_dataframe(data.rows.sparkSession, schema)]
    for subset, family_group in in_task:
        runners = {family.name: family._score_fold for family in family_group}
        errors.append(
            _run_per_plant(
                subset,
                _explode_model_names(list_plant_folds(subset), *family_group),
                runners,
                schema,
            )
        )
    errors += [
        _explode_model_names(
            run_with_failure_isolation(subset, family.fold_errors), family
        )
        for subset, family in distributed
    ]
    return union_all(errors)


def fit_partitioned_ensemble(
    family: InTaskFamily, data: TrainingData, tasks: DataFrame
) -> DataFrame:
    """Fit one model per random, task-sized partition of a plant. Usable as `fit_large` by any `CustomModel` family."""
    part_counts = data.plants.select(
        "plant_id", f"ceil(n_train / {family.max_rows_in_task}) AS n_parts"
    )
    df = part_counts.attach(data.rows, ["plant_id"]).selectExpr(
        "*", "pmod(xxhash64(ts, row_id), n_parts) AS part"
    )
    tasks = part_counts.attach(tasks, ["plant_id"]).selectExpr(
        *TASK_KEYS, "explode(sequence(0, n_parts - 1)) AS part"
    )
    runners = {family.name: family._fit_task}
    keys = ("plant_id", "part")
    return _run_per_plant(
        replace(data, rows=df.drop("n_parts")),
        _explode_model_names(tasks, family),
        runners,
        FITTED_SCHEMA,
        keys,
    )


def _run_per_plant(
    data: TrainingData,
    tasks: DataFrame,
    runners: Mapping[str, Callable],
    schema_ddl: str,
    keys: tuple = ("plant_id",),
) -> DataFrame:
    """Run each plant's tasks on its training rows. Failures are recorded in `error` and do not affect other plants."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def run_plant_tasks(rows: pa.Table, plant_tasks: pa.Table) -> pa.Table:
        if not len(rows) or not len(plant_tasks):
            return schema.empty_table()
        rows = rows.sort_by(
            [("segment", "ascending"), ("ts", "ascending"), ("row_id", "ascending")]
        )
        features = plant_tasks["features"][0].as_py()
        results = []
        matrix = build_feature_matrix(rows, features, plant_tasks["ranges"][0])
        sample = Sample(
            matrix,
            *(rows[name].to_numpy() for name in ("generation", "segment", "hour_hash")),
        )
        # Make the sample read-only because all families and candidates share it.
        for values in sample:
            values.flags.writeable = False

        def run_task(task: dict) -> pa.Table:
            return build_table(
                schema, runners[task["model_name"]](sample, task, features), task
            )

        for task in plant_tasks.drop_columns(["ranges", "features"]).to_pylist():
            result, error = try_call(partial(run_task, task))
            if error:
                return build_table(schema, {}, task | {"error": error})
            results.append(result)
        return pa.concat_tables(results)

    spark = tasks.sparkSession
    ship_package(spark)
    # Fitting takes far longer than shuffling, so many small partitions balance the load best.
    n_partitions = max(get_compute_partition_count(spark), 16 * get_task_slots(spark))
    tasks = data.scalers.select("plant_id", "ranges", data.plant_features).attach(
        tasks, ["plant_id"]
    )
    train_df, tasks = (
        df.repartition(n_partitions, *keys) for df in (data.training_rows, tasks)
    )
    # The hash does not compress, so it is added after the shuffle.
    plant_groups = train_df.selectExpr("*", f"{HOUR_HASH} AS hour_hash").groupBy(*keys)
    return plant_groups.cogroup(tasks.groupBy(*keys)).applyInArrow(
        run_plant_tasks, schema_ddl
    )
