"""Tests for custom model families and per-plant failure isolation, using injected faults."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import ArithmeticException

from sunfleet.columns import FEATURES
from sunfleet.models.data import TrainingData
from sunfleet.models.estimators import Estimator, EstimatorFamily
from sunfleet.models.family import TASK_KEYS, ModelFamily
from sunfleet.models.forests import DecisionTree
from sunfleet.models.model import CustomModel, load_model, serialize_custom_classes
from sunfleet.models.search import ModelSearch
from sunfleet.models.similar_hours import SimilarHours, similar_hours
from sunfleet.models.store import ModelStore
from sunfleet.operators.splits import TimeSplit
from sunfleet.plans.training import TrainingOptions, train
from sunfleet.queries import training
from tests.builders import make_df, numbered, make_plant_hours, write_table
from tests.support import get_latest_run_dir, read_report, collect_sorted

FOLDS = TimeSplit(n_folds=2)
# Each plant's constant generation value is an index into this list and selects the fault to inject.
FAULTS = [
    "sound",
    "fit",
    "predict",
    "refit",
    "test",
    "not_finite",
    "wrong_shape",
    "changes_rows",
]


@dataclass
class FaultyModel(Estimator):
    level: np.ndarray

    @classmethod
    def fit(cls, matrix, label):
        fault = FAULTS[int(label[0])]
        if fault == "fit" or (fault == "refit" and len(label) == 120):
            raise ArithmeticError("no fit")
        if fault == "changes_rows":
            matrix[0] = 0
        return cls(label[:1])

    def predict(self, matrix):
        fault = FAULTS[int(self.level[0])]
        n_rows = matrix.shape[1]
        if fault == "predict" or (fault == "test" and n_rows == 30):
            raise LookupError("no prediction")
        return np.full(
            n_rows + (fault == "wrong_shape"),
            np.inf if fault == "not_finite" else self.level[0],
        )


class FaultySparkModel(ModelFamily):
    name, grid = "fragile", [{}]

    def fit(self, data, tasks):
        train_df = data.training_rows.where(
            f"1 / (generation - {FAULTS.index('fit')}) != 0"
        )
        levels_df = (
            train_df.select("plant_id", "generation").distinct().join(tasks, "plant_id")
        )
        return levels_df.selectExpr(
            *TASK_KEYS, *FaultyModel.as_columns(level="array(generation)")
        )


def make_faulty_plant_hours(spark, faults: dict[str, str]):
    fault_codes = {
        plant_id: float(FAULTS.index(fault)) for plant_id, fault in faults.items()
    }
    rows = [
        row | {"generation": code}
        for plant_id, code in fault_codes.items()
        for row in make_plant_hours(plant_id, 150)
    ]
    return make_df(spark, "plant_hours", numbered(rows))


def options(family: ModelFamily) -> TrainingOptions:
    return TrainingOptions([family, DecisionTree([2])], FOLDS, min_rows=100)


def test_model_errors_skip_only_affected_plants_and_reports_exclude_previous_runs(
    spark, tmp_path
):
    store = ModelStore(spark, f"{tmp_path}/models")
    faulty_options = options(EstimatorFamily("fragile", FaultyModel, {}))
    results_df = train(
        make_faulty_plant_hours(spark, {fault: fault for fault in FAULTS}),
        store,
        str(tmp_path),
        faulty_options,
    )
    assert collect_sorted(results_df, "plant_id", "rmse") == [("sound", 0)] * 2
    assert collect_sorted(store.catalog(), "plant_id") == [("sound",)] * 3
    skipped = read_report(tmp_path, "training", "skipped_plants")
    assert (set(skipped.reason), set(skipped.model_name)) == (
        {"failed_fit"},
        {"fragile"},
    )
    assert {
        row.plant_id: (row.step, row.error.split("(")[0])
        for row in skipped.itertuples()
    } == {
        "fit": ("validation", "ArithmeticError"),
        "predict": ("validation", "LookupError"),
        "refit": ("fit", "ArithmeticError"),
        "test": ("test", "LookupError"),
        **dict.fromkeys(FAULTS[-3:], ("validation", "ValueError")),
    }

    assert train(
        make_faulty_plant_hours(spark, {"sound": "test"}),
        store,
        str(tmp_path),
        faulty_options,
    ).isEmpty()
    assert not (get_latest_run_dir(tmp_path, "training") / "training_results").exists()
    assert list(read_report(tmp_path, "training", "skipped_plants").plant_id) == [
        "sound"
    ]
    assert collect_sorted(store.catalog(), "n_saves") == [(1,)] * 3


def test_spark_model_prediction_error_skips_only_affected_plant(spark, tmp_path):
    store = ModelStore(spark, f"{tmp_path}/models")
    history_df = make_faulty_plant_hours(spark, {"A": "predict", "B": "sound"})
    train(history_df, store, str(tmp_path), options(FaultySparkModel()))
    assert read_report(tmp_path, "training", "skipped_plants").to_numpy().tolist() == [
        ["A", "failed_fit", "fragile", "validation", "LookupError('no prediction')"]
    ]
    assert collect_sorted(store.load_all().models.names.table) == [
        ("B", "decision_tree"),
        ("B", "fragile"),
    ]


def test_spark_expression_error_skips_only_affected_plant(spark, monkeypatch):
    data = TrainingData.build(
        make_faulty_plant_hours(spark, {"A": "sound", "B": "fit", "C": "sound"})
    )
    search = ModelSearch(data, [FaultySparkModel()])
    assert collect_sorted(
        search.failures.table, "plant_id", "step", "error LIKE '%DIVIDE_BY_ZERO%'"
    ) == [("B", "fit", True)]
    assert collect_sorted(search.models, "plant_id") == [("A",), ("C",)]
    monkeypatch.setattr("sunfleet.models.isolation.MOST_CULPRITS", 0)
    with pytest.raises(ArithmeticException):
        ModelSearch(
            data.only(data.plants.where("plant_id = 'B'")), [FaultySparkModel()]
        ).test_scores()


def test_model_serialization_preserves_dtypes_and_shapes():
    @dataclass
    class MixedTypeModel(CustomModel):
        count: int
        rate: float
        flags: np.ndarray
        layers: np.ndarray

        def predict(self, matrix):
            return matrix[self.count]

    model = MixedTypeModel(
        3, 0.5, np.array([True, False]), np.arange(6.0).reshape(2, 3).T
    )
    loaded = load_model(
        pa.table(model.to_columns(FEATURES)), FEATURES, serialize_custom_classes()
    )
    for name, values in vars(model).items():
        np.testing.assert_array_equal(getattr(loaded, name), values, strict=True)


def brute_force_knn_predict(
    x_train: np.ndarray, label: np.ndarray, x_query: np.ndarray, k: int
) -> np.ndarray:
    feature_indices = [
        FEATURES.index(name)
        for name in ("radiation", "temperature", "humidity", "hour_cos")
    ]
    distances = (
        ((x_query[feature_indices, :, None] - x_train[feature_indices, None]) ** 2)
        .sum(axis=0)
        .round(9)
    )
    return label[np.argsort(distances, kind="stable")[:, :k]].mean(axis=1)


@pytest.mark.parametrize(
    ("n_known", "decimals"), [(3, 5), (2000, 0), (2000, 1), (2000, 5)]
)
def test_similar_hours_finds_exact_neighbors_and_breaks_ties_by_earliest_row(
    n_known, decimals
):
    rng = np.random.default_rng(0)
    x_train = rng.random((16, n_known)).round(decimals)
    x_query = rng.normal(0.5, 0.5, (16, 700)).round(decimals)
    label = rng.random(n_known)
    assert SimilarHours.fit(x_train, label, 10).predict(x_query) == pytest.approx(
        brute_force_knn_predict(x_train, label, x_query, 10)
    )


def test_similar_hours_tuning_matches_brute_force_grid_search(spark):
    data = TrainingData.build(
        make_df(spark, "plant_hours", numbered(make_plant_hours("A", 600))), FOLDS
    )
    scaled_pdf = data.scaled().orderBy("ts").toPandas()
    x = scaled_pdf[list(FEATURES)].to_numpy(float).T
    y = scaled_pdf.generation.to_numpy()
    segment = scaled_pdf.segment.to_numpy()

    def r_squared(k: int, fold: int) -> float:
        train_mask = segment <= fold
        eval_mask = segment == fold + 1
        return (
            1
            - np.mean(
                (
                    brute_force_knn_predict(
                        x[:, train_mask], y[train_mask], x[:, eval_mask], k
                    )
                    - y[eval_mask]
                )
                ** 2
            )
            / y[eval_mask].var()
        )

    best_k = max((5, 10, 20), key=lambda k: r_squared(k, 0) + r_squared(k, 1))
    scores_df = ModelSearch(data, [similar_hours()]).test_scores()
    assert collect_sorted(scores_df, "params['n_similar']", "r2") == [
        (best_k, pytest.approx(r_squared(best_k, 2)))
    ]


def test_training_reports_status_for_every_plant(spark, tmp_path):
    null_humidity_rows = [
        row | {"humidity": None} for row in make_plant_hours("dry", 10_000, 1)
    ]
    rows = [
        *make_plant_hours("sound", 10_000, 1),
        *null_humidity_rows,
        *make_plant_hours("small", 9),
        *make_plant_hours("repeating", 9) * 2,
    ]
    write_table(tmp_path / "plant_hours.parquet", "plant_hours", numbered(rows))
    outcomes_df = training.train_with_plant_failures(spark, str(tmp_path))
    generation_std = np.std([row["generation"] for row in rows[8000:10_000]])
    check_exprs = (
        "n_similar IN (5, 10, 20)",
        f"greatest(similar_hours_rmse, decision_tree_rmse) < {generation_std / 4}",
    )
    assert collect_sorted(
        outcomes_df, "plant_id", "status", "model_names", *check_exprs
    ) == [
        ("dry", "failed_model", [], None, None),
        ("repeating", "failed_quality", [], None, None),
        ("small", "too_small", [], None, None),
        ("sound", "trained", ["decision_tree", "similar_hours"], True, True),
    ]
