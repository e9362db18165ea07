"""Tests for model families and their shared hyperparameter search."""

from dataclasses import dataclass, replace

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline
from pyspark.ml.regression import RandomForestRegressor

from sunfleet.columns import FEATURES
from sunfleet.models.boosting import GradientBoosting, learning_curves
from sunfleet.models.cart import grow_forest
from sunfleet.models.data import TrainingData
from sunfleet.models.family import TASK_KEYS, InTaskFamily
from sunfleet.models.fleet_forest import FleetForest
from sunfleet.models.forests import DecisionTree, RandomForest
from sunfleet.models.model import CustomModel
from sunfleet.models.ridge import Ridge
from sunfleet.models.scoring import Scorer, build_scorer
from sunfleet.models.search import ModelSearch
from sunfleet.models.store import ModelStore
from sunfleet.operators.relational import summarize
from sunfleet.operators.splits import TimeSplit
from sunfleet.operators.steps import RowStep
from sunfleet.plans.experiments import describe_trees, retrain_on_selection
from tests.builders import make_df, numbered, make_plant_hours
from tests.support import assert_same_rows, collect_sorted

PLANTS = ["idle", "large", "no humidity"]


def make_fleet_rows() -> list[dict]:
    return numbered(
        [
            *make_plant_hours("large", 900, peak=30),
            *(
                {**row, "humidity": None}
                for row in make_plant_hours("no humidity", 400)
            ),
            *({**row, "generation": 0.1} for row in make_plant_hours("idle", 100)),
        ]
    )


@pytest.fixture(scope="module")
def folded(spark) -> TrainingData:
    return TrainingData.build(
        make_df(spark, "plant_hours", make_fleet_rows()), TimeSplit(n_folds=2)
    )


@pytest.fixture(scope="module")
def plain(spark) -> TrainingData:
    return TrainingData.build(make_df(spark, "plant_hours", make_fleet_rows()))


def r_squared(actual, predicted) -> float:
    return 1 - ((actual - predicted) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()


def fit_tree(x, y, params):
    return lambda rows: grow_forest(
        x.T, y, np.ones((1, len(y))), params["max_depth"]
    ).predict(rows.T)


def fit_ridge(x, y, params):
    x = np.nan_to_num(x)
    centered = x - x.mean(axis=0)
    coefficients = np.linalg.solve(
        centered.T @ centered + params["alpha"] * np.eye(x.shape[1]), centered.T @ y
    )
    return lambda rows: y.mean() + (np.nan_to_num(rows) - x.mean(axis=0)) @ coefficients


@pytest.mark.parametrize(
    ("family", "fit"),
    [(DecisionTree(depths=[1, 4, 20]), fit_tree), (Ridge(), fit_ridge)],
)
def test_search_matches_reference_grid_search(folded, family, fit):
    search = ModelSearch(folded, [family], refit_all=True)
    cv_scores = {
        (r.plant_id, r.candidate, r.fold_no): (r.fit_r2, r.valid_r2)
        for r in search.fold_scores.collect()
    }
    test_scores = {
        (row.plant_id, row.candidate): row.r2 for row in search.test_scores().collect()
    }
    ranking = {
        (row.plant_id, row.candidate): row for row in search.candidates.collect()
    }

    for plant_id, rows in (
        folded.scaled()
        .where("plant_id != 'idle'")
        .orderBy("ts")
        .toPandas()
        .groupby("plant_id")
    ):
        x = rows[list(FEATURES)].to_numpy(float)
        y = rows.generation.to_numpy()
        segment = rows.segment.to_numpy()
        mean_scores = []
        for candidate, params in enumerate(family.grid):
            results = []
            for fold in range(3):
                train = segment <= fold
                valid = segment == fold + 1
                predict = fit(x[train], y[train], params)
                results.append(
                    (
                        r_squared(y[train], predict(x[train])),
                        r_squared(y[valid], predict(x[valid])),
                    )
                )
            assert [cv_scores[plant_id, candidate, fold] for fold in range(2)] == list(
                map(pytest.approx, results[:2])
            )
            assert test_scores[plant_id, candidate] == pytest.approx(results[2][1])
            summary = ranking[plant_id, candidate]
            valid_scores = [result[1] for result in results[:2]]
            assert (summary.mean_r2, summary.std_r2) == pytest.approx(
                (np.mean(valid_scores), np.std(valid_scores))
            )
            mean_scores.append(summary.mean_r2)
        assert [i for i in range(3) if ranking[plant_id, i].is_best] == [
            np.argmax(mean_scores)
        ]

    assert [
        (ranking["idle", i].mean_r2, ranking["idle", i].score_rank) for i in range(3)
    ] == [(1, 1)] * 3
    assert collect_sorted(search.models, "plant_id", "candidate") == sorted(
        key for key, row in ranking.items() if row.is_best
    )
    assert ranking["idle", 0].is_best


def explode_nodes(search: ModelSearch):
    return search.models.selectExpr("plant_id", "candidate", "inline(nodes)")


@pytest.mark.parametrize("limit", [500, 40])
def test_distributed_forest_matches_in_task_forest(folded, limit):
    in_task, distributed = (
        ModelSearch(folded, [RandomForest([2, 6], [1, 3], max_rows_in_task=n)])
        for n in (999, limit)
    )
    assert_same_rows(distributed.fold_scores, in_task.fold_scores)
    assert_same_rows(explode_nodes(distributed), explode_nodes(in_task))


def test_range_partitioned_split_search_matches_in_task_tree(spark, monkeypatch):
    monkeypatch.setattr("sunfleet.models.level_wise._MAX_CELLS_IN_TASK", 0)
    pipeline = Pipeline(
        stages=[RowStep({"patchy": "if(radiation > 1500, NULL, -radiation)"})]
    )
    data = TrainingData.build(
        make_df(spark, "plant_hours", make_fleet_rows()),
        steps=pipeline,
        features=["patchy", *FEATURES[1:]],
    )
    in_task, distributed = (
        ModelSearch(data, [DecisionTree([4], max_rows_in_task=n)]) for n in (999, 0)
    )
    assert_same_rows(explode_nodes(distributed), explode_nodes(in_task))
    assert ("patchy",) in collect_sorted(explode_nodes(distributed), "feature")


def test_distributed_boosting_matches_in_task_boosting(plain):
    in_task, distributed = (
        ModelSearch(plain, [GradientBoosting([2], 3, max_rows_in_task=n)])
        for n in (999, 0)
    )
    assert_same_rows(explode_nodes(distributed), explode_nodes(in_task))


def test_learning_curves(plain):
    search = ModelSearch(plain, [GradientBoosting()])
    curve = (
        learning_curves(plain, search.models)
        .where("plant_id = 'large'")
        .orderBy("round_no")
        .toPandas()
    )
    y_train = plain.training_rows.where("plant_id = 'large'").toPandas().generation
    assert list(curve.round_no) == list(range(31))
    assert (curve.n_train[0], curve.n_test[0], curve.train_rmse[0]) == pytest.approx(
        (720, 180, y_train.std(ddof=0))
    )
    assert curve.train_rmse.is_monotonic_decreasing
    assert curve.test_rmse[30] == pytest.approx(
        search.test_scores().where("plant_id = 'large'").first().rmse
    )
    assert curve.test_rmse[30] < curve.test_rmse[0] / 4


def test_forest_is_independent_of_test_rows_other_plants_and_row_order(spark, plain):
    family = RandomForest([8], [5])
    plant_rows = make_fleet_rows()[:900]
    modified_rows = numbered(
        [*plant_rows[:720], *({**row, "generation": 0.0} for row in plant_rows[720:])][
            ::-1
        ]
    )
    plant_search = ModelSearch(
        TrainingData.build(make_df(spark, "plant_hours", modified_rows).repartition(3)),
        [family],
    )
    fleet_search = ModelSearch(plain, [family])
    assert_same_rows(
        explode_nodes(plant_search),
        explode_nodes(fleet_search).where("plant_id = 'large'"),
    )
    assert min(row.r2 for row in fleet_search.test_scores().collect()) > 0.95


def test_chunked_scoring_of_skewed_plant_preserves_predictions(plain):
    models_df = ModelSearch(plain, [RandomForest([4], [3]), Ridge([1])]).models
    chunked = Scorer(models_df, plain.scalers, by=["model_name"], rows_per_chunk=50)
    assert_same_rows(
        *(
            scorer.predict(plain.rows, "row_id")
            for scorer in (chunked, build_scorer(plain, models_df, "model_name"))
        )
    )
    sizes_df = chunked.apply(
        plain.rows,
        ["row_id"],
        lambda model, matrix, chunk: {"size": [len(chunk)]},
        "size int",
    )
    assert sizes_df.selectExpr("max(size)").first()[0] < 80


def test_search_supports_custom_family_and_isolates_failures_per_plant(folded):
    @dataclass
    class Slope(CustomModel):
        slope: np.ndarray

        def predict(self, matrix):
            return self.slope * matrix[0]

    class Proportional(InTaskFamily):
        name = "proportional"
        grid = ({"share": 0.5}, {"share": 1.0})
        max_rows_in_task = 500

        def fit_sample(self, sample, params):
            if np.ptp(sample.label) == 0:
                raise ArithmeticError("nothing to learn")
            slope = params["share"] * sample.label.sum() / sample.matrix[0].sum()
            return Slope(np.array([slope]))

    class DistributedProportional(Proportional):
        def fit_large(self, data, tasks):
            train_df = (
                data.scaled_training_rows()
                .join(tasks, "plant_id")
                .where("segment <= fold_no")
            )
            slopes_df = summarize(
                train_df, TASK_KEYS, "sum(generation) / sum(radiation) AS slope"
            )
            return slopes_df.selectExpr(
                *TASK_KEYS,
                *Slope.as_columns(slope=f"array({self.params}['share'] * slope)"),
            )

    with pytest.raises(TypeError, match="fit_large"):
        Proportional()
    search = ModelSearch(folded, [DecisionTree([2]), DistributedProportional()])
    expected_failure = (
        "idle",
        "proportional",
        "validation",
        "ArithmeticError('nothing to learn')",
    )
    assert collect_sorted(search.failures.table) == [expected_failure]
    assert collect_sorted(
        search.test_scores(), "plant_id", "model_name", "params['share']", "r2 > 0.9"
    ) == [
        ("large", "decision_tree", None, True),
        ("large", "proportional", 1.0, True),
        ("no humidity", "decision_tree", None, True),
        ("no humidity", "proportional", 1.0, True),
    ]
    assert collect_sorted(search.scalers, "plant_id") == [("large",), ("no humidity",)]


def test_search_without_families_returns_no_scores(folded):
    assert ModelSearch(folded, []).test_scores().isEmpty()


def test_rejects_invalid_search_configurations(plain):
    with pytest.raises(ValueError, match="needs a split with folds"):
        ModelSearch(plain, [DecisionTree()])
    with pytest.raises(ValueError, match="a name of its own"):
        ModelSearch(plain, [Ridge([1]), Ridge([2])])
    with pytest.raises(ValueError, match="depths must be"):
        DecisionTree([31])
    with pytest.raises(ValueError, match="must be positive"):
        Ridge([0])


@pytest.mark.parametrize("max_rows_in_task", [999, 0])
def test_retraining_uses_only_selected_features(
    spark, plain, tmp_path, max_rows_in_task
):
    store = ModelStore(spark, str(tmp_path / "models"))
    comparison_df = retrain_on_selection(
        ModelSearch(plain, [DecisionTree([4], max_rows_in_task)]), store, n_features=1
    )
    large_plant = comparison_df.where("plant_id = 'large'").first()
    assert (
        large_plant.selected
        == ["radiation"]
        == store.load("large", "decision_tree").first().features
    )
    assert large_plant.full_rmse < large_plant.reduced_rmse
    used_features_df = (
        store.load("large", "decision_tree")
        .selectExpr("inline(nodes)")
        .select("feature")
        .distinct()
    )
    assert collect_sorted(used_features_df) == [(None,), ("radiation",)]


def test_binned_tree_error_is_close_to_exact_tree_error(plain):
    def compute_plant_mse(models_df, df) -> dict:
        scored = build_scorer(plain, models_df).predict(df, "generation").toPandas()
        return (
            ((scored.predicted - scored.generation) ** 2)
            .groupby(scored.plant_id)
            .mean()
            .to_dict()
        )

    binned_search = ModelSearch(
        plain, [DecisionTree([3], max_rows_in_task=0, binned=True)]
    )
    report = describe_trees(binned_search).collect()
    binned_models_df = binned_search.models
    exact_mse = compute_plant_mse(
        ModelSearch(plain, [DecisionTree([3])]).models, plain.training_rows
    )
    assert {row.plant_id: row.train_mse for row in report} == pytest.approx(
        compute_plant_mse(binned_models_df, plain.training_rows)
    )
    assert {row.plant_id: row.test_mse for row in report} == pytest.approx(
        compute_plant_mse(binned_models_df, plain.test_rows)
    )
    assert {row.plant_id: row.n_leaves > 1 for row in report} == dict(
        zip(PLANTS, (False, True, True), strict=True)
    )
    assert all(
        row.train_mse <= exact_mse[row.plant_id] + 0.01 * row.train_variance
        for row in report
    )


def test_fleet_forest_predicts_for_new_plant_and_round_trips(spark, tmp_path):
    new_plant_rows = [
        *make_plant_hours("young", 60, peak=300),
        *({**row, "generation": 0.0} for row in make_plant_hours("dark", 30)),
    ]
    data = TrainingData.build(
        make_df(
            spark, "plant_hours", numbered([*make_fleet_rows()[:1300], *new_plant_rows])
        )
    )
    model = FleetForest.fit(data, n_trees=5, max_depth=6)
    predictions_df = model.predict(data.test_rows).select(
        "row_id", "plant_id", "generation", "predicted"
    )
    scores = {
        name: r_squared(rows.generation, rows.predicted)
        for name, rows in predictions_df.toPandas().groupby("plant_id")
    }
    assert scores.keys() == {"large", "no humidity", "young"}
    assert min(scores.values()) > 0.9

    model.save(str(tmp_path))
    assert_same_rows(
        FleetForest.load(spark, str(tmp_path))
        .predict(data.test_rows)
        .select(*predictions_df.columns),
        predictions_df,
    )


def test_fleet_forest_uses_all_training_rows_and_is_deterministic(
    spark, plain, monkeypatch
):
    row_counts = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(regressor, df):
        row_counts.append(df.count())
        return original_fit(regressor, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    first_model, second_model = (
        FleetForest.fit(replace(plain, rows=plain.rows.repartition(n)), 3, 4)
        for n in (2, 7)
    )
    assert row_counts == [720 + 320 + 80] * 2
    assert_same_rows(
        first_model.predict(plain.test_rows), second_model.predict(plain.test_rows)
    )
