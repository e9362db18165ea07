"""Test invariants and held-out accuracy of the built-in training queries on the sample history."""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from sunfleet.models.forests import DEPTHS, FOREST_SIZES
from sunfleet.queries import history_sql, serving_sql, training, training_sql
from tests.support import get_data_dir, run_sql


@pytest.fixture(scope="module")
def folder() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def plants(folder) -> pd.DataFrame:
    """Return row counts, generation statistics and baseline test RMSE for each eligible plant.

    The baseline predicts the training mean for each hour of the day.
    """
    sql = f"""WITH {history_sql.SPLIT_CTE}, {history_sql.QUALITY_STATUS_CTE}
        SELECT plant_id, max(n) AS n_rows, max(n_train) AS n_train, min(trained) AS lowest, max(trained) AS highest,
               stddev_pop(trained) AS train_spread, var_pop(tested) AS test_variance,
               sqrt(avg((tested - hourly_mean) ^ 2)) AS baseline_rmse
        FROM (SELECT *, if(split_name = 'train', generation, NULL) AS trained,
                     if(split_name = 'test', generation, NULL) AS tested,
                     avg(trained) OVER (PARTITION BY plant_id, hour(ts)) AS hourly_mean FROM split)
        WHERE plant_id IN (SELECT plant_id FROM verdicts WHERE status = 'eligible') GROUP BY plant_id"""
    return run_sql(sql, folder).to_pandas()


@pytest.fixture
def run(spark, folder, plants):
    def run_with_plant_stats(query) -> pd.DataFrame:
        result = query(spark, folder).toPandas()
        assert set(result.plant_id) == set(plants.plant_id)
        return result.merge(plants, on="plant_id", suffixes=("", "_expected"))

    return run_with_plant_stats


def test_trained_models_beat_hourly_mean_baseline(run, plants):
    models = run(training.train_fleet_models)
    assert len(models) == 2 * len(plants)
    assert (models.n_samples == models.n_rows).all()
    assert set(models.max_depth) <= set(DEPTHS)
    assert set(models.n_trees) <= set(FOREST_SIZES)
    assert list(models.r2) == pytest.approx(
        list(1 - models.rmse**2 / models.test_variance)
    )
    assert (models.rmse < models.baseline_rmse).mean() > 0.5


def test_predictions_from_new_model_store_are_bounded_and_accurate(run):
    predictions = run(training.train_store_predict)
    assert predictions.predicted.between(predictions.lowest, predictions.highest).all()
    assert ((predictions.predicted - predictions.actual) ** 2).mean() < (
        predictions.train_spread[predictions.actual.notna()] ** 2
    ).mean() / 2


def test_resumed_training_reuses_models_of_completed_plants(run, folder):
    models = run(training.resume_training)
    stored = (
        run_sql(serving_sql.STORED_MODEL_SCORES, folder)
        .to_pandas()
        .set_index(["plant_id", "model_name"])
        .rmse
    )
    reused, trained = (
        models[models.outcome == outcome] for outcome in ("kept", "trained")
    )
    assert list(reused.rmse) == pytest.approx(
        [stored[row.plant_id, row.model_name] for row in reused.itertuples()]
    )
    assert (trained.rmse < trained.train_spread).mean() > 0.5
    assert (models.n_test == models.n_rows - models.n_train).all()


def test_plant_forests_beat_baseline_on_test_split(run):
    rows = run(training.fit_plant_forests)
    assert rows.predicted.between(rows.lowest, rows.highest).all()
    by_plant = rows.assign(
        ratio=((rows.predicted - rows.actual) / rows.baseline_rmse) ** 2
    ).groupby("plant_id")
    assert (by_plant.size() == by_plant.n_rows.max() - by_plant.n_train.max()).all()
    assert (by_plant.ratio.mean() < 1).mean() > 0.5


def test_training_r2_increases_with_tree_depth(run, plants):
    scores = run(training.tune_tree_depth).sort_values("max_depth")
    assert len(scores) == 30 * len(plants)
    assert (
        scores.n_fit == scores.n_train - (5 - scores.fold_no) * (scores.n_train // 6)
    ).all()
    assert scores.groupby(["plant_id", "fold_no"]).fit_r2.is_monotonic_increasing.all()
    assert (
        scores.is_best
        == (scores.mean_r2 == scores.groupby("plant_id").mean_r2.transform("max"))
    ).all()


def test_larger_forests_have_higher_validation_r2(run, plants):
    grid = run(training.tune_forest_grid)
    assert len(grid) == 36 * len(plants)
    assert (
        grid.score_rank
        == grid.groupby("plant_id").mean_r2.rank(method="min", ascending=False)
    ).all()
    assert list(grid[grid.is_best].score_rank) == [1] * len(plants)
    r2_at_max_depth = grid[grid.max_depth == 20].pivot(
        index="plant_id", columns="n_trees", values="mean_r2"
    )
    assert (r2_at_max_depth[20] > r2_at_max_depth[1]).all()


def test_ridge_selects_one_penalty_per_plant(run):
    grid = run(training.ridge_family_training)
    assert (grid.groupby("plant_id").is_best.sum() == 1).all()
    assert list(grid.test_r2) == pytest.approx(
        list(1 - grid.test_rmse**2 / grid.test_variance)
    )


def test_boosting_halves_test_rmse_for_most_plants(run):
    curves = (
        run(training.boosted_family_training)
        .set_index(["round_no", "plant_id"])
        .sort_index()
    )
    assert list(curves.train_rmse[0]) == pytest.approx(list(curves.train_spread[0]))
    assert (curves.test_rmse[30] < curves.test_rmse[0] / 2).mean() > 0.5


def test_eight_selected_features_keep_rmse_close_to_full_model(run):
    result = run(training.retrain_on_selected_features)
    assert all(
        len(set(names)) == 8 and "radiation" in names for names in result.selected
    )
    assert result.kept_importance.between(0.5, 1).all()
    assert (result.reduced_rmse <= 1.25 * result.full_rmse).mean() > 0.5


def test_approximate_trees_fit_nearly_as_well_as_exact_trees(spark, folder, plants):
    approx_trees = (
        training.approx_large_series_trees(spark, folder)
        .toPandas()
        .set_index("plant_id")
    )
    exact_nodes = run_sql(training_sql.TREE_NODES, folder).to_pandas()
    assert set(approx_trees.index) > set(plants.plant_id)
    for plant_id, leaves in exact_nodes[exact_nodes.feature.isna()].groupby("plant_id"):
        explained_variance = np.cov(leaves.node_value, fweights=leaves.n_rows, ddof=0)
        assert (
            approx_trees.train_mse[plant_id]
            <= 1.02 * approx_trees.train_variance[plant_id] - explained_variance
        )


def test_fleet_wide_forest_is_accurate_for_most_plants(spark, folder):
    scores = training.fleet_wide_forest(spark, folder).toPandas()
    peaks_sql = """SELECT plant_id, max(generation) AS peak FROM split WHERE split_name = 'train'
        GROUP BY plant_id HAVING peak > 0"""
    expected = run_sql(f"WITH {history_sql.SPLIT_CTE} {peaks_sql}", folder).to_pandas()
    assert (
        scores.set_index("plant_id").peak.to_dict()
        == expected.set_index("plant_id").peak.to_dict()
    )
    assert scores.r2.median() > 0.8


def test_power_curves_match_reference_implementation(run, folder):
    def fit_curve(rows: pd.DataFrame, n_bands: int):
        bands = rows.groupby(
            np.minimum(np.floor((rows.x * n_bands).round(9)), n_bands - 1)
        )
        return partial(np.interp, xp=bands.x.mean(), fp=bands.generation.median())

    def cross_val_r2(rows: pd.DataFrame, n_bands: int) -> float:
        fold_size, scores = len(rows) // 6, []
        for start in range(len(rows) - 5 * fold_size, len(rows), fold_size):
            validation = rows[start : start + fold_size]
            error = (
                fit_curve(rows[:start], n_bands)(validation.x) - validation.generation
            )
            scores.append(1 - (error**2).mean() / validation.generation.var(ddof=0))
        return np.mean(scores)

    sql = f"WITH {history_sql.SPLIT_CTE} FROM split WHERE split_name = 'train' ORDER BY ts"
    history = run_sql(sql, folder).to_pandas()
    requests = pd.read_parquet(f"{folder}/scoring_rows.parquet")
    for plant_id, result in (
        run(training.power_curve_train_predict)
        .sort_values("row_id")
        .groupby("plant_id")
    ):
        rows = history[history.plant_id == plant_id]
        rad_min = rows.radiation.min()
        rad_range = np.ptp(rows.radiation)
        rows = rows.assign(x=(rows.radiation - rad_min) / rad_range)
        best_n_bands = max((5, 10, 20, 40), key=partial(cross_val_r2, rows))
        scoring_rows = (
            requests[requests.plant_id == plant_id]
            .dropna(subset=["ts", "radiation"])
            .sort_values("row_id")
        )
        assert (result.n_bands.iloc[0], result.mean_r2.iloc[0]) == pytest.approx(
            (best_n_bands, cross_val_r2(rows, best_n_bands))
        )
        assert list(result.predicted) == pytest.approx(
            list(
                fit_curve(rows, best_n_bands)(
                    (scoring_rows.radiation - rad_min) / rad_range
                )
            )
        )


def test_extra_features_improve_rmse_without_affecting_other_plants(spark):
    queries = (training.train_from_prepared_files, training.train_with_extra_columns)
    baseline, extended = (
        query(spark, get_data_dir("sf0.001")).toPandas() for query in queries
    )
    joined = extended.merge(
        baseline, on=["plant_id", "model_name", "n_samples"], suffixes=("", "_plain")
    )
    n_extra = joined.extra_features.map(len)
    assert len(joined) == len(baseline) == len(extended) > (n_extra > 0).sum() > 0
    assert (joined.n_features == 16 + n_extra).all()
    assert ((joined.extra_importance > 0) == (n_extra > 0)).all()
    assert list(joined.rmse[n_extra == 0]) == pytest.approx(
        list(joined.rmse_plain[n_extra == 0])
    )
    assert (joined.rmse < joined.rmse_plain)[n_extra > 0].all()
