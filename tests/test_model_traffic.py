"""Tests for the volume of row and model data sent through Spark aggregations and shuffles."""

import pytest

from sunfleet.models import level_wise
from sunfleet.models.data import TrainingData
from sunfleet.models.forests import DecisionTree
from sunfleet.models.scoring import Scorer, build_scorer
from sunfleet.models.search import ModelSearch
from tests.builders import make_df, numbered, make_plant_hours
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def data(spark) -> TrainingData:
    history = numbered(
        [*make_plant_hours("large", 900, peak=30), *make_plant_hours("small", 400)]
    )
    return TrainingData.build(make_df(spark, "plant_hours", history))


def test_small_binned_nodes_are_fitted_in_task_and_match_distributed_fit(
    data, monkeypatch
):
    aggregated_plant_ids = []
    original_best_splits = level_wise.best_splits

    def fit_tree_nodes(max_rows_in_task: int):
        family = DecisionTree([3], max_rows_in_task, binned=True)
        return ModelSearch(data, [family])._refitted.selectExpr(
            "plant_id", "inline(nodes)"
        )

    def spy_best_splits(df, *args):
        aggregated_plant_ids.extend(
            row.plant_id for row in df.select("plant_id").distinct().collect()
        )
        return original_best_splits(df, *args)

    expected_df = fit_tree_nodes(0)
    monkeypatch.setattr(level_wise, "best_splits", spy_best_splits)
    assert_same_rows(fit_tree_nodes(500), expected_df)
    assert set(aggregated_plant_ids) == {"large"}


def test_predict_prunes_unused_node_statistics(data, monkeypatch):
    models_df = ModelSearch(data, [DecisionTree([3])])._refitted
    node_dfs = []
    original_apply = Scorer.apply

    def spy_apply(scorer, *args):
        node_dfs.append(scorer.models.selectExpr("inline(nodes)"))
        return original_apply(scorer, *args)

    expected_df = (
        build_scorer(data, models_df)
        .spread(data.test_rows, "row_id")
        .select("plant_id", "row_id", "predicted")
    )
    monkeypatch.setattr(Scorer, "apply", spy_apply)
    assert_same_rows(
        build_scorer(data, models_df).predict(data.test_rows, "row_id"), expected_df
    )
    assert node_dfs[0].selectExpr(
        "count(node_value) > 0", "count(weight)", "count(impurity)"
    ).first() == (True, 0, 0)
