"""Tests for plants with different numbers of plant-specific feature columns."""

import random

import pytest

from sunfleet.models.data import TrainingData
from sunfleet.models.forests import DecisionTree
from sunfleet.models.ridge import Ridge
from sunfleet.models.search import ModelSearch
from sunfleet.operators.splits import TimeSplit
from sunfleet.sources.tables import SCHEMAS
from tests.builders import make_df, numbered, make_plant_hours
from tests.support import assert_same_rows, collect_sorted


def make_training_data(
    spark, extra_column_counts: dict[str, int], split: TimeSplit = TimeSplit()
) -> TrainingData:
    """Build data where generation is 0 whenever `runs` is 0. Other extra columns are noise with missing values."""
    rows = []
    for plant_id, n_columns in extra_column_counts.items():
        rng = random.Random(plant_id)
        for row_idx, row in enumerate(make_plant_hours(plant_id, 200)):
            noise = {
                f"c{col_idx}": rng.random()
                for col_idx in rng.sample(range(1, n_columns), max(n_columns - 2, 0))
            }
            overrides = {
                "further": {"runs": row_idx % 2, **noise},
                "generation": (3 + row["generation"]) * (row_idx % 2),
            }
            rows.append(row | (overrides if n_columns else {"further": {}}))
    schema = f"{SCHEMAS['plant_hours']}, further map<string, double>"
    return TrainingData.build(make_df(spark, schema, numbered(rows)), split)


def explode_nodes(search: ModelSearch):
    return search.models.selectExpr("plant_id", "inline(nodes)")


def test_plant_with_many_columns_does_not_pad_other_plants(spark):
    data = make_training_data(spark, {"none": 0, "one": 1, "wide": 500})
    narrow_data = make_training_data(spark, {"none": 0, "one": 1})
    assert collect_sorted(data.rows.selectExpr("size(own_values)").distinct()) == [
        (0,),
        (1,),
        (500,),
    ]
    assert (
        len(data.rows.columns),
        collect_sorted(data.scalers.table, "size(ranges)"),
    ) == (11, [(16,), (17,), (516,)])
    assert [len(group.features) for group in data.in_columns()] == [16, 17, 516]

    class PaddingCheckTree(DecisionTree):
        def fit_sample(self, sample, params):
            assert sample.matrix.std(axis=1)[-1] > 0, "the matrix ends in padding"
            return super().fit_sample(sample, params)

    full_search, narrow_search = (
        ModelSearch(dataset, [PaddingCheckTree([3])]) for dataset in (data, narrow_data)
    )
    assert_same_rows(
        explode_nodes(full_search).where("plant_id != 'wide'"),
        explode_nodes(narrow_search),
    )
    roots = collect_sorted(
        explode_nodes(full_search).where("node = 0"), "plant_id", "feature"
    )
    assert roots == [
        ("none", "radiation"),
        ("one", "column:runs"),
        ("wide", "column:runs"),
    ]
    assert_same_rows(
        full_search.test_scores().where("plant_id != 'wide'"),
        narrow_search.test_scores(),
    )
    assert full_search.test_scores().where("plant_id = 'wide'").first().r2 > 0.9


def test_distributed_training_uses_plant_specific_columns(spark):
    data = make_training_data(spark, {"none": 0, "three": 3}, TimeSplit(n_folds=1))
    in_task, distributed = (
        ModelSearch(data, [DecisionTree([2], max_rows_in_task=n)]) for n in (999, 100)
    )
    assert_same_rows(distributed.fold_scores, in_task.fold_scores)
    assert_same_rows(explode_nodes(distributed), explode_nodes(in_task))
    ridge_search = ModelSearch(data, [Ridge([0.01])])
    coefficients = dict(
        collect_sorted(
            ridge_search.models.where("plant_id = 'three'"), "inline(linear)"
        )
    )
    assert collect_sorted(ridge_search.models, "size(linear)") == [(17,), (20,)]
    assert (coefficients["column:runs"], coefficients["column:c1"]) == pytest.approx(
        (3.6, 0), abs=0.3
    )
