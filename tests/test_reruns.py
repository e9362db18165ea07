"""Tests for rerunning jobs into the same directories and for stores with models from different runs."""

from dataclasses import replace

import pytest

from sunfleet.models.forests import DecisionTree, RandomForest
from sunfleet.models.store import ModelStore
from sunfleet.operators.splits import TimeSplit
from sunfleet.plans.training import TrainingOptions, train, train_incomplete
from tests.builders import make_df, numbered, make_plant_hours, write_table
from tests.support import get_latest_run_dir, read_report, collect_sorted

OPTIONS = TrainingOptions(
    [DecisionTree([4]), RandomForest([4], [2])], TimeSplit(n_folds=1), min_rows=100
)
ROWS = numbered(
    [
        {**row, "batch_id": 1}
        for plant_id in "AB"
        for row in make_plant_hours(plant_id, 200)
    ]
)


@pytest.fixture(scope="module")
def history(spark):
    return make_df(spark, "plant_hours", ROWS)


@pytest.fixture(scope="module")
def home(spark, history, tmp_path_factory):
    """Return a directory with the model store and reports of a training run resumed after plant A."""
    output_dir = tmp_path_factory.mktemp("reruns")
    write_table(output_dir / "rows.parquet", "scoring_rows", ROWS)
    train(
        history.where("plant_id = 'A'"),
        ModelStore(spark, f"{output_dir}/models"),
        str(output_dir),
        OPTIONS,
    )
    train_incomplete(
        history, ModelStore(spark, f"{output_dir}/models"), str(output_dir), OPTIONS
    )
    return output_dir


@pytest.fixture(scope="module")
def trained(spark, home):
    return ModelStore(spark, f"{home}/models").load_all()


def test_resumed_training_reports_include_both_runs(spark, home):
    assert list(read_report(home, "training", "training_results").plant_id) == list(
        "AABB"
    )
    assert read_report(
        home, "training", "top_features"
    ).plant_id.value_counts().to_dict() == {"A": 20, "B": 20}
    fold_scores_df = spark.read.parquet(
        str(get_latest_run_dir(home, "training") / "fold_scores")
    )
    assert collect_sorted(fold_scores_df, "plant_id") == [
        ("A",),
        ("A",),
        ("B",),
        ("B",),
    ]
