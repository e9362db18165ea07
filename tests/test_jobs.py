"""End-to-end tests for training, evaluation and prediction."""

from pathlib import Path

import pytest

from sunfleet.cli import main
from sunfleet.models.forests import DecisionTree, RandomForest
from sunfleet.models.store import ModelStore
from sunfleet.operators.features import HOUR_SINE
from sunfleet.plans.training import TrainingOptions, run_training, train_incomplete
from sunfleet.sources.history import read_history
from tests.builders import hour, numbered, make_plant_hours, write_table
from tests.support import assert_same_rows, read_report, collect_sorted

OPTIONS = TrainingOptions(
    [DecisionTree([2, 6]), RandomForest([2, 6], [1, 5])], min_rows=500
)


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory) -> Path:
    """Run training and return the directory containing the input history, model store and reports."""
    base_dir = tmp_path_factory.mktemp("jobs")
    faulty_rows = make_plant_hours("faulty", 600)
    rows = [
        *make_plant_hours("A", 600),
        *make_plant_hours("A_II", 500, peak=50),
        *make_plant_hours("small", 499),
        *faulty_rows,
        faulty_rows[0],
    ]
    write_table(base_dir / "history.parquet", "plant_hours", numbered(rows))
    run_training(
        spark,
        f"{base_dir}/history.parquet",
        f"{base_dir}/models",
        str(base_dir),
        OPTIONS,
    )
    return base_dir


def test_training_reports(home):
    results = read_report(home, "training", "training_results")
    assert results[
        ["plant_id", "model_name", "n_samples", "n_features", "max_depth"]
    ].to_numpy().tolist() == [
        [plant_id, model_name, n_samples, 16, 6]
        for plant_id, n_samples in (("A", 600), ("A_II", 500))
        for model_name in ("decision_tree", "random_forest")
    ]
    assert results.r2.min() > 0.95
    skipped = read_report(home, "training", "skipped_plants")
    assert dict(zip(skipped.plant_id, skipped.reason, strict=True)) == {
        "faulty": "failed_quality",
        "small": "too_small",
    }
    features = read_report(home, "training", "top_features")
    assert len(features) == 40
    assert set(features[features.feature_rank == 1].feature) == {"radiation"}


def test_resuming_trains_only_incomplete_plants(spark, home, tmp_path):
    artifacts = ModelStore(spark, f"{home}/models").load_all()
    store = ModelStore(spark, f"{tmp_path}/models")
    extra_scaler_df = artifacts.scalers.table.where("plant_id = 'A'").selectExpr(
        "'faulty' AS plant_id", "ranges"
    )
    store.save(
        artifacts.scalers.table.union(extra_scaler_df),
        artifacts.models.rows.where("plant_id = 'A' OR model_name = 'decision_tree'"),
    )
    history = read_history(spark, f"{home}/history.parquet")

    for outcome in ("trained", "kept"):
        assert collect_sorted(
            train_incomplete(history, store, str(tmp_path), OPTIONS).table
        ) == [
            ("A", "kept"),
            ("A_II", outcome),
        ]
        assert collect_sorted(
            store.catalog().where("n_saves > 1"), "artifact_name"
        ) == [
            ("A_II_decision_tree",),
            ("A_II_processor",),
        ]
    assert store.exists("faulty")
    model_dfs = (store.load_all().models.rows, artifacts.models.rows)
    assert_same_rows(
        *(df.selectExpr("plant_id", "model_name", "inline(nodes)") for df in model_dfs)
    )
