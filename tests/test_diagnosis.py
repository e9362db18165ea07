"""Tests for prediction explanations, shortfall detection and weather feed imputation."""

import math
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from sunfleet.columns import FEATURES
from sunfleet.models.cart import grow_forest
from sunfleet.models.model import LEAF, TreeModel
from sunfleet.models.shapley import shapley_values
from sunfleet.models.store import ModelStore
from sunfleet.operators.weather_repair import repair_weather
from sunfleet.plans.explanation import run_explanation
from sunfleet.plans.shortfalls import run_shortfalls
from sunfleet.queries import preparation, serving, serving_sql
from tests.builders import make_df, hour, numbered, make_df_from_tuples, write_table
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    assert_same_rows,
    get_data_dir,
    read_report,
    collect_sorted,
    run_sql,
)


def reference_coalition_value(
    model: TreeModel, row: np.ndarray, coalition: set[int]
) -> float:
    def expected_value(trees, node: int) -> float:
        feature = trees.feature[node]
        children = [trees.left[node], trees.right[node]]
        if feature == LEAF:
            return trees.value[node]
        if feature in coalition:
            return expected_value(
                trees, children[not row[feature] <= trees.threshold[node]]
            )
        weights = trees.weight[children]
        return np.average(
            [expected_value(trees, child) for child in children],
            weights=weights if weights.any() else None,
        )

    return np.mean(
        [expected_value(trees, root) for trees in model.parts for root in trees.roots]
    )


@pytest.mark.parametrize("max_depth", [1, 7])
def test_shapley_values_match_brute_force(max_depth):
    rng = np.random.default_rng(max_depth)
    n_features = 6
    matrix = np.vstack([rng.random((n_features - 1, 60)), np.zeros(60)])
    (trees,) = grow_forest(
        matrix, rng.random(60), rng.poisson(1, (2, 60)), max_depth
    ).parts
    model = TreeModel(
        [trees._replace(weight=trees.weight * (rng.random(len(trees.node)) < 0.7))]
    )
    test_matrix = np.where(
        rng.random((n_features, 5)) < 0.2, np.nan, rng.random((n_features, 5))
    )
    test_matrix[trees.feature[0], 0] = trees.threshold[0]

    base_value, contributions = shapley_values(model, test_matrix)
    coalitions = [
        frozenset(subset)
        for size in range(n_features + 1)
        for subset in combinations(range(n_features), size)
    ]
    for row, actual in zip(test_matrix.T, contributions.T, strict=True):
        values = {
            subset: reference_coalition_value(model, row, subset)
            for subset in coalitions
        }
        expected = [
            sum(
                (values[subset | {feature}] - values[subset])
                / math.comb(n_features - 1, len(subset))
                for subset in coalitions[:-1]
            )
            for feature in range(n_features)
        ]
        assert (base_value, *actual * n_features) == pytest.approx(
            (values[frozenset()], *expected), abs=1e-12
        )
    assert not contributions[-1].any()


def test_base_value_and_contributions_sum_to_prediction(spark, tmp_path):
    for data_dir in get_data_dir("sf0.001"), write_edge_case_tables(tmp_path):
        explanations_df = serving.explain_predictions(spark, data_dir)
        sum_expr = " + ".join(explanations_df.columns[4:])
        columns = "row_id", "plant_id", "model_name", "predicted"
        expected_sql = f"SELECT {', '.join(columns)}, predicted AS total FROM ({serving_sql.PREDICTED_GENERATION})"
        assert_same_rows(
            explanations_df.selectExpr(*columns, f"{sum_expr} AS total"),
            run_sql(expected_sql, data_dir),
        )


@pytest.fixture
def store(spark, tmp_path) -> str:
    """Create a model store where plant A predicts 10 MWh per hour, B has a deliberately corrupt tree and C has no model."""
    ranges = [{"feature": name, "lo": 0.0, "hi": 1.0, "mean": 0.0} for name in FEATURES]
    root_nodes = {
        "A": {"node_value": 10.0},
        "B": {"feature": "radiation", "left_node": 0, "right_node": 0},
    }
    models = [
        {
            "plant_id": plant_id,
            "model_name": "decision_tree",
            "nodes": [{"tree": 0, "node": 0, **root}],
        }
        for plant_id, root in root_nodes.items()
    ]
    scalers_df = make_df(
        spark,
        "stored_scalers",
        [{"plant_id": plant_id, "ranges": ranges} for plant_id in "ABC"],
    )
    ModelStore(spark, f"{tmp_path}/models").save(
        scalers_df, make_df(spark, "stored_models", models)
    )
    return f"{tmp_path}/models"


def test_shortfalls_span_years_and_end_at_gaps_and_skipped_plants_are_reported(
    spark, tmp_path, store
):
    meter_readings = [
        (-48, 7.0),
        (-47, None),
        (-24, 0.0),
        (0, 1.0),
        (0, 2.0),
        (24, None),
        (48, 7.9),
        (72, 8.0),
        (96, -1.0),
    ]
    rows = [
        {
            "plant_id": plant_id,
            "batch_id": 1,
            "ts": hour(offset),
            "radiation": 1.0,
            "generation": value,
        }
        for plant_id in "ABCD"
        for offset, value in meter_readings
    ]
    write_table(tmp_path / "rows.parquet", "scoring_rows", numbered(rows))
    paths = f"{tmp_path}/rows.parquet", store, str(tmp_path)
    assert collect_sorted(run_shortfalls(spark, *paths)) == [
        ("A", date(2022, 12, 30), date(2023, 1, 1), 3, 4, 40, 10, 30),
        ("A", date(2023, 1, 3), date(2023, 1, 3), 1, 1, 10, 7.9, pytest.approx(2.1)),
        ("A", date(2023, 1, 5), date(2023, 1, 5), 1, 1, 10, -1, 11),
    ]
    assert list(read_report(tmp_path, "shortfalls", "periods").n_days) == [3, 1, 1]
    skip_reasons = (
        read_report(tmp_path, "shortfalls", "skipped_plants")
        .set_index("plant_id")
        .reason.to_dict()
    )
    assert skip_reasons == {"B": "failed_scoring", "C": "no_model", "D": "no_scaler"}

    assert set(collect_sorted(run_explanation(spark, *paths).drop("row_id"))) == {
        ("A", "decision_tree", 10, 10, *[0] * 6)
    }
    unserved_reasons = (
        read_report(tmp_path, "explanation", "unserved")
        .set_index("plant_id")
        .reason.to_dict()
    )
    assert unserved_reasons == skip_reasons | {"B": "not_explainable"}


def test_imputation_uses_only_observed_values_from_nearest_stations(spark):
    stations = [("A", 0.0, 0.0), ("B", 0.0, 0.0), ("C", 0.0, 0.005), ("D", 0.0, 5.0)]
    readings = [
        {
            "station_id": "A",
            "ts": hour(0),
            "radiation": -9999.0,
            "temperature": 0.0,
            "pressure": -9999.0,
        },
        {"station_id": "B", "ts": hour(0), "radiation": 999.0},
        {"station_id": "B", "ts": hour(0), "radiation": 10.0, "temperature": 30.0},
        {"station_id": "C", "ts": hour(0), "radiation": 30.0, "humidity": 101.0},
        {"station_id": "D", "ts": hour(1), "radiation": 5000.0},
        {"station_id": "unlisted", "ts": hour(2), "radiation": 1.0},
    ]
    weather_df = make_df(spark, "weather_readings", numbered(readings, "reading_id"))
    repaired_df = repair_weather(
        weather_df,
        make_df_from_tuples(
            spark, "station_id string, lat double, lon double", stations
        ),
        n_neighbors=2,
    )
    assert repaired_df.columns == [*weather_df.columns, "filled_measures"]
    assert collect_sorted(
        repaired_df,
        "hour(ts)",
        "station_id",
        "radiation",
        "temperature",
        "pressure",
        "filled_measures",
    ) == [
        (0, "A", 20, 0, -9999, ["radiation"]),
        (0, "B", 10, 30, None, []),
        (0, "C", 30, 15, None, ["temperature"]),
        (0, "D", 30, 0, None, ["radiation", "temperature"]),
        *((1, station_id, None, None, None, []) for station_id in "ABC"),
        (1, "D", 5000, None, None, []),
    ]


def test_preparation_retains_more_rows_with_repaired_weather(spark):
    data_dir = get_data_dir("sf0.01")
    baseline_count = (
        preparation.prepared_plant_hours(spark, data_dir)
        .select("row_id")
        .distinct()
        .count()
    )
    assert (
        preparation.prepare_on_repaired_weather(spark, data_dir)
        .groupBy()
        .sum("n_rows")
        .first()[0]
        > baseline_count
    )
