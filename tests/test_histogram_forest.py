"""Tests for histogram-based forest training on fleets too large to cache."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import RandomForestRegressor

from sunfleet.columns import FEATURES
from sunfleet.models.cart import grow_forest
from sunfleet.models.data import TrainingData
from sunfleet.models.fleet_forest import FleetForest
from sunfleet.models.forests import bootstrap_weights
from sunfleet.models.histogram_forest import grow_histogram_forest
from sunfleet.models.model import build_feature_matrix
from tests.builders import make_df, numbered, make_plant_hours
from tests.support import assert_same_rows


def test_histogram_forest_matches_exact_forest_on_low_cardinality_features(
    spark, monkeypatch
):
    monkeypatch.setattr("sunfleet.models.histogram_forest._NODES_PER_PASS", 20)
    rng, n_rows = np.random.default_rng(0), 5000
    columns = {
        name: rng.integers(0, 9, n_rows) / 8
        for name in ("radiation", "temperature", "humidity", "hour_cos")
    }
    month = rng.integers(0, 13, n_rows)
    row_seeds = rng.integers(-(2**63), 2**63, n_rows)
    signal = columns["radiation"] * (1 - columns["temperature"] / 2) + (month == 2) / 2
    label = np.rint(1024 * (signal + rng.random(n_rows) / 10)) / 1024
    table = pa.table(columns | {"month": month, "label": label, "draw": row_seeds})

    forest = grow_histogram_forest(
        spark.createDataFrame(table).repartition(3), FEATURES, 3, 4, seed=7
    )
    matrix = build_feature_matrix(table, FEATURES, None)
    weights = bootstrap_weights(row_seeds, 3, seed=7)
    (trees,) = forest.parts
    assert list(trees.weight[trees.roots]) == list(weights.sum(axis=1))
    assert FEATURES.index("month_2") in trees.feature
    assert forest.leaf_values(matrix) == pytest.approx(
        grow_forest(matrix, label, weights, 4).leaf_values(matrix)
    )


def test_large_fleet_is_fitted_without_caching_rows(spark, tmp_path, monkeypatch):
    null_humidity_rows = (
        {**row, "humidity": None} for row in make_plant_hours("no humidity", 400)
    )
    history = numbered([*make_plant_hours("large", 900, peak=30), *null_humidity_rows])
    data = TrainingData.build(make_df(spark, "plant_hours", history))
    monkeypatch.delattr(RandomForestRegressor, "_create_model")
    first_model, second_model = (
        FleetForest.fit(
            replace(data, rows=data.rows.repartition(count)), 3, 5, max_cached_rows=100
        )
        for count in (2, 7)
    )
    predictions_df = first_model.predict(data.test_rows)
    for _, rows in predictions_df.toPandas().groupby("plant_id"):
        assert (
            (rows.predicted - rows.generation) ** 2
        ).mean() < 0.1 * rows.generation.var()

    second_model.save(str(tmp_path))
    assert_same_rows(
        FleetForest.load(spark, str(tmp_path)).predict(data.test_rows), predictions_df
    )
