"""Efficiency and edge case tests for the similar-hours nearest neighbor search."""

import numpy as np
import pytest

from sunfleet.models import similar_hours
from sunfleet.models.family import Sample
from tests.test_plant_failures import brute_force_knn_predict


def test_predict_grid_reuses_one_neighbor_search_for_all_k(monkeypatch):
    rng, search_calls = np.random.default_rng(0), []
    x_train = rng.random((16, 900)).round(1)
    x_query = rng.random((16, 50)).round(1)
    label = rng.random(900)
    monkeypatch.setattr(
        similar_hours, "_boxes", lambda _, hours: search_calls.append(hours) or [hours]
    )
    sample = Sample(x_train, label, np.zeros(900), np.zeros(900))
    predictions = list(similar_hours.similar_hours().predict_grid(sample, x_query))
    assert predictions == [
        pytest.approx(brute_force_knn_predict(x_train, label, x_query, k))
        for k in (5, 10, 20)
    ]
    assert len(search_calls) == 1


@pytest.mark.parametrize(("start", "step"), [(0, 1 / 32), (0, 1e-5), (1e7, 0.1)])
def test_rounding_in_candidate_selection_does_not_change_neighbors(start, step):
    rng = np.random.default_rng(1)
    (x_train, x_query), label = start + step * rng.integers(
        0, 6, (2, 16, 500)
    ), rng.random(500)
    predictions = similar_hours.SimilarHours.fit(x_train, label, 5).predict(x_query)
    assert predictions == pytest.approx(
        brute_force_knn_predict(x_train, label, x_query, 5)
    )


def test_training_rows_with_missing_features_rank_last_in_time_order():
    x_train = np.random.default_rng(2).random((16, 300))
    x_train[1, :-2] = np.nan
    model = similar_hours.SimilarHours.fit(x_train, np.arange(300.0), 4)
    assert model.predict(x_train[:, -2:]).tolist() == [(0 + 1 + 298 + 299) / 4] * 2
