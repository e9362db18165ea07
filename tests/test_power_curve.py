"""Tests for fitting power curves across multiple folds and candidates at once, using synthetic data."""

from collections import defaultdict
from statistics import mean, median

import pytest

from sunfleet.models import power_curve
from sunfleet.models.data import TrainingData
from sunfleet.models.family import TASK_KEYS
from sunfleet.models.power_curve import PowerCurve
from sunfleet.operators.relational import summarize
from sunfleet.operators.splits import TimeSplit
from tests.builders import (
    make_df,
    hour,
    numbered,
    make_plant_hours,
    make_df_from_tuples,
)
from tests.support import collect_sorted

BAND_COUNTS = (3, 7)
TASK_SCHEMA = "plant_id string, fold_no int, candidate int"


@pytest.fixture(scope="module")
def data(spark) -> TrainingData:
    # Plant B's radiation increases every hour, so its upper bands are empty in the early folds.
    rising_radiation_rows = [
        row | {"radiation": 10.0 * i} for i, row in enumerate(make_plant_hours("B", 60))
    ]
    rows = numbered([*make_plant_hours("A", 90), *rising_radiation_rows])
    edge_case_rows = [
        rows[3],
        rows[4] | {"generation": None},
        rows[5] | {"radiation": None},
        rows[6] | {"plant_id": None},
    ]
    rows += [*edge_case_rows, rows[7] | {"row_id": -1, "ts": hour(1)}]
    return TrainingData.build(make_df(spark, "plant_hours", rows), TimeSplit(n_folds=3))


def test_aggregation_input_has_no_duplicates_within_a_partition(
    spark, data, monkeypatch
):
    captured_dfs = []

    def summarize_spy(df, *args):
        captured_dfs.append(df)
        return summarize(df, *args)

    monkeypatch.setattr(power_curve, "summarize", summarize_spy)
    tasks = [
        ("B", fold_no, candidate)
        for fold_no in range(3)
        for candidate in range(len(BAND_COUNTS))
    ]
    PowerCurve(BAND_COUNTS).fit(data, make_df_from_tuples(spark, TASK_SCHEMA, tasks))
    partition_row_ids = collect_sorted(
        captured_dfs[0], "spark_partition_id()", "row_id"
    )
    assert len(partition_row_ids) == len(set(partition_row_ids)) > 0


def test_fits_one_curve_per_plant_fold_and_candidate(spark, data):
    tasks = [
        ("A", 0, 0),
        ("A", 2, 0),
        ("A", 2, 0),
        ("A", 1, 1),
        ("B", 0, 1),
        ("B", 3, 1),
    ]
    invalid_tasks = [(None, 1, 0), ("absent", 1, 0), ("A", None, 0)]
    rows = collect_sorted(
        data.scaled_training_rows(), "plant_id", "segment", "radiation", "generation"
    )
    fitted_df = PowerCurve(BAND_COUNTS).fit(
        data, make_df_from_tuples(spark, TASK_SCHEMA, tasks + invalid_tasks)
    )
    curves = collect_sorted(
        fitted_df, *TASK_KEYS, "arrays[0].values", "arrays[1].values"
    )
    assert [curve[:3] for curve in curves] == sorted(set(tasks))
    for plant_id, fold_no, candidate, radiation, generation in curves:
        n_bands, bands = BAND_COUNTS[candidate], defaultdict(list)
        for x, y in sorted(
            row[2:] for row in rows if row[0] == plant_id and row[1] <= fold_no
        ):
            bands[min(int(round(x * n_bands, 9)), n_bands - 1)].append((x, y))
        assert radiation == pytest.approx(
            [mean(x for x, _ in band) for band in bands.values()]
        )
        assert generation == pytest.approx(
            [median(y for _, y in band) for band in bands.values()]
        )


def test_fit_without_tasks_returns_no_curves(spark, data):
    assert PowerCurve().fit(data, make_df_from_tuples(spark, TASK_SCHEMA, [])).isEmpty()
