"""Tests for time-based splits, feature scaling, user-defined pipeline steps and approximate profiling."""

import math
import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline

from sunfleet.columns import FEATURES
from sunfleet.errors import NotFittedError
from sunfleet.models.data import TrainingData
from sunfleet.operators import profiles, steps
from sunfleet.operators.features import HOUR_SINE
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.quality import split_by_range
from sunfleet.operators.scaling import fit_scalers, scale
from sunfleet.operators.splits import TimeSplit, fold_summary, split_timeline
from sunfleet.queries import history
from tests.builders import (
    make_df,
    hour,
    numbered,
    make_plant_hours,
    make_df_from_tuples,
)
from tests.support import assert_same_rows, get_data_dir, collect_sorted


def make_plants_with_sizes(spark, *sizes: int):
    return make_df(
        spark,
        "plant_hours",
        numbered([row for size in sizes for row in make_plant_hours(str(size), size)]),
    )


def test_holdout_sizes(spark):
    timeline_df = split_timeline(
        TimeSplit().apply(make_plants_with_sizes(spark, 1, 15, 20, 21))
    )
    assert collect_sorted(timeline_df, "plant_id", "split_name", "n_rows") == [
        ("1", "test", 1),
        ("15", "test", 3),
        ("15", "train", 12),
        ("20", "test", 4),
        ("20", "train", 16),
        ("21", "test", 5),
        ("21", "train", 16),
    ]


def test_fold_sizes(spark):
    folds_df = fold_summary(
        TimeSplit(n_folds=5).fold_rows(make_plants_with_sizes(spark, 7, 20))
    )
    assert collect_sorted(folds_df, "plant_id", "n_fit", "n_valid") == [
        ("20", n_fit, 2) for n_fit in (6, 8, 10, 12, 14)
    ]


@pytest.mark.parametrize("rows_per_sort", [1, 40, 10_000])
def test_split_boundaries_break_timestamp_ties_by_row_id(spark, rows_per_sort):
    rng = random.Random(3)
    keys = {
        (hour(rng.choice([0, 1, 1, 1, 1, 30])), rng.randrange(-(2**bits), 2**bits))
        for bits in (9, 30, 62) * 100
    }
    df = make_df_from_tuples(
        spark,
        "plant_id string, ts timestamp_ntz, row_id bigint",
        [("A", *key) for key in keys],
    )
    split = TimeSplit(0.3, n_folds=2, rows_per_sort=rows_per_sort)
    n_train = len(keys) * 7 // 10
    segment_starts = [
        n_train - remaining_folds * (n_train // 3) for remaining_folds in (2, 1, 0)
    ]
    ranked_keys = list(enumerate(sorted(keys)))
    assert collect_sorted(split.apply(df), "ts", "row_id", "segment") == [
        (*key, sum(rank >= start for start in segment_starts))
        for rank, key in ranked_keys
    ]
    assert collect_sorted(split.numbered(df), "ts", "row_id", "seq_no") == [
        (*key, rank) for rank, key in ranked_keys
    ]


@pytest.mark.parametrize(
    "arguments", [{"test_share": 0}, {"test_share": 1}, {"n_folds": -1}]
)
def test_time_split_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError, match="a split needs"):
        TimeSplit(**arguments)


def test_scaling_does_not_clip_and_requires_fitted_scaler(spark):
    schema = "plant_id string, ts timestamp_ntz, wide double, flat double, blank double"
    feature_names = [
        "wide",
        "flat",
        "blank",
    ]
    train_df = make_df_from_tuples(
        spark, schema, [("A", hour(0), 10, 3, None), ("A", hour(1), 20, 3, None)]
    )
    scalers = Lookup.of(fit_scalers(train_df, feature_names))
    assert collect_sorted(
        scale(
            make_df_from_tuples(spark, schema, [("A", hour(2), 25, 4, 1)]),
            scalers,
            feature_names,
        ),
        *feature_names,
    ) == [(1.5, 1.0, None)]
    with pytest.raises(SparkRuntimeException, match="no scaler was fitted for plant B"):
        scale(
            make_df_from_tuples(spark, schema, [("B", hour(2), 25, 4, 1)]),
            scalers,
            feature_names,
        ).collect()


def test_holdout_rows_do_not_leak_into_scaler_ranges(spark):
    rows = numbered(make_plant_hours("A", 50))
    rows_with_outliers = [
        *rows[:40],
        *({**row, "radiation": 4999.0, "generation": 99.0} for row in rows[40:]),
    ]
    scaler_dfs = (
        TrainingData.build(make_df(spark, "plant_hours", dataset)).scalers.table
        for dataset in (rows, rows_with_outliers)
    )
    assert_same_rows(*(df.selectExpr("inline(ranges)") for df in scaler_dfs))


def test_user_defined_steps_add_features_to_training_data(spark):
    pipeline = Pipeline(
        stages=[steps.RowStep(HOUR_SINE), steps.standardizer("radiation")]
    )
    data = TrainingData.build(
        make_plants_with_sizes(spark, 60),
        steps=pipeline,
        features=[*FEATURES, "hour_sin", "radiation_z"],
    )
    pdf = data.scaled().toPandas()
    assert list(pdf.hour_sin) == pytest.approx(
        [(math.sin(math.pi * ts.hour / 12) + 1) / 2 for ts in pdf.ts]
    )
    assert list(pdf.radiation_z) == pytest.approx(list(pdf.radiation))


def test_unfitted_step_raises_on_transform(spark):
    with pytest.raises(NotFittedError):
        steps.training_mean_imputer().transform(make_plants_with_sizes(spark, 3))


@pytest.fixture(scope="module")
def sample(spark):
    return history.read_plant_history(spark, get_data_dir("sf0.01"))


def test_every_row_is_either_accepted_or_quarantined(sample):
    accepted_df, quarantined_df = split_by_range(sample)
    assert not quarantined_df.isEmpty()
    assert_same_rows(
        accepted_df.select("row_id").union(quarantined_df.select("row_id")),
        sample.select("row_id"),
    )


def assert_near_percentile(values, estimate, percentile: int) -> None:
    assert (values == estimate).any()
    assert (values < estimate).sum() <= len(values) * (percentile + 1) / 100 + 1
    assert (values <= estimate).sum() >= len(values) * (percentile - 1) / 100 - 1


def test_approx_quantile_rank_error_is_within_one_percent(spark, sample):
    history_by_plant = dict(list(sample.toPandas().groupby("plant_id")))
    estimates = history.approx_measure_quantiles(
        spark, get_data_dir("sf0.01")
    ).collect()
    measures = ["generation", "radiation", "temperature", "humidity"]
    assert len(estimates) == 5 * sum(
        pdf[measures].notna().any().sum() for pdf in history_by_plant.values()
    )
    for row in estimates:
        values = history_by_plant[row.plant_id][row.measure_name].dropna()
        assert row.n_values == len(values)
        assert_near_percentile(values, row.estimate, row.pct)


def test_approx_holdout_cutoffs_are_close_to_exact(spark):
    timestamps_by_plant = (
        history.read_usable_history(spark, get_data_dir("sf0.01"))
        .toPandas()
        .groupby("plant_id")
        .ts
    )
    cutoffs = history.approx_holdout_cutoff(spark, get_data_dir("sf0.01")).collect()
    assert len(cutoffs) == len(timestamps_by_plant)
    for row in cutoffs:
        timestamps = timestamps_by_plant.get_group(row.plant_id)
        assert (row.n_rows, row.n_train, row.n_test) == (
            len(timestamps),
            (timestamps <= row.cutoff_ts).sum(),
            (timestamps > row.cutoff_ts).sum(),
        )
        assert_near_percentile(timestamps, row.cutoff_ts, 80)


def test_coverage_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(200_000).selectExpr(
        "string(id % 300) AS plant_id",
        "TIMESTAMP_NTZ '2023-01-31 00:00:00' + (id div 300) * INTERVAL 1 HOUR AS ts",
    )
    baseline, with_duplicates = (
        collect_sorted(profiles.monthly_coverage(input_df))
        for input_df in (df, df.union(df).repartition(5))
    )
    assert [
        (month, 2 * n_rows, *estimates) for month, n_rows, *estimates in baseline
    ] == with_duplicates
    for _, n_rows, n_plants, n_plant_hours in baseline:
        assert (n_plants, n_plant_hours) == pytest.approx((300, n_rows), rel=0.03)
