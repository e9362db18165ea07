"""Test the side outputs written by the built-in queries and the Bloom filter that reduces their shuffle volume."""

from pathlib import Path

import pytest

from sunfleet.operators.bloom import apply_bloom_filter
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import summarize
from sunfleet.queries import history, serving, training
from sunfleet.sources.tables import read_table
from tests.builders import hour, numbered
from tests.support import (
    assert_same_rows,
    get_data_dir,
    read_csv_folder,
    collect_sorted,
)


@pytest.fixture
def run(spark):
    def run_and_locate_output(query, label: str):
        checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
        existing_dirs = set(checkpoint_dir.glob(f"{label}-*"))
        result = query(spark, get_data_dir("sf0.001"))
        (output_dir,) = set(checkpoint_dir.glob(f"{label}-*")) - existing_dirs
        return result, str(output_dir)

    return run_and_locate_output


def test_writes_eligible_rows(spark, run):
    eligibility_df, path = run(history.training_eligibility, "eligible_rows")
    expected = collect_sorted(
        eligibility_df.where("status = 'eligible'"), "plant_id", "n_usable"
    )
    assert (
        collect_sorted(spark.read.parquet(path).groupBy("plant_id").count())
        == expected
        != []
    )


def test_writes_fold_membership(spark, run):
    folds_df, path = run(history.expanding_folds, "fold_membership")
    membership_df = spark.read.parquet(path).selectExpr(
        "*", "explode(sequence(0, 4)) AS fold_no"
    )
    count_exprs = (
        "count_if(fits_from_fold <= fold_no)",
        "count_if(validates_fold = fold_no)",
    )
    expected = collect_sorted(folds_df, "plant_id", "fold_no", "n_fit", "n_valid")
    assert (
        collect_sorted(summarize(membership_df, ["plant_id", "fold_no"], *count_exprs))
        == expected
        != []
    )


def test_writes_training_means(spark, run):
    imputed_df, path = run(history.impute_with_training_means, "training_means")
    mean_exprs = (f"avg({name}) AS {name}_mean" for name in ("temperature", "humidity"))
    assert_same_rows(
        spark.read.parquet(path),
        summarize(imputed_df.where("split_name = 'train'"), ["plant_id"], *mean_exprs),
    )


def test_writes_feature_selections(spark, run):
    selections_df, path = run(serving.select_features, "feature_selections")
    assert_same_rows(spark.read.parquet(path), selections_df)


def test_writes_missing_value_counts_for_selected_features(spark, run):
    values_df, path = run(serving.apply_feature_selection, "feature_selection")
    missing_counts = read_csv_folder(Path(path, "gaps")).merge(
        serving.select_features(spark, get_data_dir("sf0.001")).toPandas()
    )
    assert (
        missing_counts.n_absent.sum()
        == (missing_counts.n_rows * missing_counts.n_selected).sum() - values_df.count()
        > 0
    )


def test_writes_fold_scores_for_forest_grid_search(spark, run):
    grid_df, path = run(training.tune_forest_grid, "fold_scores")
    group_keys = [
        "plant_id",
        *(f"int(params['{name}']) AS {name}" for name in ("max_depth", "n_trees")),
    ]
    mean_scores_df = summarize(
        spark.read.parquet(path), group_keys, "sum(valid_r2) / 5 AS mean_r2"
    )
    assert_same_rows(mean_scores_df, grid_df.select(*mean_scores_df.columns))


@pytest.mark.parametrize(("max_bytes", "most_strays"), [(2**27, 0.01), (2**13, 0.4)])
def test_bloom_filter_keeps_all_matches_and_limits_false_positives(
    spark, monkeypatch, max_bytes, most_strays
):
    monkeypatch.setattr("sunfleet.operators.bloom.MAX_FILTER_BYTES", max_bytes)
    df = spark.range(200_000).selectExpr(
        "string(id % 1000) AS plant_id", "int(id DIV 1000) AS day"
    )
    lookup = Lookup.of(
        df.where("day < 20").selectExpr("plant_id", "bigint(day) AS day")
    )
    counts_by_match = dict(
        collect_sorted(
            summarize(
                apply_bloom_filter(df, lookup, df.columns), ["day < 20"], "count(*)"
            )
        )
    )
    assert counts_by_match[True] == 20_000
    assert counts_by_match[False] < most_strays * 180_000
