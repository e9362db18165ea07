"""Queries that validate, profile, clean, split and scale the plants' hourly history."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession

from sunfleet.columns import FEATURES
from sunfleet.models.data import TrainingData
from sunfleet.models.store import ModelStore
from sunfleet.operators import features, profiles, quality, splits, steps
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.splits import N_FOLDS, TimeSplit
from sunfleet.session import run_concurrently
from sunfleet.sources.tables import read_table
from sunfleet.workspace import new_temp_path


def read_plant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plant_hours")


def read_usable_history(
    spark: SparkSession, data_dir: str, *measures: str
) -> DataFrame:
    """Read the key columns and the given measures for rows that have both radiation and generation."""
    return splits.filter_usable_rows(read_plant_history(spark, data_dir)).selectExpr(
        "row_id", "plant_id", "ts", *measures
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's data quality status, with a violation count per check."""
    return quality.quality_report(read_plant_history(spark, data_dir))


def quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per data quality issue for each plant that fails validation."""
    return quality.list_issues(quality_report(spark, data_dir))


def duplicate_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the duplicate timestamps that fail validation, distinguishing exact duplicates from conflicting values."""
    return quality.find_duplicate_hours(read_plant_history(spark, data_dir))


def quarantine_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows with out-of-range values, write the rest as accepted, and return one row per invalid value."""
    output_dir = new_temp_path(spark, "range_check")
    valid_df, invalid_df = quality.split_by_range(read_plant_history(spark, data_dir))
    run_concurrently(
        spark,
        lambda: valid_df.write.parquet(f"{output_dir}/accepted"),
        lambda: invalid_df.write.parquet(f"{output_dir}/quarantine"),
    )
    quarantine_df = spark.read.schema(invalid_df.schema).parquet(
        f"{output_dir}/quarantine"
    )
    return quarantine_df.selectExpr("*", "inline(issues)").selectExpr(
        "row_id", "column_name", "plant_id", "ts", "issue", "bad_value", "limit_value"
    )


def training_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each plant's data quality and row count, write the eligible plants' usable rows and return the statuses."""
    history_df = read_plant_history(spark, data_dir)
    eligibility = Lookup.of(quality.check_eligibility(history_df))
    eligible_df = eligibility.where("status = 'eligible'").attach(
        splits.filter_usable_rows(history_df), ["plant_id"], "left_semi"
    )
    eligible_df.write.parquet(new_temp_path(spark, "eligible_rows"))
    return eligibility.table


def daily_plant_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each plant's history into a gap-filled daily time series."""
    return profiles.daily_sums(read_plant_history(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate percentiles of each plant's measures."""
    return profiles.measure_quantiles(read_plant_history(spark, data_dir))


def approx_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of plants and plant-hours for each month of the history."""
    return profiles.monthly_coverage(read_plant_history(spark, data_dir))


def approx_holdout_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's test set cutoff: the approximate 80th percentile timestamp of its usable rows."""
    return profiles.holdout_cutoffs(read_usable_history(spark, data_dir))


def clean_plant_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the history into the label and the 16 model features."""
    return features.clean_history(read_plant_history(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each plant's usable rows chronologically and assign the last 20% to the test set."""
    numbered_df = TimeSplit().numbered(read_usable_history(spark, data_dir))
    return numbered_df.selectExpr("row_id", "plant_id", "ts", "seq_no", "split_name")


def split_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end of each plant's training and test periods."""
    return splits.split_timeline(
        TimeSplit().apply(read_usable_history(spark, data_dir))
    )


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each training row's fit and validation fold assignments, and summarize the five expanding-window folds."""
    path = new_temp_path(spark, "fold_membership")
    folds_df = TimeSplit(n_folds=N_FOLDS).fold_rows(
        read_usable_history(spark, data_dir, "generation")
    )
    membership_df = folds_df.selectExpr(
        "row_id",
        "plant_id",
        "ts",
        "generation",
        "segment",
        "nullif(segment, 0) - 1 AS validates_fold",
        f"nullif(segment, {N_FOLDS}) AS fits_from_fold",
    )
    membership_df.write.parquet(path)
    return splits.fold_summary(spark.read.schema(membership_df.schema).parquet(path))


def impute_with_training_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing weather values with means computed from the training rows only, and save those means."""
    split_df = TimeSplit().apply(
        read_usable_history(spark, data_dir, "temperature", "humidity")
    )
    imputer = steps.training_mean_imputer().fit(split_df)
    imputer.learned.table.write.parquet(new_temp_path(spark, "training_means"))
    return imputer.transform(split_df).selectExpr(
        "row_id", "plant_id", "split_name", "temperature", "humidity", "n_filled"
    )


def custom_transformer_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-stage pipeline: stateless sine encoding of the hour, then a radiation standardizer fitted per plant."""
    split_df = TimeSplit().apply(read_usable_history(spark, data_dir, "radiation"))
    pipeline = Pipeline(
        stages=[steps.RowStep(features.HOUR_SINE), steps.standardizer("radiation")]
    )
    return (
        pipeline.fit(split_df)
        .transform(split_df)
        .selectExpr("row_id", "plant_id", "split_name", "hour_sin", "radiation_z")
    )


def fit_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each plant's scaler on its training rows, save the scalers and return the feature ranges."""
    scalers_df = TrainingData.build(read_plant_history(spark, data_dir)).scalers.table
    ModelStore(spark, new_temp_path(spark, "models")).save(scalers_df)
    return scalers_df.selectExpr("plant_id", "inline(ranges)").drop("mean")


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model-ready training and test rows, min-max scaled with each plant's training ranges."""
    scaled_df = TrainingData.build(read_plant_history(spark, data_dir)).scaled()
    return scaled_df.selectExpr(
        "row_id", "plant_id", "split_name", "generation", *FEATURES
    )
