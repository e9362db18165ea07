"""Training job: for each plant, validate, clean, split by time, scale, tune each model family, evaluate and save.

The job publishes the CSV reports ``training_results``, ``top_features`` and ``skipped_plants``, plus ``fold_scores``
as Parquet, to ``training`` under the results directory. For CSV input it also writes ``rejected_files``.

If fitting, validating or testing any model fails, only that plant is skipped: nothing is saved for it and its
existing artifacts are left unchanged.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession

from sunfleet.columns import (
    FEATURES,
    MIN_TRAINING_ROWS,
    MODEL_KEY,
    UNUSED_VALUE_COLUMNS,
)
from sunfleet.models.data import TrainingData, materialize_history
from sunfleet.models.family import ModelFamily
from sunfleet.models.forests import DecisionTree, RandomForest
from sunfleet.models.further import with_extra_measures
from sunfleet.models.importance import top_features
from sunfleet.models.search import ModelSearch
from sunfleet.models.store import ModelStore
from sunfleet.operators.features import ExtraFeatures
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.quality import check_eligibility
from sunfleet.operators.relational import summarize, union_all
from sunfleet.operators.splits import N_FOLDS, TimeSplit
from sunfleet.operators.steps import RowStep
from sunfleet.session import run_concurrently
from sunfleet.sinks.reports import RunReports, get_latest_reports, publishing
from sunfleet.sources.history import open_history
from sunfleet.workspace import materialize

JOB = "training"
SKIPPED_SCHEMA = (
    "plant_id string, reason string, model_name string, step string, error string"
)


@dataclass(frozen=True)
class TrainingOptions:
    """Training configuration: model families, folds, features and the minimum number of usable rows per plant.

    If `further_columns` is set, the other numeric columns in each plant's input are also used as features, except
    for `dropped_columns`. List those by standard name, such as ``wind_speed``, or by their header in the source file.
    """

    families: Sequence[ModelFamily] = field(
        default_factory=lambda: (DecisionTree(), RandomForest())
    )
    split: TimeSplit = TimeSplit(n_folds=N_FOLDS)
    min_rows: int = MIN_TRAINING_ROWS
    extra_features: ExtraFeatures = field(default_factory=dict)
    further_columns: bool = False
    dropped_columns: Sequence[str] = UNUSED_VALUE_COLUMNS


def check_plant_eligibility(history_df: DataFrame, options: TrainingOptions) -> Lookup:
    """Return each plant's `status` from the data quality and minimum row count checks."""
    return Lookup.of(
        check_eligibility(history_df, max(options.min_rows, options.split.min_rows))
    )


def start_search(
    history_df: DataFrame,
    eligibility: Lookup,
    options: TrainingOptions,
    refit_all: bool = False,
) -> ModelSearch:
    """Build the training data and hyperparameter search for the eligible plants."""
    eligible_plants = eligibility.where("status = 'eligible'").select("plant_id")
    eligible_df = eligible_plants.attach(history_df, ["plant_id"], "left_semi")
    extra_features = options.extra_features
    pipeline = Pipeline(stages=[RowStep(extra_features)]) if extra_features else None
    extra_columns = [
        name
        for name in UNUSED_VALUE_COLUMNS
        if extra_features and name in eligible_df.columns
    ]
    if options.further_columns:
        eligible_df, extra_columns = with_extra_measures(
            eligible_df, options.dropped_columns
        ), [*extra_columns, "further"]
    data = TrainingData.build(
        materialize_history(eligible_df, *extra_columns),
        options.split,
        steps=pipeline,
        features=[*FEATURES, *extra_features],
    )
    return ModelSearch(data, options.families, refit_all)


def save_best_models(search: ModelSearch, store: ModelStore) -> None:
    """Save each trained plant's scaler together with its best model of each family."""
    store.save_trained(*search.data.for_store(search.scalers, search.models))


def train_eligible(
    history_df: DataFrame,
    eligibility: Lookup,
    store: ModelStore,
    results_dir: str,
    options: TrainingOptions,
    already_trained: Lookup | None = None,
    rejected_files: DataFrame | None = None,
) -> DataFrame:
    """Train like `train`, using precomputed results from `check_plant_eligibility`.

    Report rows for the `already_trained` plants are carried over from the previous run.
    """
    spark = history_df.sparkSession
    search = start_search(history_df, eligibility, options)
    scalers, models = search.data.for_store(search.scalers, search.models)
    skipped_df = union_all(
        [
            eligibility.table.where("status != 'eligible'").selectExpr(
                "plant_id", "status AS reason"
            ),
            search.failures.table.selectExpr(
                "plant_id", "'failed_fit' AS reason", "* EXCEPT (plant_id)"
            ),
        ]
    )
    previous_reports = (
        get_latest_reports(spark, results_dir, JOB) if already_trained else None
    )

    def union_previous_rows(
        df: DataFrame, name: str, file_format: str = "csv"
    ) -> DataFrame:
        if previous_reports is None:
            return df
        return df.unionByName(
            already_trained.attach(
                previous_reports.read(name, df.schema, file_format),
                ["plant_id"],
                "left_semi",
            )
        )

    def write_training_results(reports: RunReports) -> DataFrame:
        feature_counts = replace(search.data.scalers, table=scalers).select(
            "plant_id", "size(ranges) AS n_features"
        )
        results_df = materialize(
            feature_counts.attach(search.test_scores(), ["plant_id"]).selectExpr(
                "plant_id",
                "model_name",
                "n_train + n_test AS n_samples",
                "n_features",
                *(
                    f"int(params['{name}']) AS {name}"
                    for name in ("max_depth", "n_trees")
                ),
                "r2",
                "rmse",
            )
        )
        reports.write_in_order(
            union_previous_rows(results_df, "training_results"),
            "training_results",
            MODEL_KEY,
        )
        return results_df

    def write_fold_scores(reports: RunReports) -> None:
        if options.split.n_folds:
            union_previous_rows(
                search.fold_scores, "fold_scores", "parquet"
            ).write.parquet(f"{reports.folder}/fold_scores")

    with publishing(spark, results_dir, JOB) as reports:
        return run_concurrently(
            spark,
            lambda: write_training_results(reports),
            lambda: write_fold_scores(reports),
            lambda: store.save_trained(scalers, models),
            lambda: reports.write(
                union_previous_rows(top_features(models), "top_features"),
                "top_features",
            ),
            lambda: reports.write(skipped_df, "skipped_plants"),
            lambda: reports.write(rejected_files, "rejected_files"),
        )[0]


def train(
    history_df: DataFrame,
    store: ModelStore,
    results_dir: str,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Train all eligible plants and return each model's selected hyperparameters and test metrics."""
    return train_eligible(
        history_df,
        check_plant_eligibility(history_df, options),
        store,
        results_dir,
        options,
    )


def train_incomplete(
    history_df: DataFrame,
    store: ModelStore,
    results_dir: str,
    options: TrainingOptions = TrainingOptions(),
) -> Lookup:
    """Train only the eligible plants that lack a loadable scaler or model, e.g. to resume an interrupted run.

    Returns each eligible plant with its `outcome`: ``kept`` or ``trained``. The reports cover plants from both runs.
    """
    eligibility, artifacts = run_concurrently(
        history_df.sparkSession,
        lambda: check_plant_eligibility(history_df, options),
        store.load_all,
    )
    stored_models_df = artifacts.models.names.within(
        artifacts.scalers, ["plant_id"]
    ).table
    matching_models_df = stored_models_df.where(
        stored_models_df.model_name.isin([family.name for family in options.families])
    )
    outcomes = Lookup.of(
        eligibility.table.join(
            summarize(matching_models_df, ["plant_id"], "count(*) AS n_models"),
            "plant_id",
            "left",
        ).selectExpr(
            "plant_id",
            "status",
            f"if(n_models = {len(options.families)}, 'kept', 'trained') AS outcome",
        )
    )
    is_already_trained = "status = 'eligible' AND outcome = 'kept'"
    train_eligible(
        history_df,
        outcomes.where(f"NOT ({is_already_trained})"),
        store,
        results_dir,
        options,
        outcomes.where(is_already_trained),
    )
    return outcomes.where("status = 'eligible'").select("plant_id", "outcome")


def run_training(
    spark: SparkSession,
    history_location: str,
    store_path: str,
    results_dir: str,
    options: TrainingOptions = TrainingOptions(),
    input_format: str = "parquet",
) -> DataFrame:
    """Train like `train`, reading the history from `history_location` and saving the models to `store_path`."""
    history = open_history(spark, history_location, input_format)
    store = ModelStore(spark, store_path)
    eligibility = check_plant_eligibility(history.rows, options)
    return train_eligible(
        history.rows,
        eligibility,
        store,
        results_dir,
        options,
        rejected_files=history.rejected_files,
    )
