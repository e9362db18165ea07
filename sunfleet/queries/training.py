"""Model training and hyperparameter tuning on plant history."""

from pyspark.sql import DataFrame, SparkSession

from sunfleet.columns import (
    COLUMN_PREFIX,
    FOREST_MODEL,
    MIN_TRAINING_ROWS,
    MODEL_KEY,
    TREE_MODEL,
    UNUSED_VALUE_COLUMNS,
)
from sunfleet.functions.statistics import regression_metrics
from sunfleet.models.boosting import GradientBoosting, learning_curves
from sunfleet.models.data import TrainingData
from sunfleet.models.family import ModelFamily
from sunfleet.models.fleet_forest import FleetForest
from sunfleet.models.forests import DecisionTree, RandomForest
from sunfleet.models.further import with_extra_measures
from sunfleet.models.importance import further_importance
from sunfleet.models.level_wise import best_splits, node_depth_sql
from sunfleet.models.power_curve import PowerCurve
from sunfleet.models.ridge import Ridge
from sunfleet.models.scoring import build_scorer
from sunfleet.models.search import ModelSearch
from sunfleet.models.similar_hours import similar_hours
from sunfleet.models.store import ModelStore
from sunfleet.operators.forecasts import hourly_baseline
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import summarize, union_all
from sunfleet.operators.splits import N_FOLDS, TimeSplit
from sunfleet.plans import experiments, training
from sunfleet.plans.evaluation import evaluate, run_evaluation, write_reports
from sunfleet.plans.prediction import run_prediction
from sunfleet.plans.refresh import MergedHistory
from sunfleet.plans.retraining import retrain_on_delivery
from sunfleet.queries.history import read_plant_history, read_usable_history
from sunfleet.queries.preparation import get_raw_input_paths
from sunfleet.sinks.reports import get_latest_reports
from sunfleet.sources.history import read_history
from sunfleet.sources.tables import read_table, table_path
from sunfleet.workspace import new_temp_path


def _create_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, new_temp_path(spark, "models"))


def _run_model_search(
    spark: SparkSession, data_dir: str, family: ModelFamily, refit_all: bool = False
) -> ModelSearch:
    """Run a model family's grid search on the eligible plants, skipping cross-validation for a single candidate."""
    history = read_plant_history(spark, data_dir)
    options = training.TrainingOptions(
        [family], TimeSplit(n_folds=N_FOLDS if len(family.grid) > 1 else 0)
    )
    return training.start_search(
        history, training.check_plant_eligibility(history, options), options, refit_all
    )


def _run_and_store_search(
    spark: SparkSession, data_dir: str, family: ModelFamily, refit_all: bool = False
) -> ModelSearch:
    search = _run_model_search(spark, data_dir, family, refit_all)
    training.save_best_models(search, _create_model_store(spark))
    return search


def train_fleet_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return the selected model size and test metrics for each plant's tree and forest."""
    output_dir = new_temp_path(spark, "training")
    return training.run_training(
        spark, table_path(data_dir, "plant_hours"), f"{output_dir}/models", output_dir
    )


def train_from_prepared_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on CSV files containing each plant's full history."""
    input_path = table_path(data_dir, "history_files")
    output_dir = new_temp_path(spark, "training")
    return training.run_training(
        spark, input_path, f"{output_dir}/models", output_dir, input_format="csv"
    )


def train_with_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with each plant file's extra columns as features, and return their importance with the test metrics."""
    history = read_history(spark, table_path(data_dir, "history_files"), "csv")
    store = _create_model_store(spark)
    output_dir = new_temp_path(spark, "training")
    results = training.train(
        history, store, output_dir, training.TrainingOptions(further_columns=True)
    )
    artifacts = store.load_all()
    scores = write_reports(evaluate(history, artifacts), output_dir).scores
    return (
        results.select(*MODEL_KEY, "n_samples", "n_features")
        .join(further_importance(artifacts.models.rows), list(MODEL_KEY))
        .join(scores.select(*MODEL_KEY, "r2", "rmse"), list(MODEL_KEY))
    )


def own_column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training min, max and mean of each extra feature column in each plant's history file."""
    history = with_extra_measures(
        read_history(spark, table_path(data_dir, "history_files"), "csv"),
        UNUSED_VALUE_COLUMNS,
    )
    ranges = TrainingData.build(history).scalers.table.selectExpr(
        "plant_id", "inline(ranges)"
    )
    extra_ranges = ranges.where(f"startswith(feature, '{COLUMN_PREFIX}')")
    return extra_ranges.selectExpr(
        "plant_id",
        f"substr(feature, {len(COLUMN_PREFIX) + 1}) AS title",
        "lo",
        "hi",
        "mean",
    )


def train_with_plant_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a decision tree and a similar-hours model. The latter fails if a weather feature is entirely missing.

    Returns each plant's status for this run and the models stored for it afterwards.
    """
    store = _create_model_store(spark)
    output_dir = new_temp_path(spark, "training")
    families = [similar_hours(), DecisionTree()]
    results = training.train(
        read_plant_history(spark, data_dir),
        store,
        output_dir,
        training.TrainingOptions(families),
    )
    skipped = get_latest_reports(spark, output_dir, training.JOB).read(
        "skipped_plants", training.SKIPPED_SCHEMA
    )
    rmse_template = "max(if(model_name = '{0}', rmse, NULL)) AS {0}_rmse"
    trained = summarize(
        results,
        ["plant_id"],
        "'trained' AS status",
        *(rmse_template.format(family.name) for family in families),
    )
    untrained = skipped.selectExpr(
        "plant_id", "if(reason = 'failed_fit', 'failed_model', reason) AS status"
    )
    plants = union_all([trained, untrained])
    rmse_columns = trained.columns[2:]
    model_aggs = (
        "sort_array(collect_set(model_name)) AS names",
        "int(max(params['n_similar'])) AS n_similar",
    )
    plant_summary = plants.join(
        summarize(store.load_all().models.rows, ["plant_id"], *model_aggs),
        "plant_id",
        "left",
    )
    return plant_summary.selectExpr(
        "plant_id",
        "status",
        "coalesce(names, array()) AS model_names",
        "n_similar",
        *rmse_columns,
    )


def raw_files_to_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw input files into the stored history, then retrain and evaluate the affected plants."""
    output_dir = new_temp_path(spark, "retraining")
    history = MergedHistory(spark, f"{output_dir}/history")
    store = ModelStore(spark, f"{output_dir}/models")
    history.replace_hours(read_plant_history(spark, data_dir))
    plants = retrain_on_delivery(
        spark, *get_raw_input_paths(data_dir), history, store, output_dir
    )
    rmse_columns = (f"{name}_rmse" for name in (TREE_MODEL, FOREST_MODEL))
    return plants.select(
        "plant_id",
        "n_delivered",
        "n_rows",
        "n_usable",
        "status",
        "n_test",
        *rmse_columns,
    )


def power_curve_train_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, save and evaluate a power curve per eligible plant, then use it to score the new weather rows."""
    search = _run_model_search(spark, data_dir, PowerCurve())
    store = _create_model_store(spark)
    training.save_best_models(search, store)
    run_evaluation(
        spark,
        table_path(data_dir, "plant_hours"),
        store.path,
        new_temp_path(spark, "evaluation"),
    )
    scoring_path = table_path(data_dir, "scoring_rows")
    output_dir = new_temp_path(spark, "prediction")
    predictions = run_prediction(
        spark, scoring_path, store.path, output_dir, model_name=PowerCurve.name
    )
    best_candidates = search.candidates.where("is_best").selectExpr(
        "plant_id", "int(params['n_bands']) AS n_bands", "mean_r2"
    )
    enriched_predictions = Lookup.of(best_candidates).attach(predictions, ["plant_id"])
    return enriched_predictions.select(
        "row_id", "plant_id", "ts", "n_bands", "mean_r2", "predicted"
    )


def train_store_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job, then score the new weather rows with the saved models."""
    output_dir = new_temp_path(spark, "training")
    training.run_training(
        spark, table_path(data_dir, "plant_hours"), f"{output_dir}/models", output_dir
    )
    return run_prediction(
        spark, table_path(data_dir, "scoring_rows"), f"{output_dir}/models", output_dir
    )


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train only the eligible plants whose stored artifacts are incomplete, then evaluate the updated model store."""
    history = read_plant_history(spark, data_dir)
    output_dir = new_temp_path(spark, "training")
    store = ModelStore(spark, f"{output_dir}/models")
    store.apply_saves(
        read_table(spark, data_dir, "stored_scalers"),
        read_table(spark, data_dir, "stored_models"),
    )
    outcomes = training.train_incomplete(history, store, output_dir)
    scores = evaluate(
        outcomes.attach(history, ["plant_id"], "left_semi"), store.load_all()
    ).scores
    return outcomes.attach(
        scores.where(f"model_name IN ('{TREE_MODEL}', '{FOREST_MODEL}')"), ["plant_id"]
    ).selectExpr("plant_id", "model_name", "outcome", "n_test", "rmse")


def best_first_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best root split (feature and threshold) for each plant's generation, regardless of row count."""
    data = TrainingData.build(read_plant_history(spark, data_dir))
    train_df = data.scaled_training_rows().selectExpr(
        "*", "1 AS weight", "generation AS label"
    )
    return best_splits(train_df, ["plant_id"], data.features, data.largest).selectExpr(
        "plant_id",
        "feature",
        "threshold",
        "below.weight AS n_left",
        "above.weight AS n_right",
        "below.node_value AS left_mean",
        "above.node_value AS right_mean",
        "gain",
    )


def fit_plant_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a depth-5 tree per eligible plant and return its nodes (root is 1; k has children 2k and 2k + 1)."""
    models = _run_and_store_search(spark, data_dir, DecisionTree(depths=[5])).models
    return models.selectExpr("plant_id", "inline(nodes)").selectExpr(
        "plant_id",
        "node + 1 AS node_id",
        f"{node_depth_sql('node')} AS depth",
        "feature",
        "threshold",
        "weight AS n_rows",
        "node_value",
    )


def fit_plant_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a random forest (20 trees, depth 10) per eligible plant, and return its test set predictions."""
    search = _run_and_store_search(
        spark, data_dir, RandomForest(depths=[10], sizes=[20])
    )
    predictions = build_scorer(search.data, search.models).predict(
        search.data.test_rows, "row_id", "ts", "generation"
    )
    return predictions.selectExpr(
        "row_id", "plant_id", "ts", "generation AS actual", "predicted"
    )


def tune_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-fold scores for each tree depth. The best model is refitted and saved."""
    search = _run_and_store_search(spark, data_dir, DecisionTree())
    ranking = search.candidates.selectExpr(
        "plant_id", "candidate", "mean_r2", "is_best"
    )
    return search.fold_scores.join(ranking, ["plant_id", "candidate"]).selectExpr(
        "plant_id",
        "int(params['max_depth']) AS max_depth",
        "fold_no",
        "n_fit",
        "n_valid",
        "fit_r2",
        "valid_r2",
        "mean_r2",
        "is_best",
    )


def tune_forest_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each plant's 36 random forest candidates, saving the fold scores and the refitted best model."""
    search = _run_and_store_search(spark, data_dir, RandomForest())
    search.fold_scores.write.parquet(new_temp_path(spark, "fold_scores"))
    return search.candidates.selectExpr(
        "plant_id",
        "int(params['max_depth']) AS max_depth",
        "int(params['n_trees']) AS n_trees",
        "n_valid",
        "mean_fit_r2",
        "mean_r2",
        "std_r2",
        "score_rank",
        "is_best",
    )


def ridge_family_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search ridge regression, save each plant's best model, and return test metrics for every alpha."""
    search = _run_and_store_search(spark, data_dir, Ridge(), refit_all=True)
    test_scores = search.test_scores().selectExpr(
        "plant_id", "candidate", "rmse AS test_rmse", "r2 AS test_r2"
    )
    return search.candidates.join(test_scores, ["plant_id", "candidate"]).selectExpr(
        "plant_id",
        "int(params['alpha']) AS alpha",
        "mean_r2",
        "std_r2",
        "is_best",
        "test_rmse",
        "test_r2",
    )


def boosted_family_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save 30 gradient-boosted trees of depth 3 per eligible plant, and return the learning curves."""
    search = _run_and_store_search(spark, data_dir, GradientBoosting())
    return learning_curves(search.data, search.models)


def retrain_on_selected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each plant's depth-10 tree with one fitted on only its eight most important features."""
    baseline_search = _run_model_search(spark, data_dir, DecisionTree(depths=[10]))
    return experiments.retrain_on_selection(
        baseline_search, _create_model_store(spark), n_features=8
    )


def approx_large_series_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a depth-5 tree for every plant with enough rows, with no data quality check or upper row limit.

    Training is distributed for every plant, with split thresholds taken from 256 quantiles of each weather feature.
    """
    data = TrainingData.build(
        read_plant_history(spark, data_dir), min_rows=MIN_TRAINING_ROWS
    )
    search = ModelSearch(data, [DecisionTree(depths=[5], binned=True)])
    training.save_best_models(search, _create_model_store(spark))
    return experiments.describe_trees(search)


def fleet_wide_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one random forest on all plants' training rows, and evaluate it on each plant's test set."""
    data = TrainingData.build(read_plant_history(spark, data_dir))
    model = FleetForest.fit(data)
    model.save(new_temp_path(spark, "fleet_forest"))
    metrics = regression_metrics("generation", "predicted", "rmse", "r2")
    scores = summarize(
        model.predict(data.test_rows), ["plant_id"], "count(*) AS n_test", *metrics
    )
    return model.plants.attach(scores, ["plant_id"]).selectExpr(
        "plant_id", "peak", "n_train", "n_test", "rmse", "r2"
    )


def hourly_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold metrics for the hour-of-day mean baseline that trained models must outperform."""
    folds_df = TimeSplit(n_folds=N_FOLDS).fold_rows(
        read_usable_history(spark, data_dir, "generation")
    )
    return hourly_baseline(folds_df)
