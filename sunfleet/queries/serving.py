"""Evaluation, prediction, explanation and catalog queries over the stored scalers and models."""

from pyspark.sql import DataFrame, SparkSession

from sunfleet.columns import FOREST_MODEL, TREE_MODEL
from sunfleet.models import importance
from sunfleet.models.store import (
    ModelStore,
    get_latest_models,
    get_latest_scalers,
    load_artifacts,
)
from sunfleet.operators.features import with_calendar_features, with_month_flags
from sunfleet.operators.forecasts import compare_models, wide_report
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.scaling import range_drift
from sunfleet.plans import evaluation, explanation, prediction, shortfalls
from sunfleet.sinks.csv import write_csv
from sunfleet.sinks.upsert import by_hash
from sunfleet.sources.tables import read_table, table_path
from sunfleet.workspace import new_temp_path


def _load_current_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_models(read_table(spark, data_dir, "stored_models")).rows


def _load_requests(
    spark: SparkSession, data_dir: str, model_name: str | None = None
) -> DataFrame:
    return prediction.asking_for(
        read_table(spark, data_dir, "scoring_rows"), model_name
    )


def _build_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_month_flags(
        with_calendar_features(
            _load_requests(spark, data_dir).where(prediction.IS_SCORABLE)
        )
    )


def _run_evaluation(spark: SparkSession, data_dir: str) -> evaluation.Evaluation:
    return evaluation.evaluate(
        read_table(spark, data_dir, "plant_hours"), load_artifacts(spark, data_dir)
    )


def _select_top_features(spark: SparkSession, data_dir: str) -> Lookup:
    return Lookup.of(
        importance.select_features(
            feature_importance(spark, data_dir), max_count=8, threshold=0.00001
        )
    )


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the evaluation job and return each stored model's error metrics on the last 20% of its plant's history."""
    history_path = table_path(data_dir, "plant_hours")
    return evaluation.run_evaluation(
        spark, history_path, data_dir, new_temp_path(spark, "evaluation")
    )


def evaluate_from_prepared_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the evaluation job on the plants' CSV files and return metrics or a skip reason for each stored model."""
    input_dir = table_path(data_dir, "history_files")
    results_dir = new_temp_path(spark, "evaluation")
    return evaluation.evaluate_locations(
        spark, input_dir, data_dir, results_dir, input_format="csv"
    ).outcomes


def metric_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each plant's stored models on every test metric."""
    return compare_models(_run_evaluation(spark, data_dir).scores)


def wide_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored decision tree and random forest test metrics in wide format, one row per plant."""
    return wide_report(
        _run_evaluation(spark, data_dir).scores,
        ["plant_id", "n_test"],
        [TREE_MODEL, FOREST_MODEL],
    )


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted generation for the test rows used to compute each stored model's metrics."""
    predictions = _run_evaluation(spark, data_dir).predictions
    return predictions.selectExpr(
        "row_id", "plant_id", "model_name", "ts", "predicted", "generation AS actual"
    )


def plants_with_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each plant in the history has the stored scaler and models required for evaluation."""
    plants = read_table(spark, data_dir, "plant_hours").select("plant_id").distinct()
    return evaluation.with_artifacts(plants, load_artifacts(spark, data_dir))


def predict_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the prediction job and return hourly generation for each new weather row, using its requested model."""
    requests_path = table_path(data_dir, "scoring_rows")
    return prediction.run_prediction(
        spark, requests_path, data_dir, new_temp_path(spark, "prediction")
    )


def predict_from_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each prepared CSV row with its plant's stored decision tree and write one CSV directory per plant."""
    input_dir = table_path(data_dir, "prepared_files")
    output_dir = new_temp_path(spark, "prediction")
    predictions = prediction.run_prediction(
        spark, input_dir, data_dir, output_dir, input_format="csv"
    )
    return predictions.selectExpr(
        "plant_id", "int(row_id) AS line_no", "ts", "predicted", "actual"
    )


def raw_files_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the raw files, score them with the stored random forests and compare with actual generation by day."""
    workbooks_dir = table_path(data_dir, "generation_books")
    stations_dir = table_path(data_dir, "station_files")
    return prediction.prepare_and_predict(
        spark, workbooks_dir, stations_dir, data_dir, new_temp_path(spark, "prediction")
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed contribution in MWh of radiation, temperature, humidity, month and hour to each prediction."""
    requests_path = table_path(data_dir, "scoring_rows")
    output_dir = new_temp_path(spark, "explanation")
    return explanation.run_explanation(spark, requests_path, data_dir, output_dir).drop(
        "other_effect"
    )


def generation_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive days when a plant generated under 80% of its stored tree's prediction, with the energy lost."""
    history_path = table_path(data_dir, "plant_hours")
    return shortfalls.run_shortfalls(
        spark, history_path, data_dir, new_temp_path(spark, "shortfalls")
    )


def prediction_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a prediction run per plant and model: requested and scored row counts, time range and status."""
    return prediction.request_spans(
        _load_requests(spark, data_dir), load_artifacts(spark, data_dir)
    )


def forest_prediction_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new weather row's random forest prediction, with the minimum and maximum across its trees."""
    run = prediction.start_prediction(
        _load_requests(spark, data_dir, FOREST_MODEL), load_artifacts(spark, data_dir)
    )
    spread = run.scorer.spread(run.rows, "row_id")
    return spread.selectExpr(
        "row_id", "plant_id", "n_trees", "predicted", "lowest", "highest"
    )


def scaler_range_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new feature values outside each plant's training range, where tree models cannot extrapolate."""
    scalers = get_latest_scalers(read_table(spark, data_dir, "stored_scalers"))
    return range_drift(_build_request_features(spark, data_dir), scalers)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature importances of each stored model."""
    return importance.feature_importance(_load_current_models(spark, data_dir))


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most important features of each stored model."""
    return importance.top_features(_load_current_models(spark, data_dir))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and save up to eight features per stored model that meet the importance threshold."""
    selections = _select_top_features(spark, data_dir).table
    selections.write.parquet(new_temp_path(spark, "feature_selections"))
    return selections


def apply_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the features selected for each new weather row's plant and model, and report missing features."""
    features = _build_request_features(spark, data_dir)
    selections = _select_top_features(spark, data_dir)
    write_csv(
        importance.selection_gaps(features, selections),
        new_temp_path(spark, "feature_selection"),
        "gaps",
    )
    return (
        importance.selected_values(features, selections)
        .where("feature_value IS NOT NULL")
        .drop("model_name")
    )


def upsert_model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all logged scalers and models into an empty store in two unordered batches and return its catalog."""
    store = ModelStore(spark, new_temp_path(spark, "models"))
    save_logs = [
        read_table(spark, data_dir, table)
        for table in ("stored_scalers", "stored_models")
    ]
    for bucket in range(2):
        store.apply_saves(
            *(
                save_log.where(f"{by_hash('saved_at', 2)} = {bucket}")
                for save_log in save_logs
            )
        )
    return store.catalog()
