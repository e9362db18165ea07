"""Tests that every built-in query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from sunfleet.queries import (
    forecasts,
    forecasts_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    preparation,
    preparation_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_same_rows, get_data_dir, run_sql

SQL_BY_QUERY = {
    ingest.read_station_headers: ingest_sql.STATION_FILE_HEADERS,
    ingest.read_station_readings: ingest_sql.STATION_FILE_READINGS,
    ingest.read_prepared_files: ingest_sql.PREPARED_FILE_ROWS,
    ingest.validate_prepared_files: ingest_sql.PREPARED_FILE_ISSUES,
    ingest.parse_generation_cells: ingest_sql.PARSED_GENERATION,
    ingest.export_generation_per_plant: ingest_sql.EXPORTED_GENERATION,
    ingest.replace_prepared_plants: ingest_sql.REPLACED_PLANTS,
    ingest.merge_prepared_hours: ingest_sql.MERGED_HOURS,
    preparation.prepare_fleet: preparation_sql.FLEET_SUMMARY,
    preparation.prepare_fleet_local_time: preparation_sql.FLEET_SUMMARY_FROM_LOCAL_TIME,
    preparation.prepare_on_own_hours: preparation_sql.OWN_HOURS_SUMMARY,
    preparation.resume_preparation: preparation_sql.STORED_DATASETS,
    preparation.plant_sites: preparation_sql.PLANT_SITES,
    preparation.station_sites: preparation_sql.STATION_SITES,
    preparation.site_layers: preparation_sql.SITE_LAYERS,
    preparation.nearest_stations: preparation_sql.NEAREST_STATIONS,
    preparation.station_sharing_groups: preparation_sql.SHARED_STATION_GROUPS,
    preparation.candidate_station_readings: preparation_sql.CANDIDATE_READINGS,
    preparation.align_candidate_weather: preparation_sql.ALIGNED_WEATHER,
    preparation.join_generation_weather: preparation_sql.JOINED_WEATHER,
    preparation.candidate_daily_sums: preparation_sql.CANDIDATE_DAILY_SUMS,
    preparation.station_quality_ratios: preparation_sql.STATION_QUALITY_RATIOS,
    preparation.choose_station: preparation_sql.CHOSEN_STATIONS,
    preparation.station_threshold_sweep: preparation_sql.THRESHOLD_SWEEP,
    preparation.prepared_plant_hours: preparation_sql.PREPARED_HOURS,
    preparation.skipped_plants: preparation_sql.SKIPPED_PLANTS,
    preparation.preparation_hour_losses: preparation_sql.HOUR_LOSSES,
    preparation.clock_offset_scan: preparation_sql.CLOCK_OFFSETS,
    preparation.station_outages: preparation_sql.STATION_OUTAGES,
    preparation.repair_station_weather: preparation_sql.REPAIRED_WEATHER,
    history.quality_report: history_sql.QUALITY_REPORT,
    history.quality_issues: history_sql.QUALITY_ISSUES,
    history.duplicate_timestamps: history_sql.DUPLICATE_HOURS,
    history.quarantine_out_of_range: history_sql.OUT_OF_RANGE_VALUES,
    history.training_eligibility: history_sql.ELIGIBILITY,
    history.daily_plant_sums: history_sql.DAILY_SUMS,
    history.clean_plant_hours: history_sql.CLEAN_HOURS,
    history.chronological_split: history_sql.CHRONOLOGICAL_SPLIT,
    history.split_timeline: history_sql.SPLIT_TIMELINE,
    history.expanding_folds: history_sql.EXPANDING_FOLDS,
    history.impute_with_training_means: history_sql.TRAINING_MEAN_FILLS,
    history.custom_transformer_chain: history_sql.SINE_AND_STANDARD_SCORE,
    history.fit_scalers: history_sql.FEATURE_RANGES,
    history.scale_features: history_sql.SCALED_FEATURES,
    streams.stream_quality_report: history_sql.QUALITY_REPORT,
    training.own_column_ranges: training_sql.EXTRA_COLUMN_RANGES,
    training.best_first_split: training_sql.BEST_FIRST_SPLITS,
    training.fit_plant_trees: training_sql.TREE_NODES,
    training.hourly_baseline_backtest: training_sql.HOURLY_BASELINE_SCORES,
    serving.evaluate_stored_models: serving_sql.STORED_MODEL_SCORES,
    serving.metric_comparison: serving_sql.MODEL_RANKING,
    serving.wide_evaluation_report: serving_sql.WIDE_SCORES,
    serving.holdout_predictions: serving_sql.HOLDOUT_PREDICTIONS,
    serving.plants_with_models: serving_sql.PLANT_READINESS,
    serving.predict_generation: serving_sql.PREDICTED_GENERATION,
    serving.predict_from_csv_files: serving_sql.PREDICTED_FILE_LINES,
    serving.generation_shortfalls: serving_sql.SHORT_PERIODS,
    serving.prediction_spans: serving_sql.REQUEST_SPANS,
    serving.forest_prediction_spread: serving_sql.FOREST_SPREAD,
    serving.scaler_range_drift: serving_sql.RANGE_DRIFT,
    serving.feature_importance: serving_sql.FEATURE_IMPORTANCES,
    serving.top_features: serving_sql.TOP_FEATURES,
    serving.select_features: serving_sql.FEATURE_SELECTIONS,
    serving.apply_feature_selection: serving_sql.SELECTED_VALUES,
    serving.upsert_model_registry: serving_sql.STORE_CATALOG,
    forecasts.forecasts_with_actuals: forecasts_sql.FORECASTS_WITH_ACTUALS,
    forecasts.regression_metrics: forecasts_sql.FORECAST_ACCURACY,
    forecasts.wide_metrics_report: forecasts_sql.WIDE_ACCURACY,
    forecasts.actual_vs_predicted_series: forecasts_sql.CHART_SERIES,
    forecasts.error_by_hour_of_day: forecasts_sql.ERRORS_BY_HOUR,
    forecasts.fleet_daily_forecast: forecasts_sql.FLEET_DAILY_TOTALS,
    streams.stream_predictions: streams_sql.LIVE_PREDICTIONS,
    streams.stream_daily_weather: streams_sql.DAILY_WEATHER,
    streams.stream_upsert_weather: streams_sql.LATEST_WEATHER,
    streams.stream_generation_weather_join: streams_sql.LIVE_JOIN,
    streams.stream_station_files: streams_sql.STATION_YEARS,
    streams.stream_history_intake: streams_sql.HISTORY_FILE_OUTCOMES,
    streams.stream_daily_errors: streams_sql.DAILY_ERRORS,
}
END_TO_END_JOBS = [
    ingest.read_station_readings,
    preparation.prepare_fleet,
    training.fit_plant_trees,
    training.own_column_ranges,
    serving.evaluate_stored_models,
    serving.predict_from_csv_files,
    serving.generation_shortfalls,
    preparation.repair_station_weather,
    streams.stream_history_intake,
]
QUERIES_WITH_JOINS = [
    preparation.prepare_fleet,
    history.scale_features,
    history.chronological_split,
    training.hourly_baseline_backtest,
    serving.predict_generation,
    serving.apply_feature_selection,
    preparation.repair_station_weather,
    forecasts.forecasts_with_actuals,
]


def name_of(query) -> str:
    return query.__name__


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.mark.parametrize("query", END_TO_END_JOBS, ids=name_of)
def test_matches_sql_on_sample_tables(spark, query):
    data_dir = get_data_dir("sf0.001")
    assert_same_rows(query(spark, data_dir), run_sql(SQL_BY_QUERY[query], data_dir))


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=name_of)
def test_matches_sql_on_edge_cases(spark, odd_folder, query):
    expected = run_sql(SQL_BY_QUERY[query], odd_folder)
    assert len(expected) > 0
    assert_same_rows(query(spark, odd_folder), expected)


@pytest.mark.parametrize("query", QUERIES_WITH_JOINS, ids=name_of)
def test_matches_sql_with_broadcast_disabled(spark, odd_folder, no_broadcasts, query):
    assert_same_rows(query(spark, odd_folder), run_sql(SQL_BY_QUERY[query], odd_folder))


def test_monthly_coverage_approximates_exact_counts(spark, odd_folder):
    exact_sql = """SELECT date_trunc('month', ts)::DATE AS month_start, count(*) AS n_rows,
        count(DISTINCT plant_id)::DOUBLE AS approx_plants, count(DISTINCT (plant_id, ts))::DOUBLE AS approx_plant_hours
        FROM plant_hours GROUP BY ALL"""
    approx_exprs = [
        f"double({name}) AS {name}" for name in ("approx_plants", "approx_plant_hours")
    ]
    for data_dir in odd_folder, get_data_dir("sf0.01"):
        coverage_df = history.approx_monthly_coverage(spark, data_dir).selectExpr(
            "month_start", "n_rows", *approx_exprs
        )
        assert_same_rows(coverage_df, run_sql(exact_sql, data_dir), tolerance=0.05)
