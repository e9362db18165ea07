"""Queries that compare issued forecasts with metered generation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sunfleet.columns import FOREST_MODEL, TREE_MODEL
from sunfleet.operators import forecasts
from sunfleet.sinks.csv import write_report
from sunfleet.sources.tables import read_table
from sunfleet.workspace import materialize, new_temp_path

CHART_PERIOD = (datetime(2022, 11, 24), datetime(2022, 12, 1))


def _read_forecasts_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "forecast_log"), read_table(
        spark, data_dir, "plant_hours"
    )


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.complete_pairs(*_read_forecasts_and_history(spark, data_dir))


def forecasts_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each hour's latest forecast to the metered generation."""
    joined_df = forecasts.with_actuals(*_read_forecasts_and_history(spark, data_dir))
    return joined_df.selectExpr(
        *forecasts.FORECAST_KEY, "forecast_id", "forecast", "actual"
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy metrics for the issued forecasts by plant and model."""
    return forecasts.forecast_accuracy(_pairs(spark, data_dir))


def wide_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the decision tree and random forest metrics, pivoted to one row per plant."""
    metrics_df = regression_metrics(spark, data_dir)
    report_df = materialize(
        forecasts.wide_report(
            metrics_df, ["plant_id"], [TREE_MODEL, FOREST_MODEL], ["n_pairs"]
        )
    )
    write_report(report_df, new_temp_path(spark, "forecasts"), "accuracy")
    return report_df


def actual_vs_predicted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart series of metered and forecast generation for `CHART_PERIOD`."""
    return forecasts.chart_series(
        *_read_forecasts_and_history(spark, data_dir), *CHART_PERIOD
    )


def error_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the magnitude and direction of each plant's forecast errors by hour of day."""
    return forecasts.errors_by_hour(_pairs(spark, data_dir))


def fleet_daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fleet-wide daily totals of forecast and metered energy."""
    return forecasts.fleet_days(_pairs(spark, data_dir))
