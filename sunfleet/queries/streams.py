"""Queries that run each streaming job over all currently available input."""

from pyspark.sql import DataFrame, SparkSession

from sunfleet.models.store import load_artifacts
from sunfleet.operators.relational import summarize
from sunfleet.queries.preparation import station_candidates
from sunfleet.sources.tables import read_table, stream_table, table_path
from sunfleet.streaming.history_intake import HistoryIngest
from sunfleet.streaming.monitoring import DailyErrors, QualityMonitor
from sunfleet.streaming.predictions import LivePredictions
from sunfleet.streaming.station_files import StationFileIngest
from sunfleet.streaming.weather import (
    DailyWeather,
    GenerationWeatherJoin,
    LatestWeather,
)
from sunfleet.workspace import new_temp_path


def stream_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming weather row using the stored scalers, imputation means and models."""
    job = LivePredictions(
        spark, new_temp_path(spark, "live_predictions"), load_artifacts(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "scoring_rows"))


def stream_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the weather stream into daily totals per station."""
    job = DailyWeather(spark, new_temp_path(spark, "daily_weather"))
    return job.catch_up(stream_table(spark, data_dir, "weather_readings"))


def stream_upsert_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest reading per station and hour from a stream with corrections, duplicates and late data."""
    job = LatestWeather(spark, new_temp_path(spark, "latest_weather"))
    return job.catch_up(stream_table(spark, data_dir, "weather_readings"))


def stream_generation_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the generation stream with the weather stream of each plant's nearest station."""
    nearest_stations = station_candidates(spark, data_dir).where("station_rank = 0")
    job = GenerationWeatherJoin(
        spark, new_temp_path(spark, "live_join"), nearest_stations
    )
    return job.catch_up(
        *(
            stream_table(spark, data_dir, table)
            for table in ("generation_cells", "weather_readings")
        )
    )


def stream_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each plant's data quality status as its history rows arrive."""
    job = QualityMonitor(spark, new_temp_path(spark, "quality_monitor"))
    return job.catch_up(stream_table(spark, data_dir, "plant_hours"))


def stream_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest station files as they arrive and summarize the stored readings per station, year and file."""
    job = StationFileIngest(spark, new_temp_path(spark, "station_ingest"))
    return summarize(
        job.ingest(table_path(data_dir, "station_files")),
        ["station_id", "folder_year", "file_path"],
        "count(*) AS n_readings",
        "min(ts) AS first_ts",
        "max(ts) AS last_ts",
        "sum(radiation) AS radiation_sum",
    )


def stream_history_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate plant history files as they arrive, store or quarantine their rows, and report each file's outcome."""
    return HistoryIngest(spark, new_temp_path(spark, "history_intake")).ingest(
        table_path(data_dir, "history_files")
    )


def stream_daily_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each model's daily error metrics as forecasts and their revisions arrive."""
    job = DailyErrors(
        spark,
        new_temp_path(spark, "daily_errors"),
        read_table(spark, data_dir, "plant_hours"),
    )
    return job.catch_up(stream_table(spark, data_dir, "forecast_log"))
