"""Queries that ingest input files and apply them to the stored history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sunfleet.operators import profiles, quality
from sunfleet.operators.relational import summarize, with_columns
from sunfleet.plans.preparation import export_raw_rows, list_rejected
from sunfleet.plans.refresh import MergedHistory, PlantHistories
from sunfleet.session import run_concurrently
from sunfleet.sinks.csv import write_csv
from sunfleet.sinks.plant_folders import PlantPartitionedDataset
from sunfleet.sources.files import read_files
from sunfleet.sources.history import parse_history_files
from sunfleet.sources.prepared_files import PreparedFiles
from sunfleet.sources.station_files import StationFiles
from sunfleet.sources.tables import SCHEMAS, read_table, table_path
from sunfleet.sources.workbooks import Workbooks, parse_cells, filter_solar_cells
from sunfleet.workspace import materialize, new_temp_path

_READERS = {
    "generation_books": Workbooks,
    "station_files": StationFiles,
    "prepared_files": PreparedFiles,
}
SUMMARY_AGGREGATES = (
    "min(ts) AS first_ts",
    "max(ts) AS last_ts",
    "sum(generation) AS generation_sum",
)


def _read_input_files(spark: SparkSession, data_dir: str, table: str):
    return _READERS[table](read_files(spark, table_path(data_dir, table)))


def _read_and_log_rejects(spark: SparkSession, data_dir: str, table: str):
    """Write a report of the table's rejected input files and return its reader."""
    reader = _read_input_files(spark, data_dir, table)
    write_csv(reader.rejected(), new_temp_path(spark, table), "rejected_files")
    return reader


def read_generation_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the solar rows from all input workbooks into one typed DataFrame."""
    return _read_and_log_rejects(spark, data_dir, "generation_books").rows()


def read_station_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the station ID and coordinates from each station file's header."""
    return _read_and_log_rejects(spark, data_dir, "station_files").headers()


def read_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly station readings for all years into one typed DataFrame."""
    return (
        _read_and_log_rejects(spark, data_dir, "station_files")
        .readings()
        .drop("other_measures")
    )


def read_prepared_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every plant's prepared CSV file into one DataFrame with standard column names."""
    prepared_df = _read_and_log_rejects(spark, data_dir, "prepared_files").rows()
    return with_columns(prepared_df.drop("file_path"), {"line_no": "int(line_no)"})


def rejected_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report of the input files that the readers skip or cannot fully parse, with the reason."""
    readers = run_concurrently(
        spark,
        *(partial(_read_input_files, spark, data_dir, table) for table in _READERS),
    )
    rejected_by_table = {
        table: reader.rejected()
        for table, reader in zip(_READERS, readers, strict=True)
    }
    rejected_df = materialize(list_rejected(rejected_by_table))
    write_csv(rejected_df, new_temp_path(spark, "deliveries"), "rejected_files")
    return rejected_df


def validate_prepared_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the issues in each prepared file: missing columns, duplicate timestamps and out-of-range values."""
    reader = _read_input_files(spark, data_dir, "prepared_files")
    return quality.list_file_issues(reader.rows(), reader.columns())


def parse_generation_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed spreadsheet rows for solar plants, handling mixed date formats and decimal commas."""
    return parse_cells(
        filter_solar_cells(read_table(spark, data_dir, "generation_cells")), "row_id"
    )


def export_generation_per_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw solar rows as CSV partitioned by plant, then read them back and summarize them."""
    path = new_temp_path(spark, "generation")
    export_raw_rows(
        filter_solar_cells(read_table(spark, data_dir, "generation_cells")),
        path,
        "row_id",
    )
    exported_df = PlantPartitionedDataset(spark, path, "csv").read(
        f"ts timestamp_ntz, {SCHEMAS['generation_cells']}"
    )
    count_exprs = ("count(*) AS n_rows", "count_if(ts IS NULL) AS n_undated")
    return summarize(
        parse_cells(exported_df), ["plant_id"], *count_exprs, *SUMMARY_AGGREGATES
    )


def union_generation_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all four sources into one hourly generation table, write it and total it by source, plant and month."""
    path = new_temp_path(spark, "combined_generation")
    combined_df = profiles.combine_sources(
        {
            "generation_books": _read_input_files(
                spark, data_dir, "generation_books"
            ).rows(),
            "generation_cells": parse_generation_cells(spark, data_dir),
            "prepared_files": _read_input_files(
                spark, data_dir, "prepared_files"
            ).rows(),
            "plant_hours": read_table(spark, data_dir, "plant_hours"),
        }
    )
    combined_df.write.parquet(path)
    return profiles.monthly_totals(spark.read.schema(combined_df.schema).parquet(path))


def replace_prepared_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history by plant, overwrite each plant that has an incoming file, and summarize the result."""
    history_df = read_table(spark, data_dir, "plant_hours")
    store = PlantHistories(spark, new_temp_path(spark, "history"))
    _, incoming_df = run_concurrently(
        spark,
        lambda: store.replace(history_df),
        lambda: parse_history_files(
            _read_input_files(spark, data_dir, "prepared_files")
        ),
    )
    store.replace(incoming_df)

    source_flags_df = history_df.selectExpr("plant_id", "false AS is_new").union(
        incoming_df.selectExpr("plant_id", "true")
    )
    outcome_expr = "CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'replaced' ELSE 'kept' END AS outcome"
    summary_df = summarize(
        store.read(), ["plant_id"], "count(*) AS n_rows", *SUMMARY_AGGREGATES
    )
    return summarize(source_flags_df, ["plant_id"], outcome_expr).join(
        summary_df, "plant_id"
    )


def merge_prepared_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history deduplicated by plant and hour, upsert the incoming rows, and summarize the result."""
    store = MergedHistory(spark, new_temp_path(spark, "merged_history"))
    _, incoming_df = run_concurrently(
        spark,
        lambda: store.load(read_table(spark, data_dir, "plant_hours")),
        lambda: parse_history_files(
            _read_input_files(spark, data_dir, "prepared_files")
        ),
    )
    upsert_counts = store.merge(incoming_df)
    agg_exprs = (
        "max(ts) AS last_ts",
        "sum(generation) AS generation_sum",
        "sum(radiation) AS radiation_sum",
    )
    summary_df = summarize(
        store.read(), ["plant_id"], "count(*) AS n_hours", *agg_exprs
    )
    return upsert_counts.attach(summary_df, ["plant_id"], "left").selectExpr(
        "plant_id",
        "n_hours",
        "coalesce(n_inserted, 0) AS n_inserted",
        "coalesce(n_updated, 0) AS n_updated",
        "last_ts",
        "generation_sum",
        "radiation_sum",
    )
