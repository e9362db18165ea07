"""Batch and streaming readers for the source Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DoubleType

from sunfleet import storage
from sunfleet.columns import (
    HISTORY_VALUE_COLUMNS,
    MODEL_MEASURES,
    PREPARED_MEASURES,
    STATION_MEASURES,
)


def double_columns_ddl(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} double" for name in names)


FILES_SCHEMA = "file_path string, modified_at timestamp_ntz, file_bytes binary"
RANGES_TYPE = "array<struct<feature: string, lo: double, hi: double, mean: double>>"
NODES_TYPE = (
    "array<struct<tree: int, node: int, feature: string, threshold: double, left_node: int, right_node: int,"
    " node_value: double, weight: bigint, impurity: double>>"
)

DATASET_SCHEMA = (
    "row_id bigint, plant_id string, ts timestamp_ntz, station_id string, generation double,"
    f" {double_columns_ddl(PREPARED_MEASURES)}"
)

SCHEMAS = {
    "generation_cells": (
        "row_id bigint, source_file string, plant_id string, energy_source string, day_text string,"
        " hour_text string, generation_text string, lat_text string, lon_text string, received_at timestamp_ntz"
    ),
    "station_headers": (
        "file_path string, folder_year int, station_id string, station_name string, lat_text string,"
        " lon_text string, measure_names array<string>"
    ),
    "weather_readings": (
        f"reading_id bigint, station_id string, ts timestamp_ntz, {double_columns_ddl(STATION_MEASURES)},"
        " received_at timestamp_ntz"
    ),
    "plant_hours": f"row_id bigint, plant_id string, ts timestamp_ntz, {double_columns_ddl(HISTORY_VALUE_COLUMNS)}",
    "scoring_rows": (
        "row_id bigint, batch_id bigint, plant_id string, model_name string, ts timestamp_ntz,"
        f" {double_columns_ddl(MODEL_MEASURES)}, received_at timestamp_ntz"
    ),
    "stored_scalers": f"scaler_id bigint, plant_id string, saved_at timestamp_ntz, ranges {RANGES_TYPE}",
    "stored_models": f"model_id bigint, plant_id string, model_name string, saved_at timestamp_ntz, nodes {NODES_TYPE}",
    "forecast_log": (
        "forecast_id bigint, plant_id string, model_name string, ts timestamp_ntz, forecast double,"
        " issued_at timestamp_ntz"
    ),
}


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns. Spark would otherwise treat NaN as larger than any other number."""
    return df.selectExpr(
        *(
            (
                f"nanvl({field.name}, NULL) AS {field.name}"
                if isinstance(field.dataType, DoubleType)
                else field.name
            )
            for field in df.schema
        )
    )


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_with_table_schema(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet from `path` using the schema of `table`. Columns missing from the files are null."""
    reader = spark.read.schema(SCHEMAS[table]).option("recursiveFileLookup", "true")
    return replace_nan_with_null(reader.parquet(storage.require_path(spark, path)))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_with_table_schema(spark, table_path(data_dir, table), table)


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default a file stream ignores files that are a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they are added to a directory. If `path` is a single file, it is read once."""
    # The file source requires a directory or a glob, and this glob matches either a file or a directory.
    parent, name = storage.require_path(spark, path).rsplit("/", 1)
    return replace_nan_with_null(
        file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(f"{parent}/{{{name}}}")
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    return stream_parquet(
        spark, table_path(data_dir, table), SCHEMAS[table], files_per_batch
    )
