"""Readers for the hourly history used by the training, evaluation and prediction jobs."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sunfleet import storage
from sunfleet.sinks.runs import RunTable
from sunfleet.sources.prepared_files import PreparedFiles
from sunfleet.sources.tables import (
    SCHEMAS,
    replace_nan_with_null,
    read_with_table_schema,
)

INPUT_FORMATS = ("parquet", "csv")
_OTHER_COLUMNS_DDL = "other_columns map<string, double>"
WIDE_HISTORY_SCHEMA = f"{SCHEMAS['plant_hours']}, {_OTHER_COLUMNS_DDL}"


def is_csv(input_format: str) -> bool:
    if input_format not in INPUT_FORMATS:
        raise ValueError(
            f"unknown input format {input_format!r}; choose from {list(INPUT_FORMATS)}"
        )
    return input_format == "csv"


class History(NamedTuple):
    """The hourly history `rows` and, for CSV input, the prepared `files` they were parsed from."""

    rows: DataFrame
    files: PreparedFiles | None = None

    @property
    def rejected_files(self) -> DataFrame | None:
        return self.files.rejected() if self.files else None


def _read_parquet_rows(
    spark: SparkSession, location: str, table_name: str
) -> DataFrame:
    """Read plain Parquet files or the current snapshot of a `RunTable`, using the schema of `table_name`."""
    if storage.is_folder(spark, storage.require_path(spark, location)) and (
        run_table := RunTable.at(spark, location)
    ):
        return replace_nan_with_null(
            run_table.read(f"{SCHEMAS[table_name]}, {_OTHER_COLUMNS_DDL}")
        )
    return read_with_table_schema(spark, location, table_name)


def parse_history_files(files: PreparedFiles, other_columns: bool = False) -> DataFrame:
    """Return the rows of prepared files. `row_id` is the line number, as it only needs to order rows within a plant."""
    return files.rows(other_columns).selectExpr(
        "line_no AS row_id", "* EXCEPT (file_path, line_no)"
    )


def open_history(
    spark: SparkSession, location: str, input_format: str = "parquet"
) -> History:
    """Load the history from plain Parquet, a published table such as preparation's ``hourly``, or prepared CSV files.

    CSV files are parsed only once.
    """
    if is_csv(input_format):
        files = PreparedFiles.at(spark, location)
        return History(parse_history_files(files, other_columns=True), files)
    return History(_read_parquet_rows(spark, location, "plant_hours"))


def read_history(
    spark: SparkSession, location: str, input_format: str = "parquet"
) -> DataFrame:
    """Load the history with `open_history` and return only its rows."""
    return open_history(spark, location, input_format).rows


def read_requests(
    spark: SparkSession,
    location: str,
    input_format: str = "parquet",
    plant_id: str | None = None,
) -> DataFrame:
    """Read the weather rows to score. Each CSV file forms one batch, as do all rows without a `batch_id`.

    If given, `plant_id` filters Parquet input to that plant, or assigns all CSV files to it.
    """
    if is_csv(input_format):
        df = PreparedFiles.at(spark, location, plant_id).rows(other_columns=True)
        return df.selectExpr(
            "*",
            "line_no AS row_id",
            "file_path AS batch_id",
            "string(NULL) AS model_name",
        )
    df = _read_parquet_rows(spark, location, "scoring_rows").fillna(-1, ["batch_id"])
    return df if plant_id is None else df.where(df.plant_id == plant_id)
