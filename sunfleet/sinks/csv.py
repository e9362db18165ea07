"""CSV I/O that round-trips losslessly, preserving whitespace, quotes, line breaks and empty strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_COMMON_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
WRITE_OPTIONS = {
    **_COMMON_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Use a null sentinel that never occurs in the data, so only unquoted empty fields are read as null.
READ_OPTIONS = {
    **_COMMON_OPTIONS,
    "multiLine": "true",
    "nullValue": "\0null\0",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, output_dir: str, name: str) -> None:
    """Write a job result as CSV files to the new directory ``<output_dir>/<name>``."""
    df.write.options(**WRITE_OPTIONS).csv(f"{output_dir}/{name}")


def write_report(
    report: DataFrame,
    output_dir: str,
    name: str,
    sort_columns: Sequence[str] = ("plant_id",),
) -> None:
    """Write a report as sorted CSV unless it is empty. It is evaluated more than once, so materialize it first."""
    if not report.isEmpty():
        write_csv(report.orderBy(*sort_columns), output_dir, name)


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
