"""Job reports, published atomically after a successful run.

Reports are stored in ``<results_dir>/<job>/<run>/<report>``, so a run with no results never exposes stale reports, and
a failed run leaves the last complete set in place.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sunfleet import storage
from sunfleet.operators.relational import empty_dataframe
from sunfleet.sinks.csv import read_csv, write_csv, write_report
from sunfleet.sinks.runs import PublishedRuns


class RunReports(NamedTuple):
    """The reports of a single run, each stored in a subdirectory of `folder`."""

    spark: SparkSession
    folder: str

    def write(self, df: DataFrame | None, name: str) -> None:
        """Write a report as CSV, unless `df` is None."""
        if df is not None:
            write_csv(df, self.folder, name)

    def write_in_order(
        self, df: DataFrame, name: str, sort_columns: Sequence[str] = ("plant_id",)
    ) -> None:
        """Write a materialized DataFrame as sorted CSV, unless it is empty."""
        write_report(df, self.folder, name, sort_columns)

    def read(
        self, name: str, schema: str | StructType, file_format: str = "csv"
    ) -> DataFrame:
        """Read a report, returning an empty DataFrame if the run did not write it."""
        path = f"{self.folder}/{name}"
        if not storage.exists(self.spark, path):
            return empty_dataframe(self.spark, schema)
        if file_format == "csv":
            return read_csv(self.spark, path, schema)
        return self.spark.read.schema(schema).load(path, file_format)


@contextmanager
def publishing(spark: SparkSession, results_dir: str, job: str) -> Iterator[RunReports]:
    """Yield the reports for a new job run. They replace the previous run's reports if the block exits without error."""
    runs = PublishedRuns(spark, f"{results_dir}/{job}")
    with runs.publishing() as run_id:
        storage.make_folder(spark, f"{runs.path}/{run_id}")
        yield RunReports(spark, f"{runs.path}/{run_id}")


def get_latest_reports(
    spark: SparkSession, results_dir: str, job: str
) -> RunReports | None:
    """Return the reports from the job's latest successful run, or None if there is none."""
    runs = PublishedRuns(spark, f"{results_dir}/{job}")
    return (
        RunReports(spark, f"{runs.path}/{run_id}") if (run_id := runs.last()) else None
    )
