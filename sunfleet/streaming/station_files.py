"""Streaming ingestion of weather station files."""

from pyspark.sql import DataFrame

from sunfleet.columns import STATION_MEASURES
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import get_latest_rows, summarize
from sunfleet.sources.station_files import FILE_METADATA_SCHEMA, StationFiles
from sunfleet.sources.tables import double_columns_ddl
from sunfleet.streaming.job import FileStreamJob
from sunfleet.workspace import materialize

_SCHEMA = f"file_path string, line_no int, folder_year int, station_id string, ts timestamp_ntz, {double_columns_ddl(STATION_MEASURES)}"


class StationFileIngest(FileStreamJob):
    """Writes file metadata and typed readings (partitioned by year, sorted by station) to append-only tables.

    For each station and year, only the file whose path sorts first is used. It is selected from all metadata ingested
    so far, so neither the readings nor the rejections depend on arrival order.
    """

    def store(self, batch: DataFrame, batch_no: int) -> None:
        files = StationFiles(materialize(batch))
        readings = (
            files.readings()
            .drop("other_measures")
            .sortWithinPartitions("folder_year", "station_id", "line_no")
        )
        self.append("readings", readings, batch_no, "folder_year")
        self.append("heads", files.heads.table, batch_no)

    def _heads(self) -> DataFrame:
        """Return the metadata from the latest delivery of each file."""
        return get_latest_rows(
            self.appended("heads", f"{FILE_METADATA_SCHEMA}, batch_no bigint"),
            ["file_path"],
            ["batch_no"],
        )

    def result(self) -> DataFrame:
        metadata = self._heads().where("has_readings")
        selected_files = summarize(
            metadata,
            ["station_id", "folder_year"],
            "min(struct(file_path, batch_no)) AS winner",
        )
        readings = self.appended("readings", f"{_SCHEMA}, batch_no bigint")
        selected_readings = Lookup.of(selected_files.select("winner.*")).attach(
            readings, ["file_path", "batch_no"], "left_semi"
        )
        return selected_readings.drop("batch_no")

    def rejected(self) -> DataFrame:
        """Return files that are invalid or superseded by an earlier-sorting path, matching a full batch run."""
        return StationFiles(None, self._heads()).rejected()
