"""Streaming ingestion of plant history files: validate each file, store valid ones and quarantine the rest."""

from pyspark.sql import DataFrame, SparkSession

from sunfleet.operators.lookup import Lookup
from sunfleet.operators.quality import list_file_issues
from sunfleet.operators.relational import get_latest_rows, summarize, union_all
from sunfleet.session import run_concurrently
from sunfleet.sinks.plant_folders import PlantPartitionedDataset
from sunfleet.sources.files import Delivery
from sunfleet.sources.history import WIDE_HISTORY_SCHEMA, parse_history_files
from sunfleet.sources.prepared_files import IS_PLANT_FILE, PreparedFiles
from sunfleet.streaming.job import FileStreamJob
from sunfleet.workspace import materialize

_FILE_STATUS_SCHEMA = "file_path string, status string, plant_id string, n_issues int"
_ISSUE_SCHEMA = "plant_id string, issue string, column_name string, n_rows bigint, limit_value double"


class HistoryIngest(FileStreamJob):
    """Validates each file as a whole and records a status for every file.

    A file without issues is *accepted*: its rows replace the plant's partition in `history`, which training reads.
    A file with issues is *quarantined*: its rows go to `quarantine`, and the plant's history is unchanged.
    Redelivered files are revalidated. Both datasets are stored under the output directory by default.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        history_path: str | None = None,
        quarantine_path: str | None = None,
    ):
        super().__init__(spark, output_dir)
        self.history = PlantPartitionedDataset(
            spark, history_path or f"{output_dir}/history"
        )
        self.quarantine = PlantPartitionedDataset(
            spark, quarantine_path or f"{output_dir}/quarantine"
        )

    def content(self, delivery: Delivery) -> DataFrame:
        return delivery.pieces(IS_PLANT_FILE)

    def store(self, batch: DataFrame, batch_no: int) -> None:
        """Validate and store a batch idempotently: each write overwrites whole plant or batch partitions."""
        files = PreparedFiles(batch)
        issues = materialize(list_file_issues(files.rows(), files.columns()))
        issue_counts = summarize(issues, ["plant_id"], "int(count(*)) AS n_found")
        file_statuses = Lookup.of(
            files.outcomes.join(issue_counts, "plant_id", "left").selectExpr(
                "file_path",
                "coalesce(reason, if(n_found > 0, 'quarantined', 'accepted')) AS status",
                "if(reason IS NULL, plant_id, NULL) AS plant_id",
                "if(reason IS NULL, coalesce(n_found, 0), NULL) AS n_issues",
            )
        )

        def overwrite_plants(
            dataset: PlantPartitionedDataset, status: str, emptied: DataFrame
        ) -> None:
            plants = file_statuses.where(f"status = '{status}'").select("plant_id")
            rows = plants.attach(
                parse_history_files(files, other_columns=True),
                ["plant_id"],
                "left_semi",
            )
            dataset.replace(rows, emptied=emptied)

        run_concurrently(
            self.spark,
            lambda: overwrite_plants(
                self.history,
                "accepted",
                emptied=file_statuses.table.where("status = 'accepted'"),
            ),
            lambda: overwrite_plants(
                self.quarantine,
                "quarantined",
                emptied=files.outcomes.where("plant_id IS NOT NULL"),
            ),
            lambda: self.append("issues", issues, batch_no),
        )
        self.append("files", file_statuses.table, batch_no)

    def _files(self) -> DataFrame:
        return get_latest_rows(
            self.appended("files", f"{_FILE_STATUS_SCHEMA}, batch_no bigint"),
            ["file_path"],
            ["batch_no"],
        )

    def issues(self) -> DataFrame:
        """Return the validation issues for currently quarantined files."""
        all_issues = self.appended("issues", f"{_ISSUE_SCHEMA}, batch_no bigint")
        return all_issues.join(
            self._files(), ["plant_id", "batch_no"], "left_semi"
        ).drop("batch_no")

    def result(self) -> DataFrame:
        """Return each file's `status` with the count, time range and total generation of its stored rows."""
        datasets = {"accepted": self.history, "quarantined": self.quarantine}
        plant_stats = summarize(
            union_all(
                dataset.read(WIDE_HISTORY_SCHEMA).selectExpr(
                    "*", f"'{status}' AS status"
                )
                for status, dataset in datasets.items()
            ),
            ["status", "plant_id"],
            "count(*) AS n_stored",
            "int(max(row_id)) AS last_line_no",
            "min(ts) AS first_ts",
            "max(ts) AS last_ts",
            "sum(generation) AS generation_sum",
        )
        n_rows_expr = "if(plant_id IS NULL, NULL, coalesce(n_stored, 0)) AS n_rows"
        file_stats = self._files().join(plant_stats, ["status", "plant_id"], "left")
        return file_stats.selectExpr(
            "file_path",
            "status",
            "plant_id",
            "n_issues",
            n_rows_expr,
            *plant_stats.columns[3:],
        )
