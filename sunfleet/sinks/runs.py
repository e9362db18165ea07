"""Atomic publishing of a run's output, so that readers see all of it or none of it.

Each run writes only under its own unique name and never modifies or deletes the output of earlier runs. A run is
committed once a numbered marker file references it, so a failure at any point leaves the previous state readable.
"""

import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sunfleet import storage
from sunfleet.errors import ConcurrentRunError
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import empty_dataframe
from sunfleet.session import default_settings, run_concurrently, get_task_slots
from sunfleet.sinks import csv
from sunfleet.sinks.folder_files import write_partitioned_files

_WRITE_OPTIONS = {
    # A run is not read until it is published, so each task can safely commit its files to the final location.
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    # On file: paths Hadoop writes a checksum file per data file, which doubles the cost of many small partitions.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True)
class PublishedRuns:
    """Commit log of the runs published under a path. The marker ``_published/<n>`` holds the n-th run's name."""

    spark: SparkSession
    path: str

    def _marker(self, run_number: int) -> str:
        return f"{self.path}/_published/{run_number:09}"

    def count(self) -> int:
        """Count the published runs. Markers are consecutive, so an exponential search avoids listing them."""

        def is_unpublished(run_number: int) -> bool:
            return not storage.exists(self.spark, self._marker(run_number))

        upper_bound = 1
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_unpublished
        )

    def last(self) -> str | None:
        run_number = self.count()
        return (
            storage.read_marker(self.spark, self._marker(run_number))
            if run_number
            else None
        )

    def all(self) -> list[str]:
        return [
            storage.read_marker(self.spark, self._marker(index + 1))
            for index in range(self.count())
        ]

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield a new run name, and publish it if the block succeeds and no concurrent run was published first."""
        run_number = self.count() + 1
        run_name = f"{run_number:09}-{uuid.uuid4().hex[:8]}"
        yield run_name
        try:
            storage.write_marker(self.spark, self._marker(run_number), run_name)
        except FileExistsError:
            raise ConcurrentRunError(
                f"another run has been published under {self.path}; run this one again"
            ) from None


def write_partitioned(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    file_format: str,
    is_sorted: bool = False,
) -> None:
    """Write `rows` to a new path that is not yet visible to readers, partitioned by the `keys` columns.

    Set `is_sorted` if each Spark partition is sorted by the key. With a single key and a path that Arrow can access,
    this greatly reduces the cost per output directory.
    """
    spark, mode = rows.sparkSession, "errorifexists"
    if (
        is_sorted
        and len(keys) == 1
        and file_format in ("parquet", "csv")
        and not storage.exists(spark, path)
    ):
        storage.make_folder(spark, path)
        if storage.is_arrow_accessible(storage.require_path(spark, path)):
            write_partitioned_files(rows, path, keys[0], file_format)
            storage.write_marker(spark, f"{path}/_SUCCESS")
            return
        mode = "append"
    options = csv.WRITE_OPTIONS if file_format == "csv" else {}
    rows.write.options(**_WRITE_OPTIONS, **options).partitionBy(*keys).save(
        path, file_format, mode
    )


@dataclass(frozen=True)
class RunTable:
    """A table updated by overwriting whole partitions, laid out as ``run=<name>/<key>=<value>/...``.

    Partition values must be valid in directory names. Each run publishes a catalog that maps every partition to the
    run holding its current data, so no per-partition rename or swap is needed.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    file_format: str = "parquet"

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "RunTable | None":
        """Open the Parquet table at `path`, or return None if no run has been published there."""
        if latest_run := PublishedRuns(spark, path).last():
            return cls(
                spark,
                path,
                spark.read.parquet(f"{path}/_catalogs/{latest_run}")
                .drop("run")
                .columns,
            )
        return None

    @property
    def runs(self) -> PublishedRuns:
        return PublishedRuns(self.spark, self.path)

    @property
    def _places(self) -> str:
        return ", ".join(f"{name} string" for name in ("run", *self.keys))

    def catalog(self) -> DataFrame:
        """Return the key values of every partition and the `run` that holds its current data."""
        if latest_run := self.runs.last():
            return self.spark.read.schema(self._places).parquet(
                f"{self.path}/_catalogs/{latest_run}"
            )
        if any(
            not name.startswith(("_", "run="))
            for name in storage.list_names(self.spark, self.path)
        ):
            raise ValueError(
                f"{self.path} holds files that no run has published; write them to a new table"
            )
        return empty_dataframe(self.spark, self._places)

    def replace(
        self,
        rows: DataFrame,
        partitions: DataFrame,
        emptied: DataFrame | None = None,
        is_sorted: bool = False,
    ) -> None:
        """Overwrite `partitions` with `rows`, and drop any other partitions listed in `emptied`.

        `partitions` holds the distinct partition keys of `rows`. `is_sorted` is passed to `write_partitioned`.
        """
        with self.runs.publishing() as run:
            affected = partitions if emptied is None else partitions.union(emptied)
            unchanged = self.catalog().join(affected, list(self.keys), "left_anti")
            catalog = unchanged.unionByName(
                partitions.selectExpr("*", f"'{run}' AS run")
            )
            run_concurrently(
                self.spark,
                lambda: write_partitioned(
                    rows,
                    f"{self.path}/run={run}",
                    self.keys,
                    self.file_format,
                    is_sorted,
                ),
                lambda: catalog.hint("rebalance").write.parquet(
                    f"{self.path}/_catalogs/{run}"
                ),
            )

    def fill(self, rows: DataFrame) -> None:
        """Load `rows` into an empty table in one pass. Partitions are discovered by listing, so there must be few."""
        with self.runs.publishing() as run:
            if not self.catalog().isEmpty():
                raise ConcurrentRunError(
                    f"another run has already filled {self.path}; run this one again"
                )
            write_partitioned(
                rows, f"{self.path}/run={run}", self.keys, self.file_format
            )
            folders = [f"run={run}"]
            for key in self.keys:
                folders = [
                    f"{folder}/{name}"
                    for folder in folders
                    for name in storage.list_names(self.spark, f"{self.path}/{folder}")
                    if name.startswith(f"{key}=")
                ]
            partition_values = [
                [segment.partition("=")[2] for segment in folder.split("/")]
                for folder in folders
            ]
            catalog = self.spark.createDataFrame(partition_values, self._places).select(
                *self.keys, "run"
            )
            catalog.coalesce(1).write.parquet(f"{self.path}/_catalogs/{run}")

    def _scan(self, schema: str | StructType, folders: Sequence[str]) -> DataFrame:
        schema = f"{schema if isinstance(schema, str) else schema.toNullable().toDDL()}, {self._places}"
        if not folders:
            return empty_dataframe(self.spark, schema)
        options = csv.READ_OPTIONS if self.file_format == "csv" else {}
        reader = self.spark.read.schema(schema).options(basePath=self.path, **options)
        # Limit listing parallelism; Spark would otherwise launch one task per folder.
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                get_task_slots(self.spark)
            )
        }
        with default_settings(self.spark, listing_conf):
            return reader.load(
                [f"{self.path}/{folder}" for folder in folders], self.file_format
            )

    def read(
        self, schema: str | StructType, partitions: DataFrame | None = None
    ) -> DataFrame:
        """Read a snapshot of the given `partitions` (all by default), scanning only the runs that hold them.

        Later runs do not affect the result. A table with no published runs is empty.
        """
        if partitions is None and self.runs.count() == 1:
            return self._scan(schema, [f"run={self.runs.all()[0]}"]).drop(
                "run", *self.keys
            )
        catalog = (
            self.catalog()
            if partitions is None
            else self.catalog().join(partitions, list(self.keys), "left_semi")
        )
        catalog_lookup, metrics = Lookup.measured(
            catalog, "collect_set('run=' || run) AS folders"
        )
        rows = self._scan(schema, metrics["folders"])
        return catalog_lookup.attach(rows, ["run", *self.keys], "left_semi").drop(
            "run", *self.keys
        )

    def read_parts(self, schema: str | StructType, condition: str) -> DataFrame:
        """Like `read`, but list and scan only the partitions whose keys match `condition`. There must be few."""
        folder_expr = " || '/' || ".join(
            f"'{name}=' || {name}" for name in ("run", *self.keys)
        )
        folders = [
            name
            for (name,) in self.catalog()
            .where(condition)
            .selectExpr(folder_expr)
            .collect()
        ]
        return self._scan(schema, folders).drop("run", *self.keys)

    def retired_runs(self) -> list[str]:
        """Return the unreferenced run folders. They are safe to delete while no job reads or writes the table."""
        referenced = {
            name
            for (name,) in self.catalog()
            .selectExpr("'run=' || run")
            .distinct()
            .collect()
        }
        existing = storage.list_names(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in existing
            if name.startswith("run=") and name not in referenced
        ]
