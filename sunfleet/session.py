"""Spark session setup and job execution helpers."""

import contextvars
import os
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # An hourly row compresses to a few bytes, so even small files and shuffle partitions are expensive to process.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.files.maxPartitionBytes": "64m",
    # The jobs run many short queries that share generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

ROWS_PER_SORT = 1_000_000

_ship_lock = threading.Lock()
_shipped_sessions = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("sunfleet").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _add_to_isolated_session(spark: SparkSession, archive_path: Path) -> None:
    """Add the archive as a session artifact, since tasks in an isolated session do not receive SparkContext files."""
    target_path, source_path = (
        spark._jvm.java.io.File(str(path)).toPath()
        for path in (f"files/{archive_path.name}", archive_path)
    )
    spark._jsparkSession.artifactManager().addArtifact(
        target_path, source_path, spark._jvm.scala.Option.empty(), False
    )


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the Python workers so it does not need to be installed on the executors."""
    package_dir = Path(__file__).parent
    with _ship_lock:
        # If the package is not a directory, it was imported from an archive that spark-submit has already shipped.
        if spark.sparkContext in _shipped_sessions or not package_dir.is_dir():
            return
        archive_path = Path(
            SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}.zip"
        )
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.write(module, module.relative_to(package_dir.parent))
        spark.sparkContext.addPyFile(str(archive_path))
        # Streaming sources run in a separate driver-side process that ignores files added with addPyFile.
        environment = spark.sparkContext.environment
        environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [environment.get("PYTHONPATH"), str(archive_path)])
        )
        if spark.conf.get("spark.sql.artifact.isolation.enabled") == "true":
            _add_to_isolated_session(spark, archive_path)
        _shipped_sessions.add(spark.sparkContext)


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_compute_partition_count(spark: SparkSession) -> int:
    """Return a partition count for compute-bound stages, whose shuffle partitions must not be coalesced by size."""
    return max(
        get_task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def get_sort_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count large enough to sort `n_rows` narrow rows without spilling to disk."""
    return max(get_compute_partition_count(spark), -(-n_rows // ROWS_PER_SORT))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so an action with few tasks does not leave executors idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]
