"""Materialize intermediate tables in the cluster's shared directory.

Reused results are written to Parquet under ``spark.checkpoint.dir``. Unlike caching, this survives executor loss,
truncates the lineage and gives Spark accurate size statistics for planning downstream joins.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import SparkFiles
from pyspark.sql import DataFrame, Observation, SparkSession

from sunfleet import storage
from sunfleet.functions import exprs

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It may be left unset only in local mode. Tables are then stored in the session's temporary directory, which Spark
    deletes on shutdown.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(f"file://{SparkFiles.getRootDirectory()}/tables")
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the current scratch directory, or under the shared root if no scope is active."""
    return (
        f"{_scope_folder.get() or get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store a block's intermediate tables in a scratch directory that is deleted on exit.

    DataFrames built inside the block are invalid after it exits. Streaming jobs use one scope per micro-batch.
    """
    scratch_dir = new_temp_path(spark, "scope")
    storage.make_folder(spark, scratch_dir)
    token = _scope_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, hadoop_path = storage.resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)


def _write_and_reload(path: str, df: DataFrame, **options: str) -> DataFrame:
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Compute a DataFrame once and return a scan of the result. `options` are passed to the Parquet writer."""
    return _write_and_reload(new_temp_path(df.sparkSession, "table"), df, **options)


def materialize_in_scope(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df`, then delete any intermediate tables it created."""
    path = new_temp_path(spark, "table")
    with scratch_scope(spark):
        return _write_and_reload(path, build_df())


def materialize_with_metrics(
    df: DataFrame, *metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and collect named aggregate metrics in the same pass."""
    observation = Observation()
    materialized = materialize(df.observe(observation, *exprs(*metric_exprs)))
    return materialized, observation.get
