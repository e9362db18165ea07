"""Path operations on any file system that Spark can access."""

import re
import uuid
from contextlib import closing

from pyarrow import ArrowException
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def file_size(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def count_files(spark: SparkSession, path: str) -> int:
    """Recursively count the files at a path, including hidden and empty files."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getFileCount()


def require_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified input path, or raise `FileNotFoundError` if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"input does not exist: {path}")
    return file_system.makeQualified(hadoop_path).toString()


def resolve_arrow_path(qualified_path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a result of `require_path`. No Spark session is needed."""
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", qualified_path, re.DOTALL
    ).groups("")
    if scheme == "file":
        return LocalFileSystem(), path
    file_system, root = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return file_system, root.rstrip("/") + path


def is_arrow_accessible(qualified_path: str) -> bool:
    """Check whether Arrow can access a result of `require_path`. Some file systems are supported only by Spark."""
    try:
        file_system, path = resolve_arrow_path(qualified_path)
        return file_system.get_file_info(path).type != FileType.NotFound
    except (OSError, ArrowException):
        return False


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a small directory (e.g. of marker files), or an empty list if it is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    return sorted(entry.getPath().getName() for entry in entries)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def write_marker(spark: SparkSession, path: str, line: str = "") -> None:
    """Create a marker file to record that a step has completed.

    If an ASCII `line` is given, the marker is written to a temporary file and renamed, so partial content is never
    visible. In that case, `FileExistsError` is raised if the marker already exists.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not line:
        file_system.create(hadoop_path).close()
        return
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path)) as file:
        file.writeBytes(f"{line}\n")
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        file_system.delete(temp_path, False)
        raise FileExistsError(path)


def read_marker(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as file:
        return file.readLine()
