"""Read delivered files, whole or in splits, as rows of `file_path` (relative to the delivery) and `file_bytes`.

A delivery is either a folder of files or an archive of one: a Parquet table, named ``*.parquet``, with one row per
file. Archives avoid storing millions of small files. The format readers accept both.

Tasks read folders through Arrow file systems. A missing file or a permission error results in null bytes, so that a
reader can record it and continue. Any other storage error fails the task, which Spark then retries.

A *split* holds the lines that start within one byte range of a text file, along with its index `piece_no` and the
file's first line as `header`. This lets tasks read a file of any size in parallel, each fetching only its own range.
"""

import warnings
from collections.abc import Iterator
from contextlib import suppress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from sunfleet import storage
from sunfleet.errors import UnreachableFilesError
from sunfleet.functions import evaluate_once, sql_literal
from sunfleet.functions.text import cells, split_lines
from sunfleet.session import ship_package, get_compute_partition_count
from sunfleet.sources.listing import IngestLimits, list_folder, watch_folder
from sunfleet.sources.tables import FILES_SCHEMA, stream_parquet

SPLIT_BYTES_CONFIG_KEY = "sunfleet.rangeBytes"
DEFAULT_SPLIT_BYTES = 4 * 2**20
# A file with a line longer than this is assumed not to be tabular and is treated as unreadable.
LONGEST_LINE_BYTES = 64 * 2**20

_FILE_ARROW_SCHEMA = pa.schema({"file_path": pa.string(), "file_bytes": pa.binary()})
_SPLIT_ARROW_SCHEMA = pa.schema(
    [*_FILE_ARROW_SCHEMA, ("piece_no", pa.int64()), ("header", pa.binary())]
)
_FILE_ACCESS_ERRORS = (FileNotFoundError, PermissionError)
_LOOK_AHEAD_BYTES = 2**12
_LINES_PER_BLOCK = 1000


def _find_line_end(file: pa.NativeFile, start: int, limit: int) -> int:
    """Return the offset just past the first newline at or after `start`, or `limit` if there is none before it."""
    chunk_size = _LOOK_AHEAD_BYTES
    while start < limit:
        newline_index = file.read_at(min(chunk_size, limit - start), start).find(b"\n")
        if newline_index >= 0:
            return start + newline_index + 1
        start = start + chunk_size
        chunk_size = 2 * chunk_size
    return limit


def read_file_split(
    file: pa.NativeFile, n_bytes: int, split_index: int, split_bytes: int
) -> dict:
    """Read a split's `file_bytes` and `header` from the first `n_bytes` of a file. Return {} if a line is too long."""
    start = split_index * split_bytes
    end = min((split_index + 1) * split_bytes, n_bytes)
    start = _find_line_end(file, start - 1, end) if start else 0
    if start >= end:
        return {"file_bytes": b"", "header": b""}
    offsets = (0, end - 1)
    header_end, end = ends = [
        _find_line_end(file, pos, min(pos + LONGEST_LINE_BYTES + 1, n_bytes))
        for pos in offsets
    ]
    if any(
        line_end - pos > LONGEST_LINE_BYTES
        for line_end, pos in zip(ends, offsets, strict=True)
    ):
        return {}
    return {
        "file_bytes": file.read_at(end - start, start),
        "header": file.read_at(header_end, 0),
    }


def _get_split_bytes(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(SPLIT_BYTES_CONFIG_KEY, str(DEFAULT_SPLIT_BYTES))
    )


def to_file_splits(files: DataFrame) -> DataFrame:
    """Expand one row per file into one row per split, repartitioned across the cluster."""
    spark = files.sparkSession
    split_bytes = _get_split_bytes(files)

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(
                batch["file_path"].to_pylist(), batch["file_bytes"], strict=True
            ):
                file = pa.BufferReader(content.as_buffer() or b"")
                for index in range(max(file.size() - 1, 0) // split_bytes + 1):
                    split = (
                        read_file_split(file, file.size(), index, split_bytes)
                        if content.is_valid
                        else {}
                    )
                    yield pa.RecordBatch.from_pylist(
                        [split | {"file_path": path, "piece_no": index}],
                        _SPLIT_ARROW_SCHEMA,
                    )

    ship_package(spark)
    splits = files.select(*_FILE_ARROW_SCHEMA.names).mapInArrow(
        split_files, from_arrow_schema(_SPLIT_ARROW_SCHEMA)
    )
    return splits.repartition(
        get_compute_partition_count(spark), "file_path", "piece_no"
    )


def _read_listed_files(
    folder: str, listing: DataFrame, split_bytes: int | None = None
) -> DataFrame:
    """Read the listed files in full, or the listed splits if `split_bytes` is set."""
    spark = listing.sparkSession
    schema = _SPLIT_ARROW_SCHEMA if split_bytes else _FILE_ARROW_SCHEMA

    def read_content(file: pa.NativeFile, entry: dict) -> dict:
        if not split_bytes:
            return {"file_bytes": file.read()}
        is_truncated = file.size() < entry["n_bytes"]
        return (
            {}
            if is_truncated
            else read_file_split(file, entry["n_bytes"], entry["piece_no"], split_bytes)
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = storage.resolve_arrow_path(folder)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with suppress(*_FILE_ACCESS_ERRORS), file_system.open_input_file(
                f"{root}/{entry['file_path']}"
            ) as file:
                entry.update(read_content(file, entry))
            yield pa.RecordBatch.from_pylist([entry], schema)

    ship_package(spark)
    return listing.repartition(
        get_compute_partition_count(spark), *listing.columns
    ).mapInArrow(read_partition, from_arrow_schema(schema))


def _read_with_spark(spark: SparkSession, location: str) -> DataFrame:
    """Read a location that Arrow cannot open with Spark's binaryFile source. Raise if it would skip any files."""
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(location)
        .where("length > 0")
    )
    if (n_skipped := storage.count_files(spark, location) - df.count()) > 0:
        raise UnreachableFilesError(
            f"only Spark can read {location}, and it cannot see {n_skipped} files there that are empty or whose names"
            " start with _ or .; deliver them as an archive, or on a file system that Arrow can open"
        )
    warnings.warn(
        f"only Spark can read {location}, so each file is read whole by one task",
        stacklevel=3,
    )
    path_expr = f"if(length(path) > {len(location)}, substr(path, {len(location) + 2}), substring_index(path, '/', -1))"
    return df.selectExpr(f"{path_expr} AS file_path", "content AS file_bytes")


class Delivery(NamedTuple):
    """A batch or stream of files. `rows` holds their contents, or only a file listing if `folder` is set."""

    rows: DataFrame
    folder: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "Delivery":
        """Open a folder, an archive or a single file. A missing location raises; an empty one has no files."""
        location = storage.require_path(spark, location)
        if location.endswith(".parquet"):
            return cls(spark.read.schema(FILES_SCHEMA).parquet(location))
        if not storage.is_arrow_accessible(location):
            return cls(_read_with_spark(spark, location))
        if storage.is_folder(spark, location):
            return cls(list_folder(spark, location), location)
        folder, file_name = location.rsplit("/", 1)
        entry_exprs = (
            f"{sql_literal(file_name)} AS file_path",
            f"{storage.file_size(spark, location)}L AS n_bytes",
        )
        return cls(spark.range(1).selectExpr(*entry_exprs), folder)

    @classmethod
    def arriving(
        cls,
        spark: SparkSession,
        location: str,
        manifest_dir: str,
        limits: IngestLimits = IngestLimits(),
    ) -> "Delivery":
        """Stream the files of a folder or archive as they arrive. Folder arrivals are tracked in `manifest_dir`."""
        location = storage.require_path(spark, location)
        if location.endswith(".parquet"):
            return cls(
                stream_parquet(spark, location, FILES_SCHEMA, limits.files_per_batch)
            )
        if not storage.is_arrow_accessible(location):
            raise UnreachableFilesError(
                f"only Spark can read {location}, and its streams miss empty and hidden files"
            )
        return cls(watch_folder(spark, location, manifest_dir, limits), location)

    def files(self) -> DataFrame:
        """Return one row per file with its full contents."""
        return (
            _read_listed_files(self.folder, self.rows)
            if self.folder
            else self.rows.select(*_FILE_ARROW_SCHEMA.names)
        )

    def pieces(self, path_filter: str = "true") -> DataFrame:
        """Return at least one split per file.

        A file whose `file_path` does not match the SQL predicate `path_filter` is not read and gets one empty split.
        """
        if not self.folder:
            return to_file_splits(
                self.rows.selectExpr(
                    "file_path", f"if({path_filter}, file_bytes, X'') AS file_bytes"
                )
            )
        split_bytes = _get_split_bytes(self.rows)
        listing = self.rows.selectExpr(
            "file_path", f"if({path_filter}, n_bytes, 0) AS n_bytes"
        )
        split_index_expr = f"explode(sequence(0, greatest(n_bytes - 1, 0) DIV {split_bytes})) AS piece_no"
        return _read_listed_files(
            self.folder, listing.selectExpr("*", split_index_expr), split_bytes
        )


def read_files(spark: SparkSession, location: str) -> DataFrame:
    """Read a folder, an archive or a single file. A missing location raises; an empty one returns no rows."""
    return Delivery.at(spark, location).files()


def parse_delimited_lines(
    text_df: DataFrame, separator: str, first_line: int
) -> DataFrame:
    """Explode each `text` into one row per line, with a 1-based `line_no`, `cells` and the file's other columns.

    Parsing a line costs far more than shuffling it, so lines are repartitioned in blocks to spread the parsing of a
    large file across many tasks.
    """
    passthrough_columns = [name for name in text_df.columns if name != "text"]
    block_size = _LINES_PER_BLOCK
    blocks_expr = f"transform(sequence(1, size(lines), {block_size}), start -> slice(lines, start, {block_size}))"
    return (
        text_df.selectExpr(*passthrough_columns, f"{split_lines('text')} AS lines")
        .selectExpr(
            *passthrough_columns, f"posexplode({blocks_expr}) AS (block_no, block)"
        )
        .repartition(
            get_compute_partition_count(text_df.sparkSession), "file_path", "block_no"
        )
        .selectExpr(
            *passthrough_columns, "block_no", "posexplode(block) AS (place, line)"
        )
        .selectExpr(
            *passthrough_columns,
            f"block_no * {block_size} + place + 1 AS line_no",
            "line",
        )
        .where(f"line_no >= {first_line}")
        .selectExpr(
            *passthrough_columns,
            "line_no",
            f"{evaluate_once(cells('line', separator))} AS cells",
        )
    )
