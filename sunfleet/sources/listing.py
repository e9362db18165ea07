"""List every file in a folder, as a batch or as a stream of new files.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, but a plant ID may start
with either. These listings include every file, as rows of `file_path` (relative to the folder) and `n_bytes`.
"""

import hashlib
import os
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial
from itertools import batched, chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from sunfleet import storage
from sunfleet.session import ship_package, get_compute_partition_count
from sunfleet.workspace import materialize

ENTRIES_PER_BATCH = 8192

_LISTING_SCHEMA = "file_path string, n_bytes bigint"
_DIGEST_DTYPE = np.dtype("S16")


class ListingEntry(NamedTuple):
    """A file's path, size and modification time. An entry with no size is a folder."""

    file_path: str
    n_bytes: int | None
    changed_ns: int | None


_ENTRY_ARROW_SCHEMA = pa.schema(
    zip(ListingEntry._fields, (pa.string(), pa.int64(), pa.int64()), strict=True)
)


def _iter_file_infos(file_system: FileSystem, folder: str) -> Iterator[FileInfo]:
    """Yield a folder's direct children. Arrow buffers the full listing, so local folders are scanned incrementally."""
    if not isinstance(file_system, LocalFileSystem):
        yield from file_system.get_file_info(FileSelector(folder))
        return
    with os.scandir(folder) as dir_entries:
        for chunk in batched(dir_entries, ENTRIES_PER_BATCH):
            yield from file_system.get_file_info([entry.path for entry in chunk])


def entries(
    location: str, folder: str = "", recursive: bool = True
) -> Iterator[ListingEntry]:
    """Yield all files under `folder` in `location`, or only its direct files and subfolders if not `recursive`.

    Does not require a Spark session.
    """
    file_system, root = storage.resolve_arrow_path(location)
    for info in _iter_file_infos(file_system, f"{root}/{folder}".rstrip("/")):
        path = info.path[len(root) + 1 :]
        if info.type != FileType.Directory:
            yield ListingEntry(path, info.size or 0, info.mtime_ns)
        elif recursive:
            with suppress(FileNotFoundError):
                yield from entries(location, path)
        else:
            yield ListingEntry(path, None, None)


def _to_record_batches(listing: Iterable[ListingEntry]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(listing, ENTRIES_PER_BATCH):
        yield pa.record_batch(
            list(zip(*chunk, strict=True)), schema=_ENTRY_ARROW_SCHEMA
        )


def _expand_folders(
    location: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry with its contents, passing file entries through."""
    for batch in batches:
        yield batch.filter(batch["n_bytes"].is_valid())
        for folder in batch.filter(batch["n_bytes"].is_null())["file_path"].to_pylist():
            yield from _to_record_batches(entries(location, folder, recursive))


def list_folder(spark: SparkSession, location: str) -> DataFrame:
    """List all files under a folder. One task scans the top level, then subfolders are listed in parallel."""
    ship_package(spark)
    schema = f"{_LISTING_SCHEMA}, changed_ns bigint"
    root = spark.createDataFrame(
        pa.Table.from_batches(_to_record_batches([ListingEntry("", None, None)]))
    )
    top_level = root.mapInArrow(partial(_expand_folders, location, False), schema)
    repartitioned = top_level.repartition(
        get_compute_partition_count(spark), "file_path"
    )
    return materialize(
        repartitioned.mapInArrow(partial(_expand_folders, location, True), schema).drop(
            "changed_ns"
        )
    )


def _hash_entries(batch: pa.RecordBatch) -> np.ndarray:
    serialized = (repr(list(entry.values())).encode() for entry in batch.to_pylist())
    return np.array(
        [
            hashlib.blake2b(data, digest_size=_DIGEST_DTYPE.itemsize).digest()
            for data in serialized
        ],
        _DIGEST_DTYPE,
    )


class IngestLimits(NamedTuple):
    """Limits on streaming ingestion.

    `files_per_batch` caps the files per micro-batch (0 means unlimited). `quiet_seconds` is how long a file must go
    unmodified before it is ingested.
    """

    files_per_batch: int = 0
    quiet_seconds: int = 0


class FileArrivalStreamReader(DataSourceStreamReader):
    """Polls a folder and writes a numbered manifest to `ledger` whenever it finds new or modified files.

    The stream offset is the manifest count. Manifests are immutable, so a replayed micro-batch gets the same files.
    Only a 16-byte digest of each file seen so far is kept in memory.
    """

    def __init__(self, location: str, ledger: str, pace: IngestLimits = IngestLimits()):
        self._location = location
        self._ledger = ledger
        self._pace = pace
        self._n_manifests = 0
        self._seen = np.empty(0, _DIGEST_DTYPE)

    def _manifest(self, name: int | str) -> tuple[FileSystem, str]:
        return storage.resolve_arrow_path(f"{self._ledger}/{name}.parquet")

    def _open(self, number: int) -> pq.ParquetFile:
        file_system, path = self._manifest(number)
        return pq.ParquetFile(path, filesystem=file_system)

    def _read_ledger(self) -> None:
        with suppress(FileNotFoundError):
            while True:
                with self._open(self._n_manifests) as manifest:
                    self._seen = np.concatenate(
                        [self._seen, *map(_hash_entries, manifest.iter_batches())]
                    )
                self._n_manifests += 1
        self._seen.sort(kind="stable")

    def _arrivals(self) -> Iterator[ListingEntry]:
        def is_stable(entry: ListingEntry) -> bool:
            return (
                not 0
                <= time.time_ns() - (entry.changed_ns or 0)
                < self._pace.quiet_seconds * 10**9
            )

        for batch in _to_record_batches(filter(is_stable, entries(self._location))):
            digests = _hash_entries(batch)
            is_new = np.searchsorted(self._seen, digests) == np.searchsorted(
                self._seen, digests, "right"
            )
            yield from (
                ListingEntry(**entry) for entry in batch.filter(is_new).to_pylist()
            )

    def initialOffset(self) -> dict:
        return {"manifests": 0}

    def latestOffset(self) -> dict:
        self._read_ledger()
        batches = _to_record_batches(
            islice(self._arrivals(), self._pace.files_per_batch or None)
        )
        if (first_batch := next(batches, None)) is not None:
            file_system, temp_path = self._manifest(f"draft-{uuid.uuid4().hex}")
            with pq.ParquetWriter(
                temp_path, _ENTRY_ARROW_SCHEMA, file_system
            ) as writer:
                for batch in chain([first_batch], batches):
                    writer.write_batch(batch)
            file_system.move(temp_path, self._manifest(self._n_manifests)[1])
            self._read_ledger()
        return {"manifests": self._n_manifests}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        input_partitions = []
        for number in range(start["manifests"], end["manifests"]):
            with self._open(number) as manifest:
                input_partitions += [
                    InputPartition((number, row_group))
                    for row_group in range(manifest.num_row_groups)
                ]
        return input_partitions

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is not None:
            number, row_group = partition.value
            with self._open(number) as manifest:
                yield from manifest.iter_batches(
                    row_groups=[row_group], columns=ListingEntry._fields[:2]
                )


class FileArrivalDataSource(DataSource):
    """A streaming source of the files that arrive under `path`. Manifests are stored in the `ledger` folder."""

    @classmethod
    def name(cls) -> str:
        return "folder_arrivals"

    def schema(self) -> str:
        return _LISTING_SCHEMA

    def streamReader(self, schema) -> FileArrivalStreamReader:
        limits = IngestLimits(
            *(int(self.options.get(name, 0)) for name in IngestLimits._fields)
        )
        return FileArrivalStreamReader(
            self.options["path"], self.options["ledger"], limits
        )


def watch_folder(
    spark: SparkSession, location: str, ledger: str, pace: IngestLimits = IngestLimits()
) -> DataFrame:
    """Stream a folder's files, emitting each on arrival and again whenever its size or modification time changes.

    This picks up corrected files, as well as files that were only partially written when first seen. Like a
    checkpoint, the `ledger` folder must not be shared between streaming queries.
    """
    ship_package(spark)
    spark.dataSource.register(FileArrivalDataSource)
    storage.make_folder(spark, ledger)
    options = {"ledger": storage.require_path(spark, ledger), **pace._asdict()}
    return (
        spark.readStream.format(FileArrivalDataSource.name())
        .options(**options)
        .load(location)
    )
